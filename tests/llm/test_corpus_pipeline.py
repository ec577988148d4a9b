from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import ODD, SMALL


def test_stages_keep_the_columns_of_documents(spark):
    for folder in (SMALL, ODD):
        first = docs = spark.read.parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            before, docs = docs.count(), stage(spark, docs, folder)
            assert docs.columns == first.columns and docs.dtypes == first.dtypes and 0 < docs.count() <= before


def test_stages_keep_values_in_columns_they_use_themselves(spark):
    docs = spark.read.parquet(f"{SMALL}/documents.parquet").withColumns({"score": F.lit("mine"), "row": F.lit(7)})
    kept = corpus_pipeline.keep_good_quality(spark, docs, SMALL)
    assert kept.dtypes == docs.dtypes and kept.select("score", "row").distinct().collect() == [("mine", 7)]


def test_pipeline_packs_what_is_left(spark):
    packed = corpus_pipeline.run(spark, SMALL)
    assert packed.where("offset + length > 1024").count() == 0
    assert packed.select("doc_id").distinct().count() > 100
