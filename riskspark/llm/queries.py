"""The operators over whole tables, with digests of what they return.

Each function takes a session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import decontamination, html_text, infilling, packing, quality_model, quality_rules, repeats, sharding, simhash, token_counts, url_rules

SHARDS = 24
#: Tokens that a model takes at once.
CONTEXT = 4096
URL_RULES = (
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels.

    ``held_out`` marks the documents whose labels were not used, to measure by.
    """
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").where(~quality_model.held_out(F.col("doc_id")))
    scored = quality_model.score_quality(docs, quality_model.train_quality(docs, labels))
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and a digest of these items' ids."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.with_contamination(decontamination.find_passages(docs, _table(spark, sf_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"), _sha256(F.array_join("hit_items", ",")).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that documents with smaller ids have."""
    left = repeats.remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return left.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), _sha256(F.col("kept")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1,024 tokens.  ``TOKENIZER_DIR`` names the tokenizers' folder."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer, with_ids=False)


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rule that decides about each page's URL."""
    return url_rules.judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document, in shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, sf_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repetition_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition figures of every document and whether it passes the quality rules."""
    judged = quality_rules.apply_quality_rules(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "dup_line_chars", "dup_gram_chars")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates that it belongs to."""
    groups = simhash.group_near_duplicates(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether these are more than a model takes at once.  ``TOKENIZER_DIR`` names the tokenizers' folder."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document rearranged for infilling and of the text rebuilt from that."""
    made = infilling.fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    rebuilt = infilling.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", _sha256(F.col("output")).alias("output_sha256"), _sha256(rebuilt).alias("restored_sha256"))
