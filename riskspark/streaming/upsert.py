"""Tables that a stream keeps current by writing only what each micro-batch brings.

A ``SegmentTable`` is a list of Parquet folders.  Every batch adds one; reading
merges the rows of all by a rule that may be applied in any grouping, such as
"latest version wins" or "sum by key".  A folder is merged with later ones when
these have grown to half its rows, so there are few folders at any size, and over
time a row is rewritten a number of times that grows with the logarithm of the
table only.

Restarts are exact.  A small manifest names, per batch, the folders that count.
Structured Streaming replays an unfinished batch with the same id and rows: a
table whose manifest has that id leaves it out, and a folder that no manifest
names is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskspark.operators.dedup import latest_by

MANIFEST = "batch_id long, segments array<struct<name: string, rows: long>>"


def stream_source(spark: SparkSession, path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet with a declared schema.  ``path`` may be a
    folder of files or a single file (matched through a one-file glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    return reader.parquet(path)


class SegmentTable:
    """Rows in ``path``, merged by ``merge``, a function of a DataFrame for which
    merging parts first gives the same rows as merging everything at once."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge = merge
        self.batch_id, self.segments = self._last_manifest()

    def _last_manifest(self) -> tuple[int, list[tuple[str, int]]]:
        try:
            last = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifest").agg(
                F.max_by(F.struct("batch_id", "segments"), "batch_id")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # the first batch creates the manifest
                raise
            return -1, []
        return last["batch_id"], [(s["name"], s["rows"]) for s in last["segments"]]

    def _folder(self, name: str) -> str:
        return f"{self.path}/segments/{name}"

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder that does not count yet; returns its name."""
        name = uuid.uuid4().hex
        df.write.parquet(self._folder(name))
        return name

    def segment(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._folder(name))

    def rows(self) -> DataFrame | None:
        """The unmerged rows of all folders that count, None before the first."""
        parts = [self.segment(name) for name, _ in self.segments]
        return reduce(DataFrame.unionByName, parts) if parts else None

    def read(self) -> DataFrame:
        rows = self.rows()
        if rows is None:
            raise ValueError(f"no batch has been written to {self.path}")
        return self.merge(rows)

    def commit(self, name: str, batch_id: int) -> None:
        """Let a staged folder count as ``batch_id``, merged with earlier ones that
        are not at least twice as large as all that follow them."""
        kept = [*self.segments, (name, self.segment(name).count())]
        tail, first = 0, len(kept) - 1
        for i in range(len(kept) - 1, -1, -1):
            if kept[i][1] < 2 * tail:
                first = i
            tail += kept[i][1]
        if first < len(kept) - 1:
            parts = reduce(DataFrame.unionByName, [self.segment(n) for n, _ in kept[first:]])
            merged = self.stage(self.merge(parts))
            kept = [*kept[:first], (merged, self.segment(merged).count())]
        self.spark.createDataFrame([(batch_id, kept)], MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")
        self.batch_id, self.segments = batch_id, kept


class LatestVersions(SegmentTable):
    """The latest version of every key: greatest by ``order``, then by the other
    columns in table order."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        super().__init__(spark, path, lambda df: latest_by(df, keys, order))

    def changes(self, name: str) -> DataFrame:
        """What a staged folder changes: the versions that now hold for its keys with
        ``_sign`` 1, and those that held before with -1."""
        new = self.segment(name)
        rows = self.rows()
        if rows is None:
            return new.withColumn("_sign", F.lit(1))
        before = self.merge(rows.join(new.select(*self.keys), self.keys, "left_semi").select(*new.columns))
        after = self.merge(before.unionByName(new))
        return after.withColumn("_sign", F.lit(1)).unionByName(before.withColumn("_sign", F.lit(-1)))


def run_stream(stream: DataFrame, table: LatestVersions, checkpoint_dir: str,
               prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
               counts: SegmentTable | None = None, count: Callable[[DataFrame], DataFrame] | None = None,
               after_batch: Callable[[], None] | None = None) -> None:
    """Consume what ``stream`` has and stop; a later call goes on from there.

    ``prepare`` makes the rows of ``table`` from a batch.  ``counts`` keeps what
    ``count`` sums up from the signed changes.  It is committed before ``table``,
    so a replayed batch still finds the versions from before it."""

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.batch_id:
            staged = table.stage(table.merge(prepare(batch)))
            if counts is not None and batch_id > counts.batch_id:
                counts.commit(counts.stage(count(table.changes(staged))), batch_id)
            table.commit(staged, batch_id)
        if after_batch is not None:
            after_batch()

    stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True).start().awaitTermination()
