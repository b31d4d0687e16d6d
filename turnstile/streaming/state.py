"""Tables that a stream keeps: per-batch partitions, and one deciding row per key.

A micro-batch writes partitions named by its batch id and reads only those of earlier
batches, so a batch that is replayed after a failure replaces exactly its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.operators.common import first_per_key

BATCH_COL = "batch_id"
# Batches after which a keyed table is merged into one row per key again.
MERGE_EVERY = 8


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``, replacing a replayed attempt."""
    df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(path)


def read_all(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """All rows with their batch id; none before the first write. Any other failure to read is raised."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    except AnalysisException as error:
        # Nothing is there yet, or only batches without rows.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def read_before(spark: SparkSession, path: str, batch_id: int, schema: str | T.StructType) -> DataFrame:
    """Rows written by batches before ``batch_id`` (empty before the first write)."""
    return read_all(spark, path, schema).where(F.col(BATCH_COL) < batch_id).drop(BATCH_COL)


def latest(spark: SparkSession, path: str, schema: str | T.StructType, before: int | None = None) -> tuple[DataFrame, int]:
    """The rows of the newest batch, or of the newest before ``before``, and its id (-1 if there is none)."""
    rows = read_all(spark, path, schema)
    rows = rows if before is None else rows.where(F.col(BATCH_COL) < before)
    newest = rows.agg(F.max(BATCH_COL)).first()[0]
    newest = -1 if newest is None else newest
    return rows.where(F.col(BATCH_COL) == newest).drop(BATCH_COL), newest


class KeyedTable:
    """One row per key, the first under ``order`` of all that have arrived, in whatever order they do.

    A batch adds only its own first rows. Reading merges them with the table as of the last merge, which
    happens every ``merge_every`` batches, so that a row is rewritten once per merge and not once per batch.
    Because a later row can come first, what a key holds may still change.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str],
                 merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.schema, self.keys, self.order, self.merge_every = spark, path, schema, keys, order, merge_every

    def first(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows.select(*self.schema.names), self.keys, self.order)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take the rows of a micro-batch."""
        write_batch(self.first(batch), f"{self.path}/added", batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            write_batch(self.rows(batch_id + 1), f"{self.path}/merged", batch_id)

    def rows(self, before: int | None = None) -> DataFrame:
        """The deciding row of every key, after all batches or after those before ``before``."""
        merged, through = latest(self.spark, f"{self.path}/merged", self.schema, before)
        added = read_all(self.spark, f"{self.path}/added", self.schema).where(F.col(BATCH_COL) > through)
        added = added if before is None else added.where(F.col(BATCH_COL) < before)
        return self.first(merged.unionByName(added.drop(BATCH_COL)))
