"""Data-quality reports over raw exports. Each returns a small report
DataFrame; ``turnstile.operators.common.enforce`` fails a job on it where a
problem must stop the pipeline.

Every report is one aggregation per table (or per key set), so checking a
table costs one scan of the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions.parsing import parse_date_text, parse_instant

ORDER_CHUNK_ROWS = 1_000_000


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: null, non-null and (text columns only) exactly-empty counts."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append((F.count_if(F.col(c) == "") if c in text else F.lit(None).cast("bigint")).alias(f"e__{c}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"),
                                         F.col(f"e__{c}").alias("empty_count")) for c in df.columns])).alias("_s")
    return wide.select("_rows", stack).select(
        F.lit(table_name).alias("table_name"), "_s.column_name", "_s.null_count",
        (F.col("_rows") - F.col("_s.null_count")).alias("non_null_count"), "_s.empty_count")


def unparseable_values(df: DataFrame, table_name: str, value: str, file_col: str, kind: str = "instant") -> DataFrame:
    """Per export file: rows, missing values and values that do not parse."""
    parsed = parse_instant(value) if kind == "instant" else parse_date_text(value)
    return df.groupBy(F.col(file_col).alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(value).isNull()).alias("null_values"),
        F.count_if(F.col(value).isNotNull() & parsed.isNull()).alias("unparseable_values")
    ).select(F.lit(table_name).alias("table_name"), "file", "rows", "null_values", "unparseable_values")


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str] | None) -> DataFrame:
    """Rows, distinct keys, surplus rows and repeated keys; ``None`` keys means whole rows.

    Grouping treats nulls as equal, and partial aggregation keeps a key with
    many copies from piling up before the shuffle.
    """
    cols = list(df.columns) if keys is None else list(keys)
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("keys_repeated")
    ).select(F.lit(table_name).alias("table_name"),
             F.lit("*" if keys is None else ",".join(keys)).alias("key_columns"),
             "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("surplus_rows"), "keys_repeated")


def value_counts(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Rows per stored value of a column, null as its own value."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")


def order_check(df: DataFrame, file_col: str, position: str, value, chunk_rows: int = ORDER_CHUNK_ROWS) -> DataFrame:
    """Per file: rows with a value, and how many of them are below the previous such row.

    Rows are cut into chunks of consecutive positions. Decreases inside a
    chunk come from a window over that chunk; each chunk's first value is
    then compared with the previous non-empty chunk's last value. No task ever
    holds more than one chunk, however large one file is.
    """
    v = F.col(value) if isinstance(value, str) else value
    rows = df.select(F.col(file_col).alias("_file"), F.col(position).alias("_pos"), v.alias("_v")).where(F.col("_v").isNotNull())
    rows = rows.withColumn("_chunk", F.floor(F.col("_pos") / chunk_rows))
    w = Window.partitionBy("_file", "_chunk").orderBy("_pos")
    inner = rows.withColumn("_prev", F.lag("_v").over(w)).groupBy("_file", "_chunk").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("_v") < F.col("_prev")).alias("_dec"),
        F.min_by("_v", "_pos").alias("_first"), F.max_by("_v", "_pos").alias("_last"))
    cw = Window.partitionBy("_file").orderBy("_chunk")
    boundary = inner.withColumn("_prev_last", F.lag("_last").over(cw)).withColumn(
        "_cross", F.coalesce((F.col("_first") < F.col("_prev_last")).cast("int"), F.lit(0)))
    return boundary.groupBy(F.col("_file").alias(file_col)).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        (F.sum("_dec") + F.sum("_cross")).cast("bigint").alias("decreases")
    ).withColumn("ordered", F.col("decreases") == 0)


def negative_counts(df: DataFrame, source: str, columns: Sequence[str], fatal: bool) -> DataFrame:
    """Per column: rows and values below 0 (nulls not counted)."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c) < 0).alias(c) for c in columns])
    long = wide.unpivot(["_rows"], list(columns), "column_name", "negative_count")
    return long.select(F.lit(source).alias("source"), "column_name", F.col("_rows").alias("rows"),
                       F.col("negative_count").cast("bigint").alias("negative_count"), F.lit(fatal).alias("fatal"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
