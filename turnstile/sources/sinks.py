"""Writers: Parquet tables between stages and delimited text for tools outside the cluster."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.session import scratch_path


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write a table as Parquet, optionally partitioned (for example by edition)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's table as Parquet in a new folder below the checkpoint folder; return the rows read back."""
    path = scratch_path(df.sparkSession, name)
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stored_in_order(df: DataFrame, name: str, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Write a table sorted across all its files; return the rows read back, numbered from 1 as they lie there.

    Each task sorts and writes one range of the order. The numbers come from the places of the rows in their
    files, so no task sees more than its range.
    """
    path = scratch_path(df.sparkSession, name)
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int").alias("_part")
    rows = df.sparkSession.read.schema(df.schema).parquet(path).select("*", part, F.col("_metadata.row_index").alias("_row"))
    # One row per file.
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return rows.join(sizes.select("_part", before.alias("_before")), "_part").select(
        (F.col("_before") + F.col("_row") + 1).alias(position), *df.columns)


def write_delimited(df: DataFrame, path: str, header_names: Mapping[str, str] | None = None,
                    date_format: str = "yyyy-MM-dd") -> None:
    """Write delimited text: one header line, comma separator, quoted text, ISO dates.

    ``header_names`` renames columns in the header only. ``path`` must be a new folder.
    """
    names = header_names or {}
    out = df.select(*[F.col(c).alias(names.get(c, c)) for c in df.columns])
    (out.write.mode("errorifexists").option("header", True).option("sep", ",").option("quoteAll", True)
     .option("escape", '"').option("dateFormat", date_format).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str | None = None) -> DataFrame:
    """Read delimited text with a header and a declared schema; quoted fields may hold newlines."""
    reader = (spark.read.schema(schema).option("header", True).option("multiLine", True)
              .option("escape", '"').option("enforceSchema", False))
    if sep:
        reader = reader.option("sep", sep)
    return reader.csv(path)
