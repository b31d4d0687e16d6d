"""Helpers shared by the text operators: tables, word splitting and saved results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.session import scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: For ``bytes.translate``: A-Z become a-z, all other ASCII but letters and digits a space.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only its own tasks, and what was shuffled for them is
    deleted at once instead of taking disk space beside the later steps.
    """
    path = scratch_path(df.sparkSession, name)
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the language of the text."""
    return F.translate(text, UPPER, LOWER)


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and all characters beyond ASCII, as UTF-8."""
    return text.encode().translate(WORD_BYTES).split() if text else []
