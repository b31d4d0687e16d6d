"""Ticket transactions taken file by file: the clean table, an account of every file, and daily totals.

Files may arrive in any order and more than once. A transaction counts once, from the row with the
earliest ingestion, even when that row arrives last; it then replaces the one that counted before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.parsing import parse_instant, parse_locale_number
from turnstile.operators.tickets import CHOICE_ORDER, DAY_KEYS, clean_transactions, quarantined_transactions
from turnstile.sources.sinks import write_parquet
from turnstile.sources.tables import SCHEMAS
from turnstile.streaming.state import KeyedTable, latest, read_all, write_batch

DAILY = "series_id long, festival_year int, sale_date date, tickets_sold double, transactions long"
LINES = "source_file string, rows long"


def transactions(spark: SparkSession, out: str) -> KeyedTable:
    """The raw row that decides each transaction."""
    return KeyedTable(spark, f"{out}/transactions", SCHEMAS["ticket_txns"], ["txn_id"], CHOICE_ORDER)


def take_files(batch: DataFrame, batch_id: int, out: str) -> None:
    """Merge the lines of new files into the transactions and count them per file."""
    transactions(batch.sparkSession, out).add(batch, batch_id)
    write_batch(batch.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")), f"{out}/lines", batch_id)


def publish(spark: SparkSession, editions: DataFrame, out: str, version: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean transactions, partitioned by edition, and the undated ones with the reason, as ``version``.

    Readers of an earlier version are not disturbed. Returns both tables read back.
    """
    rows, tables = transactions(spark, out).rows(), []
    for name, table in (("clean", clean_transactions(rows, editions)), ("quarantine", quarantined_transactions(rows))):
        write_parquet(table, f"{out}/{name}/{version}", ["festival_year"])
        tables.append(spark.read.schema(table.schema).parquet(f"{out}/{name}/{version}").select(*table.columns))
    return tables[0], tables[1]


def file_report(spark: SparkSession, out: str) -> DataFrame:
    """What became of every file's lines.

    ``loaded`` and ``quarantined`` count the transactions that a line of the file decides, with and without a readable
    purchase time; all other lines are ``repeated``. ``tickets`` adds up the loaded ones, less refunds.
    """
    dated = parse_instant("created").isNotNull()
    decided = transactions(spark, out).rows().groupBy("source_file").agg(
        F.count_if(dated).alias("loaded"), F.count_if(~dated).alias("quarantined"),
        F.sum(F.when(dated, parse_locale_number("quantity")).otherwise(0.0)).alias("tickets"))
    lines = read_all(spark, f"{out}/lines", LINES).groupBy("source_file").agg(F.sum("rows").alias("rows"))
    known = lambda name, kind="bigint": F.coalesce(name, F.lit(0)).cast(kind)
    return lines.join(decided, "source_file", "left").select(
        "source_file", "rows", known("loaded").alias("loaded"), known("quarantined").alias("quarantined"),
        (F.col("rows") - known("loaded") - known("quarantined")).alias("repeated"), known("tickets", "double").alias("tickets"))


def revise_days(batch: DataFrame, batch_id: int, editions: DataFrame, out: str) -> None:
    """Bring the daily table up to date: take away what replaced rows sold, and add what their successors did."""
    spark = batch.sparkSession
    known = transactions(spark, out)
    new = known.first(batch).cache()
    before = known.rows(batch_id).join(new.select("txn_id"), "txn_id", "left_semi").select(*known.schema.names).cache()
    changes = None
    for rows, sign in ((known.first(before.unionByName(new)), 1), (before, -1)):
        days = clean_transactions(rows, editions).groupBy(*DAY_KEYS).agg(
            (sign * F.sum("ticket_count")).alias("tickets_sold"), (sign * F.count(F.lit(1))).alias("transactions"))
        changes = days if changes is None else changes.unionByName(days)
    days = latest(spark, f"{out}/daily", DAILY, batch_id)[0].unionByName(changes)
    write_batch(days.groupBy(*DAY_KEYS).agg(F.sum("tickets_sold").alias("tickets_sold"), F.sum("transactions").alias("transactions")),
                f"{out}/daily", batch_id)
    known.add(new, batch_id)
    new.unpersist()
    before.unpersist()


def daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current daily ticket table: one row per series, edition and local day with a transaction."""
    return latest(spark, f"{out}/daily", DAILY)[0].where("transactions > 0").select(*DAY_KEYS, "tickets_sold")


def start_ticket_stream(spark: SparkSession, source: str, apply: Callable[[DataFrame, int], None], checkpoint: str,
                        max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Hand Parquet transaction exports that land in ``source`` to ``apply``, in micro-batches of some files.

    With the same ``checkpoint`` a stopped stream goes on where it was.
    """
    stream = spark.readStream.schema(SCHEMAS["ticket_txns"]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def load_ticket_files(spark: SparkSession, source: str, editions: DataFrame, out: str, checkpoint: str, version: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Take all files that have landed in ``source`` since the last call, publish both tables and report on every file."""
    start_ticket_stream(spark, source, lambda batch, n: take_files(batch, n, out), checkpoint, max_files_per_trigger).awaitTermination()
    publish(spark, editions, out, version)
    return file_report(spark, out)


def start_daily_sales_stream(spark: SparkSession, source: str, editions: DataFrame, out: str, checkpoint: str,
                             max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the daily ticket table up to date with the files that land in ``source``."""
    return start_ticket_stream(spark, source, lambda batch, n: revise_days(batch, n, editions, out), checkpoint, max_files_per_trigger, available_now)
