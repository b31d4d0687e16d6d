"""Ticket transactions: deduplication, parsing, quarantine, daily sales and the
padded ticket calendar that ends on the event start.

The transaction table is the large input. It is shuffled once, on ``txn_id``,
to keep one row per transaction; everything after that is pre-aggregated per
series, edition and day before any further shuffle, so a series holding a
large share of all sales costs no more than its number of days downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date, parse_instant, parse_locale_number
from turnstile.functions.rules import TICKET_TYPE_COLUMNS, TICKET_TYPE_DEFAULT, TICKET_TYPE_RULES, first_match
from turnstile.operators.common import fill_gaps, require_columns, smallest_per_key

EDITION_KEYS = ["series_id", "festival_year"]
DAY_KEYS = ["series_id", "festival_year", "sale_date"]
DEFAULT_TZ = "Europe/Amsterdam"
# Which row of a transaction counts: the earliest ingested, then that of the smallest file. The other
# columns only make the order total for exact copies.
CHOICE_ORDER = ["ingested_at", "source_file", "created", "quantity", "product_name", "series_id", "festival_year"]


def editions_table(editions: DataFrame) -> DataFrame:
    """One row per series and edition (repeated rows of the source are copies)."""
    return editions.dropDuplicates(EDITION_KEYS)


def series_timezones(editions: DataFrame) -> DataFrame:
    """The time zone of each series."""
    return editions.groupBy("series_id").agg(F.min("timezone").alias("timezone"))


def choose_transaction_rows(txns: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the earliest ``ingested_at``, then the smallest ``source_file``.

    Re-exports arrive later with the same id, so the first ingestion wins. Ids that are texts often share their first characters, which
    makes sorting them slow; their hash, sorted first, tells nearly all of them apart.
    """
    if dict(txns.dtypes)["txn_id"] == "string":
        return smallest_per_key(txns.withColumn("_id_hash", F.xxhash64("txn_id")), ["_id_hash", "txn_id"], CHOICE_ORDER).drop("_id_hash")
    return smallest_per_key(txns, ["txn_id"], CHOICE_ORDER)


def _deciding_rows(txns: DataFrame) -> DataFrame:
    """The chosen rows with ``created_at``, without columns that no clean or quarantined transaction has.

    Times are parsed before the choice: after it, every filter and date would parse them again.
    """
    return choose_transaction_rows(parse_transactions(txns.select("txn_id", *CHOICE_ORDER)))


def parse_transactions(txns: DataFrame) -> DataFrame:
    """Add ``created_at``, the parsed purchase instant (null when unreadable)."""
    return txns.withColumn("created_at", parse_instant("created"))


def clean_transactions(txns: DataFrame, editions: DataFrame, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """The clean ticket table: one row per readable transaction.

    ``sale_date`` is the purchase date in the series' time zone, ``ticket_count``
    the Dutch-formatted quantity (0 when unreadable; refunds stay negative) and
    ``ticket_type`` the first matching keyword rule on the product name.
    """
    require_columns(txns, ["txn_id", "created", "quantity"], "ticket transactions")
    return clean_chosen(_deciding_rows(txns), editions, default_tz)


def clean_chosen(chosen: DataFrame, editions: DataFrame, default_tz: str = DEFAULT_TZ) -> DataFrame:
    """The clean ticket table from rows that are already one per transaction and have ``created_at``."""
    parsed = chosen.where(F.col("created_at").isNotNull()).withColumn("_name", F.lower("product_name"))
    zones = series_timezones(editions)
    tz = F.coalesce(F.col("timezone"), F.lit(default_tz))
    return (parsed.join(zones, "series_id", "left")
            .select("txn_id", "series_id", "festival_year", "created_at",
                    local_date("created_at", tz).alias("sale_date"),
                    parse_locale_number("quantity").alias("ticket_count"),
                    first_match(F.col("_name"), TICKET_TYPE_RULES, TICKET_TYPE_DEFAULT).alias("ticket_type"),
                    "product_name", "source_file", "ingested_at"))


def quarantined_transactions(txns: DataFrame) -> DataFrame:
    """Chosen transaction rows whose purchase time is missing or unreadable, with the reason."""
    return quarantined_chosen(_deciding_rows(txns))


def quarantined_chosen(chosen: DataFrame) -> DataFrame:
    """The quarantine from rows that are already one per transaction and have ``created_at``."""
    return chosen.where(F.col("created_at").isNull()).select(
        "txn_id", "series_id", "festival_year", "created", "quantity", "product_name", "source_file",
        F.when(F.col("created").isNull(), "missing").otherwise("unparseable").alias("reason"))


def daily_sales(clean: DataFrame) -> DataFrame:
    """Tickets sold per series, edition and local sale day (days with a transaction only)."""
    return clean.groupBy(*DAY_KEYS).agg(F.sum("ticket_count").alias("tickets_sold"))


def ticket_type_pivot(clean: DataFrame) -> DataFrame:
    """Daily total plus one column per ticket type, 0 when the day has none of it."""
    type_sums = [F.sum(F.when(F.col("ticket_type") == label, F.col("ticket_count")).otherwise(0.0)).alias(col)
                 for label, col in TICKET_TYPE_COLUMNS]
    return clean.groupBy(*DAY_KEYS).agg(F.sum("ticket_count").alias("tickets_sold"), *type_sums)


def padded_ticket_calendar(clean: DataFrame, editions: DataFrame) -> DataFrame:
    """Gap-free daily ticket calendar per edition, from the first sale through the event start.

    Sales dated after ``festival_date`` are dropped; added days sell 0 of every
    type. Editions without an ``event_editions`` row, or without a sale on or
    before the event start, have no rows.
    """
    return pad_to_event(ticket_type_pivot(clean), editions)


def pad_to_event(days: DataFrame, editions: DataFrame) -> DataFrame:
    """Daily tickets in total and per type, made gap-free from each edition's first day through its event start."""
    ed = editions_table(editions).select(*EDITION_KEYS, "festival_date")
    kept = days.join(ed, EDITION_KEYS).where(F.col("sale_date") <= F.col("festival_date"))
    type_cols = [c for _, c in TICKET_TYPE_COLUMNS]
    filled = fill_gaps(kept, EDITION_KEYS, "sale_date", ["tickets_sold"] + type_cols, end=F.col("festival_date"))
    return filled.select(
        *DAY_KEYS, "tickets_sold", *type_cols,
        F.datediff("festival_date", "sale_date").alias("days_to_event"),
        (F.col("sale_date") == F.col("festival_date")).cast("int").alias("is_event_day"))


def untyped_calendar(days: DataFrame, editions: DataFrame) -> DataFrame:
    """The padded calendar of daily totals from sources that tell no ticket types: all types are 0."""
    return pad_to_event(days.select(*DAY_KEYS, "tickets_sold", *[F.lit(0.0).alias(c) for _, c in TICKET_TYPE_COLUMNS]), editions)
