"""Daily sales files and the continuous sales calendar.

Vendors that send daily totals instead of transactions deliver one file per
edition. Files are validated against the edition in their name, stacked,
reduced to one line per day and padded into a gap-free calendar on which the
row-based history windows equal day-based ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import parse_date_text, year_before_suffix
from turnstile.operators.common import date_spine, fill_gaps, first_per_key
from turnstile.operators.tickets import DAY_KEYS, EDITION_KEYS, editions_table

SPECIAL_CYCLE_EDITION = 2022  # the edition whose sales cycle ran through the pandemic years


def file_edition_labels(exports: DataFrame) -> DataFrame:
    """Per daily sales file: the edition its name promises and the labels it holds."""
    return (exports.groupBy("source_ticket_file")
            .agg(F.count_distinct("festival_year").alias("labels"),
                 F.min("festival_year").alias("min_year"),
                 F.max("festival_year").alias("max_year"),
                 F.count_if(F.col("festival_year").isNull()).alias("null_labels"))
            .select("source_ticket_file",
                    year_before_suffix("source_ticket_file").alias("expected_year"),
                    "labels", "min_year", "max_year", "null_labels"))


def edition_label_report(exports: DataFrame) -> DataFrame:
    """One row per file: passed when it holds exactly one label, the one its name promises."""
    labels = file_edition_labels(exports)
    return labels.withColumn(
        "passed", F.coalesce((F.col("labels") == 1) & (F.col("min_year") == F.col("expected_year")), F.lit(False)))


def rejected_files(exports: DataFrame) -> DataFrame:
    """Files holding a non-null edition label other than the one their name promises."""
    labels = file_edition_labels(exports)
    mismatch = ((F.col("min_year") != F.col("expected_year")) | (F.col("max_year") != F.col("expected_year")))
    return labels.where(F.coalesce(mismatch, F.lit(False)))


def combine_daily_files(exports: DataFrame) -> DataFrame:
    """Stack the accepted daily sales files with parsed dates and zero-filled sales.

    A file is rejected whole when any label in it differs from the edition in
    its name; lines whose date does not parse are left out; the edition is the
    one the file name promises.
    """
    bad = rejected_files(exports).select("source_ticket_file")
    accepted = exports.join(bad, "source_ticket_file", "left_anti")
    parsed = accepted.withColumn("_date", parse_date_text("sale_date")).where(F.col("_date").isNotNull())
    return parsed.select(
        "series_id", "source_ticket_file", "row_no",
        F.col("_date").alias("sale_date"),
        year_before_suffix("source_ticket_file").alias("festival_year"),
        "days_to_event",
        F.coalesce("tickets_sold", F.lit(0.0)).alias("tickets_sold"),
        F.coalesce("is_event_day", F.lit(0)).alias("is_event_day"),
        F.year(F.col("_date")).alias("actual_calendar_year"))


def unparseable_sale_dates(exports: DataFrame) -> DataFrame:
    """Per file: lines whose sale date is missing or does not parse."""
    parsed = parse_date_text("sale_date")
    return (exports.groupBy("source_ticket_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("sale_date").isNull()).alias("null_values"),
                 F.count_if(F.col("sale_date").isNotNull() & parsed.isNull()).alias("unparseable_values")))


def event_countdown(df: DataFrame, editions: DataFrame) -> DataFrame:
    """Add ``days_to_event`` (floored at 0) and ``is_event_day`` (any listed event day).

    Editions missing from ``editions`` get a null countdown and flag 0.
    """
    ed = editions_table(editions).select(*EDITION_KEYS, "festival_date", "event_days")
    joined = df.join(ed, EDITION_KEYS, "left")
    return joined.select(
        *df.columns,
        F.when(F.col("festival_date").isNotNull(), F.greatest(F.datediff("festival_date", "sale_date"), F.lit(0))).alias("days_to_event"),
        F.coalesce(F.array_contains("event_days", F.col("sale_date")), F.lit(False)).cast("int").alias("is_event_day"))


def kept_lines(combined: DataFrame) -> DataFrame:
    """The line that stands for each series, edition and sale date: the one with the lowest ``row_no``."""
    return first_per_key(combined, DAY_KEYS, ["row_no", "source_ticket_file"]).select(*DAY_KEYS, "tickets_sold", "source_ticket_file")


def continuous_calendar(combined: DataFrame, editions: DataFrame) -> DataFrame:
    """Gap-free calendar per series and edition from the first to the last sale date.

    The lowest ``row_no`` line of a date is kept; added days sell 0 and carry
    the file of the edition's first day.
    """
    filled = fill_gaps(kept_lines(combined), EDITION_KEYS, "sale_date", ["tickets_sold"], first=["source_ticket_file"],
                       flag="was_original_ticket_row")
    cal = filled.select(
        *DAY_KEYS, "tickets_sold", "source_ticket_file", "was_original_ticket_row",
        (1 - F.col("was_original_ticket_row")).alias("is_added_calendar_day"),
        F.year("sale_date").alias("actual_calendar_year"),
        (F.col("festival_year") == SPECIAL_CYCLE_EDITION).cast("int").alias("covid_cycle_flag"))
    return event_countdown(cal, editions)


def infer_event_start(combined: DataFrame) -> DataFrame:
    """The earliest flagged event day, else the most common ``sale_date + days_to_event``."""
    implied = F.when(F.col("days_to_event").isNotNull(), F.date_add("sale_date", F.col("days_to_event")))
    return (combined.groupBy(*EDITION_KEYS)
            .agg(F.coalesce(F.min(F.when(F.col("is_event_day") == 1, F.col("sale_date"))),
                            F.mode(implied, deterministic=True)).alias("event_start")))


def edition_summary(calendar: DataFrame) -> DataFrame:
    """Per edition: date range, row counts, tickets, event days and the special-cycle flag."""
    return (calendar.groupBy(*EDITION_KEYS)
            .agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
                 F.count(F.lit(1)).alias("total_rows"),
                 F.sum("was_original_ticket_row").cast("bigint").alias("original_rows"),
                 F.sum("is_added_calendar_day").cast("bigint").alias("added_rows"),
                 F.sum("tickets_sold").alias("total_tickets"),
                 F.count_if(F.col("is_event_day") == 1).alias("event_day_rows"))
            .withColumn("covid_cycle_flag", (F.col("festival_year") == SPECIAL_CYCLE_EDITION).cast("int")))


def missing_dates(rows: DataFrame, keys=EDITION_KEYS, date_col: str = "sale_date") -> DataFrame:
    """Dates between each group's first and last date that no row carries.

    Each distinct date contributes the days strictly between it and the next
    distinct date of its group, so no date spine or anti-join is needed.
    """
    dates = rows.select(*keys, date_col).distinct()
    w = Window.partitionBy(*keys).orderBy(date_col)
    nxt = F.lead(date_col).over(w)
    gaps = dates.select(*keys, F.date_add(date_col, 1).alias("_from"), F.date_sub(nxt, 1).alias("_to"))
    return date_spine(gaps.where(F.col("_to").isNotNull()), keys, "_from", "_to", "missing_date")


def date_gap_histogram(daily: DataFrame) -> DataFrame:
    """How often each gap in days between consecutive sale dates of an edition occurs."""
    w = Window.partitionBy(*EDITION_KEYS).orderBy("sale_date")
    gaps = daily.select(F.datediff("sale_date", F.lag("sale_date").over(w)).alias("gap_days"))
    return gaps.where(F.col("gap_days").isNotNull()).groupBy("gap_days").agg(F.count(F.lit(1)).alias("occurrences"))


def continuity_report(calendar: DataFrame) -> DataFrame:
    """Per edition: rows, distinct dates and the day span; passed when all three agree."""
    return (calendar.groupBy(*EDITION_KEYS)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("sale_date").alias("distinct_dates"),
                 (F.datediff(F.max("sale_date"), F.min("sale_date")) + 1).cast("bigint").alias("expected_rows"))
            .withColumn("passed", (F.col("row_count") == F.col("distinct_dates"))
                        & (F.col("row_count") == F.col("expected_rows"))))


def stability_report(calendar: DataFrame, columns=("source_ticket_file", "covid_cycle_flag")) -> DataFrame:
    """Per column: the most distinct values (null counted) it takes within one edition."""
    per_edition = calendar.groupBy(*EDITION_KEYS).agg(*[
        (F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))).alias(c) for c in columns])
    stacked = per_edition.unpivot(EDITION_KEYS, list(columns), "column_name", "n_distinct")
    return (stacked.groupBy("column_name")
            .agg(F.max("n_distinct").cast("bigint").alias("max_distinct"),
                 F.count(F.lit(1)).alias("editions"),
                 F.count_if(F.col("n_distinct") > 1).alias("unstable_editions")))
