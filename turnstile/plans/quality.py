"""Data-quality jobs over the raw exports and the derived daily tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.parsing import parse_instant
from turnstile.operators import quality as qa
from turnstile.operators.calendar import combine_daily_files, continuous_calendar
from turnstile.operators.common import enforce, materialize
from turnstile.operators import marketing as mk
from turnstile.operators import social as so
from turnstile.operators.tickets import DAY_KEYS, clean_transactions, daily_sales
from turnstile.plans.reference_sql import (
    date_text_sql, duplicates_sql, instant_sql, NULL_PROFILE_COLUMNS, unparseable_sql)
from turnstile.sources.tables import Tables

PROFILED_TABLES = ["ticket_txns", "ig_posts", "fb_posts", "lineup_artists"]


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, non-null and empty-text counts per column of the raw ticket, post and artist tables."""
    t = Tables(spark, folder)
    return qa.union_all([qa.null_profile(t[name], name) for name in PROFILED_TABLES])


def unparseable_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: missing and unreadable time or date values."""
    t = Tables(spark, folder)
    return qa.union_all([
        qa.unparseable_values(t.ticket_txns, "ticket_txns", "created", "source_file"),
        qa.unparseable_values(t.ig_posts, "ig_posts", "publish_time", "source_file"),
        qa.unparseable_values(t.fb_posts, "fb_posts", "publish_time", "source_file"),
        qa.unparseable_values(t.daily_sales_exports, "daily_sales_exports", "sale_date", "source_ticket_file", kind="date"),
    ])


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys and repeated whole rows in the raw exports."""
    t = Tables(spark, folder)
    return qa.union_all([
        qa.duplicate_keys(t.ticket_txns, "ticket_txns", ["txn_id"]),
        qa.duplicate_keys(t.ticket_txns, "ticket_txns", None),
        qa.duplicate_keys(t.ig_posts, "ig_posts", ["post_id"]),
        qa.duplicate_keys(t.ig_posts, "ig_posts", ["permalink"]),
        qa.duplicate_keys(t.fb_posts, "fb_posts", ["permalink"]),
        qa.duplicate_keys(t.lineup_artists, "lineup_artists", ["series_id", "festival_year", "name"]),
    ])


def export_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored value of the categorical export columns, nulls included."""
    t = Tables(spark, folder)
    return qa.union_all([
        qa.value_counts(t.ig_posts, "ig_posts", "post_type"),
        qa.value_counts(t.ig_posts, "ig_posts", "source_file"),
        qa.value_counts(t.fb_posts, "fb_posts", "post_type"),
        qa.value_counts(t.fb_posts, "fb_posts", "source_file"),
        qa.value_counts(t.fb_posts, "fb_posts", "export_era"),
    ])


def order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per Facebook export file: whether parsed publish times never decrease in row order (advisory)."""
    fb = Tables(spark, folder).fb_posts
    return qa.order_check(fb, "source_file", "export_row", parse_instant("publish_time"))


def negative_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Negative values in ticket counts, daily sales and unified marketing features; fails on fatal ones."""
    t = Tables(spark, folder)
    clean = clean_transactions(t.ticket_txns, t.event_editions)
    cal = continuous_calendar(combine_daily_files(t.daily_sales_exports), t.event_editions)
    merged = mk.attach_daily_features(mk.attach_daily_features(cal, so.instagram_daily(so.clean_instagram_posts(t.ig_posts))),
                                      so.facebook_daily(so.clean_facebook_posts(t.fb_posts)))
    unified = mk.unified_totals(merged)
    numeric = [c for c, tpe in unified.dtypes if c not in DAY_KEYS and tpe in ("double", "int")]
    report = qa.union_all([
        qa.negative_counts(clean, "ingest_ticket_txns", ["ticket_count"], fatal=False),
        qa.negative_counts(daily_sales(clean), "daily_ticket_sales", ["tickets_sold"], fatal=False),
        qa.negative_counts(unified, "unified_marketing_daily", numeric, fatal=True),
    ])
    return enforce(materialize(report), passed=~F.col("fatal") | (F.col("negative_count") == 0), what="negative values")


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names), written from what each job above returns; tests compare every job
# with its statement.

EXPORT_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS row_count FROM {t} GROUP BY {c}"
    for t, c in [("ig_posts", "post_type"), ("ig_posts", "source_file"), ("fb_posts", "post_type"),
                 ("fb_posts", "source_file"), ("fb_posts", "export_era")])

UNPARSEABLE_DATES_SQL = " UNION ALL ".join([
    unparseable_sql("ticket_txns", "created", "source_file", instant_sql("created")),
    unparseable_sql("ig_posts", "publish_time", "source_file", instant_sql("publish_time")),
    unparseable_sql("fb_posts", "publish_time", "source_file", instant_sql("publish_time")),
    unparseable_sql("daily_sales_exports", "sale_date", "source_ticket_file", date_text_sql("sale_date"))])

DUPLICATE_REPORT_SQL = " UNION ALL ".join([
    duplicates_sql("ticket_txns", "txn_id", "txn_id"),
    duplicates_sql("ticket_txns", "txn_id, series_id, festival_year, order_ref, created, quantity, product_name, source_file, ingested_at", "*"),
    duplicates_sql("ig_posts", "post_id", "post_id"), duplicates_sql("ig_posts", "permalink", "permalink"),
    duplicates_sql("fb_posts", "permalink", "permalink"),
    duplicates_sql("lineup_artists", "series_id, festival_year, name", "series_id,festival_year,name")])

ORDER_CHECK_SQL = f"""
WITH p AS (SELECT source_file, export_row, {instant_sql('publish_time')} AS t FROM fb_posts),
q AS (SELECT source_file, t, lag(t) OVER (PARTITION BY source_file ORDER BY export_row) AS prev FROM p WHERE t IS NOT NULL)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE t < prev) AS decreases,
       count(*) FILTER (WHERE t < prev) = 0 AS ordered FROM q GROUP BY source_file"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count({c}) AS non_null_count, "
    + (f"count(*) FILTER (WHERE {c} = '')" if text else "CAST(NULL AS BIGINT)") + f" AS empty_count FROM {t}"
    for t, cols in NULL_PROFILE_COLUMNS.items() for c, text in cols)
