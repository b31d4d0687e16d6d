"""Jobs over Instagram and Facebook exports: clean post histories, daily
platform features, and their combination with the sales calendar.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date
from turnstile.functions.rules import fb_post_type_label
from turnstile.operators import marketing as mk
from turnstile.operators import social as so
from turnstile.operators.calendar import combine_daily_files, continuous_calendar
from turnstile.operators.common import CheckFailed, enforce, materialize
from turnstile.operators.tickets import DAY_KEYS, clean_transactions, padded_ticket_calendar
from turnstile.plans.reference_sql import (
    COUNT_NEGATIVE_FEEDBACK, COUNT_TOTAL_VIEWS, COVERAGE, CROSSPOSTED_FLAG, EXCLUDED_METRIC_SOURCES,
    FB_CLEAN, FB_CORE, FB_FEATURES, FB_LABEL, FB_LABELS, IG_CLEAN, IG_DAILY, lag0, local_date_sql,
    multilabel_counts_sql, PADDED, roll0, UNIFIED, UNIFIED_TOTAL_NAMES)
from turnstile.sources.sinks import stored, stored_in_order
from turnstile.sources.tables import Tables

IG_EXCLUDED_METRICS = ["ig_posts_count", "ig_likes_sum", "ig_reach_sum", "ig_views_sum"]
FB_EXCLUDED_METRICS = ["fb_posts_count", "fb_total_engagement_sum", "fb_total_reach_sum", "fb_total_clicks_sum"]
FB_RECONCILED_METRICS = ["total_engagement", "reactions", "comments", "shares", "total_clicks",
                         "link_clicks", "total_reach", "video_views_3s", "seconds_watched"]


def _ig(t: Tables) -> DataFrame:
    return so.clean_instagram_posts(t.ig_posts)


def _fb(t: Tables) -> DataFrame:
    return so.clean_facebook_posts(t.fb_posts)


def _sales_calendar(t: Tables) -> DataFrame:
    return continuous_calendar(combine_daily_files(t.daily_sales_exports), t.event_editions)


def ingest_instagram_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Merged Instagram post history, one row per permalink, newer exports from 2025 on.

    Writes the history, and beside it the exported rows whose publish time is missing or unreadable.
    """
    t = Tables(spark, folder)
    stored(so.without_publish_time(t.ig_posts), "instagram-posts-without-time")
    return stored(_ig(t), "instagram-history")


def ingest_facebook_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Facebook posts of every export era on one schema, one row per permalink.

    Writes them in order of publish time, and beside them the exported rows whose publish time is missing or unreadable.
    """
    t = Tables(spark, folder)
    stored(so.without_publish_time(t.fb_posts), "facebook-posts-without-time")
    return stored_in_order(_fb(t), "facebook-history", [F.asc_nulls_last("publish_time"), F.asc("post_id"), F.asc("export_row")]).drop("position")


HISTORY_COLUMNS = ["series_id", "post_id", "publish_time", "permalink", "post_type", "caption", "source_file", "export_row"]


def ordered_post_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean posts of both platforms in one written history, earliest first, with their position in it.

    Posts without a readable time come last and are also written as a table of their own, to be looked into.
    """
    t = Tables(spark, folder)
    posts = materialize(_ig(t).select(F.lit("instagram").alias("platform"), *HISTORY_COLUMNS).unionByName(
        _fb(t).select(F.lit("facebook").alias("platform"), *HISTORY_COLUMNS)))
    stored(posts.where("publish_time is null"), "posts-without-time")
    ordered = stored_in_order(posts, "post-history", [F.asc_nulls_last("publish_time"), F.asc("platform"), F.asc("post_id"), F.asc("export_row")])
    return ordered.select("position", "platform", "series_id", "post_id", *HISTORY_COLUMNS[2:])


def classify_facebook_post_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct export era and raw post type with its standard label."""
    pairs = Tables(spark, folder).fb_posts.select("export_era", "post_type").distinct()
    return pairs.withColumn("post_type_label", fb_post_type_label("post_type", "export_era"))


def instagram_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Instagram posts per series and UTC day: counts, sums, averages and type counts."""
    return so.instagram_daily(_ig(Tables(spark, folder)))


def _fb_daily(t: Tables) -> DataFrame:
    return so.facebook_daily(_fb(t))


def facebook_daily_core(spark: SparkSession, folder: str) -> DataFrame:
    """Facebook posts per series and UTC day: counts, 18 metric sums, duration mean and averages."""
    return _fb_daily(Tables(spark, folder)).select(*so.FB_CORE_COLUMNS)


def facebook_post_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Facebook posts per series, UTC day and post-type label."""
    return so.facebook_post_type_counts(_fb(Tables(spark, folder)))


def facebook_daily_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Facebook crosspost counts, their availability, mean seconds viewed and export file count per day."""
    return _fb_daily(Tables(spark, folder)).select(*so.FB_CATEGORICAL_COLUMNS)


def facebook_daily_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Newer-era Facebook view, impression and feedback sums per day, null when unknown that day."""
    return _fb_daily(Tables(spark, folder)).select(*so.FB_META_COLUMNS)


def check_facebook_daily(posts: DataFrame, daily: DataFrame, tol: float = 1e-4) -> None:
    """Fail when a permalink repeats, metric totals drift, or type counts miss posts."""
    dup = posts.groupBy("permalink").count().where("count > 1").limit(1).collect()
    if dup:
        raise CheckFailed(f"permalink occurs twice in clean Facebook posts: {dup[0]['permalink']!r}")
    dated = posts.where(F.col("publish_time").isNotNull())
    before = dated.groupBy("series_id").agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in FB_RECONCILED_METRICS])
    after = daily.groupBy("series_id").agg(*[F.sum(f"fb_{m}_sum").alias(f"d_{m}") for m in FB_RECONCILED_METRICS])
    ok = reduce(lambda a, b: a & b, [F.abs(F.coalesce(F.col(m), F.lit(0.0)) - F.coalesce(F.col(f"d_{m}"), F.lit(0.0))) <= tol
                                     for m in FB_RECONCILED_METRICS])
    enforce(before.join(after, "series_id", "full").withColumn("passed", ok), what="Facebook metric totals")
    typed = reduce(lambda a, b: a + b, [F.col(f"fb_{t}_posts_count") for t in so.FB_POST_TYPE_LABELS])
    enforce(daily.withColumn("passed", typed == F.col("fb_posts_count")), what="Facebook type counts")


def facebook_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """The complete Facebook daily feature table, checked against the posts it came from."""
    posts = materialize(_fb(Tables(spark, folder)))
    daily = stored(so.facebook_daily(posts), "facebook-daily")
    check_facebook_daily(posts, daily)
    return daily


def _calendar_with_marketing(t: Tables) -> DataFrame:
    cal = _sales_calendar(t)
    with_ig = mk.attach_daily_features(cal, so.instagram_daily(_ig(t)))
    return mk.attach_daily_features(with_ig, _fb_daily(t))


def _unified(t: Tables) -> DataFrame:
    return mk.unified_totals(_calendar_with_marketing(t))


def unified_marketing_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-platform marketing totals, flags and averages on every calendar day; fails on negatives."""
    unified = materialize(_unified(Tables(spark, folder)))
    cols = [c for c, tpe in unified.dtypes if c not in DAY_KEYS and tpe in ("double", "int", "bigint")]
    neg = unified.select(F.greatest(*[F.count_if(F.col(c) < 0) for c in cols]).alias("worst")).collect()
    if neg[0]["worst"]:
        raise CheckFailed("unified marketing features hold negative values")
    return unified


def marketing_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lags, prior sums and momentum of daily cross-platform marketing totals on the sales calendar."""
    return mk.marketing_history(_unified(Tables(spark, folder)))


def merge_platform_days(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series and day on which either platform posted, with both platforms' main features."""
    t = Tables(spark, folder)
    ig = so.instagram_daily(_ig(t)).select("series_id", "post_day", "ig_posts_count", "ig_likes_sum",
                                           "ig_reach_sum", "ig_views_sum", "ig_has_post")
    fb = _fb_daily(t).select("series_id", "post_day", "fb_posts_count", "fb_total_engagement_sum",
                             "fb_total_reach_sum", "fb_total_clicks_sum", "fb_video_views_3s_sum", "fb_has_post")
    merged = ig.join(fb, ["series_id", "post_day"], "full")
    zero = {"ig_posts_count": 0, "ig_likes_sum": 0.0, "ig_reach_sum": 0.0, "ig_views_sum": 0.0, "fb_posts_count": 0,
            "fb_total_engagement_sum": 0.0, "fb_total_reach_sum": 0.0, "fb_total_clicks_sum": 0.0,
            "fb_video_views_3s_sum": 0.0, "ig_has_post": 0, "fb_has_post": 0}
    return merged.select("series_id", "post_day", *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in zero.items()])


def post_type_counts_multilabel(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per platform, series and Amsterdam day by independent post-type tests."""
    t = Tables(spark, folder)
    return so.multilabel_type_counts(_ig(t), "instagram").unionByName(so.multilabel_type_counts(_fb(t), "facebook"))


def marketing_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posting days per series and platform inside and outside the sales calendar."""
    t = Tables(spark, folder)
    cal = materialize(_sales_calendar(t))  # used by both platforms' branches
    ig = mk.date_coverage(so.instagram_daily(_ig(t)), cal, "instagram")
    fb = mk.date_coverage(_fb_daily(t), cal, "facebook")
    return ig.unionByName(fb).select("series_id", "platform", "days_inside", "days_outside")


def excluded_marketing_totals(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each daily marketing metric falls outside the sales calendar (advisory)."""
    t = Tables(spark, folder)
    cal = materialize(_sales_calendar(t))  # used by both platforms' branches
    ig = mk.excluded_totals(so.instagram_daily(_ig(t)), cal, IG_EXCLUDED_METRICS)
    fb = mk.excluded_totals(_fb_daily(t), cal, FB_EXCLUDED_METRICS)
    return ig.unionByName(fb)


def posting_days_local(t: Tables, tz: str = so.AMSTERDAM) -> DataFrame:
    """Distinct (series, local day) with a post on either platform."""
    ig = _ig(t).where(F.col("publish_time").isNotNull()).select("series_id", local_date("publish_time", tz).alias("sale_date"))
    fb = _fb(t).where(F.col("publish_time").isNotNull()).select("series_id", local_date("publish_time", tz).alias("sale_date"))
    return ig.unionByName(fb).distinct()


def announcement_flags(padded: DataFrame, posting_days: DataFrame) -> DataFrame:
    flagged = padded.select(*DAY_KEYS).join(posting_days.withColumn("_posted", F.lit(1)), ["series_id", "sale_date"], "left")
    return flagged.select(*DAY_KEYS, F.coalesce("_posted", F.lit(0)).alias("is_announcement"),
                          F.lit(1.0).alias("copywriting_impact_score"))


def announcement_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each padded ticket calendar day on which the series posted on either platform."""
    t = Tables(spark, folder)
    padded = padded_ticket_calendar(clean_transactions(t.ticket_txns, t.event_editions), t.event_editions)
    return announcement_flags(padded, posting_days_local(t))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: rows, date range, ticket and post totals and activity days of the unified table."""
    t = Tables(spark, folder)
    cal = materialize(_sales_calendar(t))  # used by both platforms' branches
    unified = mk.unified_totals(mk.attach_daily_features(mk.attach_daily_features(
        cal, so.instagram_daily(_ig(t))), _fb_daily(t)))
    joined = unified.join(cal.select(*DAY_KEYS, "tickets_sold"), DAY_KEYS)
    return joined.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.sum("tickets_sold").alias("total_tickets"), F.sum("marketing_total_posts").alias("total_posts"),
        F.count_if(F.col("marketing_activity_day") == 1).alias("activity_days"),
        F.count_if(F.col("marketing_activity_day") != 1).alias("inactive_days"))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names), written from what each job above returns; tests compare every job
# with its statement.

CLASSIFY_FACEBOOK_POST_TYPES_SQL = f"""
SELECT export_era, post_type, {FB_LABEL} AS post_type_label FROM (SELECT DISTINCT export_era, post_type FROM fb_posts)"""

INGEST_INSTAGRAM_POSTS_SQL = f"WITH {IG_CLEAN} SELECT * FROM ig_clean"

INGEST_FACEBOOK_POSTS_SQL = f"WITH {FB_CLEAN} SELECT * FROM fb_clean"

INSTAGRAM_DAILY_SQL = f"WITH {IG_DAILY} SELECT * FROM ig_daily"

FACEBOOK_DAILY_CORE_SQL = f"WITH {FB_CORE} SELECT * FROM fb_core"

FACEBOOK_POST_TYPE_COUNTS_SQL = f"""
WITH {FB_CLEAN}
SELECT series_id, post_date AS post_day,
       {", ".join(f"count(*) FILTER (WHERE post_type = 'FB-{t}') AS fb_{t}_posts_count" for t in FB_LABELS)}
FROM fb_clean WHERE publish_time IS NOT NULL AND permalink <> '' GROUP BY ALL"""

FACEBOOK_DAILY_CATEGORICAL_SQL = f"""
WITH {FB_CLEAN}
SELECT series_id, post_date AS post_day, CAST(coalesce(sum({CROSSPOSTED_FLAG}), 0) AS BIGINT) AS fb_crossposted_posts_count,
       count({CROSSPOSTED_FLAG}) AS fb_crossposted_data_available_posts_count,
       CAST(count({CROSSPOSTED_FLAG}) > 0 AS INTEGER) AS fb_crossposted_data_available,
       avg(avg_seconds_viewed) AS fb_avg_seconds_viewed_mean, count(DISTINCT source_file) AS fb_source_files_count
FROM fb_clean WHERE publish_time IS NOT NULL GROUP BY ALL"""

FACEBOOK_DAILY_META_SQL = f"""
WITH {FB_CLEAN}
SELECT series_id, post_date AS post_day,
       {", ".join(f"CASE WHEN {COUNT_TOTAL_VIEWS} > 0 THEN coalesce(sum({c}), 0.0) END AS fb_{c}_sum" for c in ["total_views", "organic_views", "promoted_views", "unique_impressions"])},
       {", ".join(f"CASE WHEN {COUNT_NEGATIVE_FEEDBACK} > 0 THEN coalesce(sum({c}), 0.0) END AS fb_{c}_sum" for c in ["negative_feedback", "unique_negative_feedback"])},
       CASE WHEN {COUNT_NEGATIVE_FEEDBACK} > 0 THEN CAST(coalesce(sum(has_promoted_views), 0) AS DOUBLE) END AS fb_has_promoted_views_posts_count,
       {COUNT_TOTAL_VIEWS} AS fb_total_views_data_available_posts, {COUNT_NEGATIVE_FEEDBACK} AS fb_negative_feedback_data_available_posts,
       CAST({COUNT_TOTAL_VIEWS} > 0 AS INTEGER) AS fb_views_data_available, CAST({COUNT_NEGATIVE_FEEDBACK} > 0 AS INTEGER) AS fb_negative_feedback_data_available
FROM fb_clean WHERE publish_time IS NOT NULL GROUP BY ALL"""

MERGE_PLATFORM_DAYS_SQL = f"""
WITH {IG_DAILY}, {FB_CORE.lstrip()}
SELECT coalesce(i.series_id, f.series_id) AS series_id, coalesce(i.post_day, f.post_day) AS post_day,
       coalesce(i.ig_posts_count, 0) AS ig_posts_count, coalesce(i.ig_likes_sum, 0.0) AS ig_likes_sum,
       coalesce(i.ig_reach_sum, 0.0) AS ig_reach_sum, coalesce(i.ig_views_sum, 0.0) AS ig_views_sum,
       coalesce(f.fb_posts_count, 0) AS fb_posts_count, coalesce(f.fb_total_engagement_sum, 0.0) AS fb_total_engagement_sum,
       coalesce(f.fb_total_reach_sum, 0.0) AS fb_total_reach_sum, coalesce(f.fb_total_clicks_sum, 0.0) AS fb_total_clicks_sum,
       coalesce(f.fb_video_views_3s_sum, 0.0) AS fb_video_views_3s_sum,
       coalesce(i.ig_has_post, 0) AS ig_has_post, coalesce(f.fb_has_post, 0) AS fb_has_post
FROM ig_daily i FULL OUTER JOIN fb_core f ON i.series_id = f.series_id AND i.post_day = f.post_day"""

POST_TYPE_COUNTS_MULTILABEL_SQL = (f"WITH {IG_CLEAN}, {FB_CLEAN.lstrip()} " + multilabel_counts_sql("ig_clean", "instagram")
                                                + " UNION ALL " + multilabel_counts_sql("fb_clean", "facebook"))

FACEBOOK_DAILY_FEATURES_SQL = f"WITH {FB_FEATURES} SELECT * FROM fb_features"

UNIFIED_MARKETING_DAILY_SQL = f"WITH {UNIFIED} SELECT * FROM unified"

MARKETING_HISTORY_FEATURES_SQL = f"""WITH {UNIFIED}
SELECT series_id, festival_year, sale_date,
  {", ".join(f"{lag0(c, k)} AS {c}_lag_{k}" for c in UNIFIED_TOTAL_NAMES + ["marketing_both_platforms_active"] for k in (1, 3, 7))},
  {", ".join(f"{roll0(c, n)} AS {c}_roll_{n}_prior" for c in UNIFIED_TOTAL_NAMES for n in (3, 7))},
  {", ".join(f"CASE WHEN {roll0(c, 7)} > 0 THEN {roll0(c, 3)} / {roll0(c, 7)} ELSE 0.0 END AS {c}_momentum_3_vs_7" for c in UNIFIED_TOTAL_NAMES[:3])}
FROM unified"""

DATASET_SUMMARY_SQL = f"""WITH {UNIFIED}
SELECT u.series_id, count(*) AS rows, min(u.sale_date) AS first_date, max(u.sale_date) AS last_date,
       sum(c.tickets_sold) AS total_tickets, sum(u.marketing_total_posts) AS total_posts,
       count(*) FILTER (WHERE u.marketing_activity_day = 1) AS activity_days,
       count(*) FILTER (WHERE u.marketing_activity_day <> 1) AS inactive_days
FROM unified u JOIN cal c USING (series_id, festival_year, sale_date) GROUP BY u.series_id"""

MARKETING_DATE_COVERAGE_SQL = f"""WITH {COVERAGE}
SELECT series_id, platform, count(*) FILTER (WHERE inside) AS days_inside, count(*) FILTER (WHERE NOT inside) AS days_outside
FROM (SELECT DISTINCT d.series_id, d.post_day, d.platform, c.sale_date IS NOT NULL AS inside
      FROM (SELECT series_id, post_day, 'instagram' AS platform FROM ig_daily
            UNION ALL SELECT series_id, post_day, 'facebook' FROM fb_core) d
      LEFT JOIN cal_days c ON c.series_id = d.series_id AND c.sale_date = d.post_day)
GROUP BY series_id, platform"""

EXCLUDED_MARKETING_TOTALS_SQL = f"""WITH {COVERAGE}
SELECT series_id, metric, total, outside, CASE WHEN total <> 0 THEN outside / total END AS outside_share FROM (
""" + " UNION ALL ".join(
    f"""SELECT d.series_id, '{m}' AS metric, CAST(sum(d.{m}) AS DOUBLE) AS total,
        CAST(coalesce(sum(d.{m}) FILTER (WHERE c.sale_date IS NULL), 0) AS DOUBLE) AS outside
      FROM {t} d LEFT JOIN cal_days c ON c.series_id = d.series_id AND c.sale_date = d.post_day GROUP BY d.series_id"""
    for t, m in EXCLUDED_METRIC_SOURCES) + ")"

ANNOUNCEMENT_FLAG_SQL = f"""WITH {PADDED}, {IG_CLEAN.lstrip()}, {FB_CLEAN.lstrip()},
posted AS (SELECT DISTINCT series_id, {local_date_sql('publish_time', "'Europe/Amsterdam'")} AS d FROM ig_clean WHERE publish_time IS NOT NULL
           UNION SELECT DISTINCT series_id, {local_date_sql('publish_time', "'Europe/Amsterdam'")} FROM fb_clean WHERE publish_time IS NOT NULL)
SELECT p.series_id, p.festival_year, p.sale_date, CAST(x.d IS NOT NULL AS INTEGER) AS is_announcement, 1.0 AS copywriting_impact_score
FROM padded p LEFT JOIN posted x ON x.series_id = p.series_id AND x.d = p.sale_date"""

ORDERED_POST_HISTORY_SQL = f"""SELECT row_number() OVER (ORDER BY publish_time NULLS LAST, platform, post_id, export_row) AS position,
  platform, series_id, post_id, publish_time, permalink, post_type, caption, source_file, export_row
FROM (SELECT 'instagram' AS platform, series_id, post_id, publish_time, permalink, post_type, caption, source_file, export_row
      FROM ({INGEST_INSTAGRAM_POSTS_SQL})
      UNION ALL SELECT 'facebook', series_id, post_id, publish_time, permalink, post_type, caption, source_file, export_row
      FROM ({INGEST_FACEBOOK_POSTS_SQL}))"""
