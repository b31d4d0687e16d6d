"""Marketing on the sales calendar: attaching both platforms' daily features
to calendar days, cross-platform totals, activity flags and coverage reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.common import history_columns, ratio_or_zero
from turnstile.operators.features import add_momentum, momentum_specs
from turnstile.operators.tickets import DAY_KEYS, EDITION_KEYS

# Facebook daily sums that stay null when no post of the day carried the metric.
NULLABLE_FB_COLUMNS = ["fb_total_views_sum", "fb_organic_views_sum", "fb_promoted_views_sum",
                       "fb_unique_impressions_sum", "fb_negative_feedback_sum",
                       "fb_unique_negative_feedback_sum", "fb_has_promoted_views_posts_count",
                       "fb_avg_seconds_viewed_mean"]

UNIFIED_TOTALS = ["marketing_total_posts", "marketing_total_reach", "marketing_total_engagement",
                  "marketing_total_views_core", "marketing_total_comments", "marketing_total_shares"]
MOMENTUM_TOTALS = ["marketing_total_posts", "marketing_total_reach", "marketing_total_engagement"]


def attach_daily_features(calendar: DataFrame, daily: DataFrame, keep_null=NULLABLE_FB_COLUMNS) -> DataFrame:
    """Left-join daily platform features onto calendar days of the same series.

    Features on days outside the calendar are dropped; missing values become
    0, except the columns in ``keep_null``, where unknown stays null.
    """
    feats = [c for c in daily.columns if c not in ("series_id", "post_day")]
    joined = calendar.join(daily.withColumnRenamed("post_day", "sale_date"), ["series_id", "sale_date"], "left")
    return joined.select(*calendar.columns, *[
        F.col(c) if c in keep_null else F.coalesce(F.col(c), F.lit(0)).cast(daily.schema[c].dataType).alias(c)
        for c in feats])


def unified_totals(merged: DataFrame, include_saves: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Cross-platform totals, activity flags and per-post averages of a calendar with both platforms.

    ``keep`` names further columns of ``merged`` that go before the totals.
    """
    ig_eng = F.col("ig_likes_sum") + F.col("ig_comments_sum") + F.col("ig_shares_sum")
    if include_saves:
        ig_eng = ig_eng + F.col("ig_saves_sum")
    both = (F.col("ig_has_post") == 1) & (F.col("fb_has_post") == 1)
    total_posts = (F.col("ig_posts_count") + F.col("fb_posts_count")).cast("double")
    out = merged.select(
        *DAY_KEYS, *keep, "ig_has_post", "fb_has_post",
        ig_eng.alias("ig_total_engagement_sum"),
        total_posts.alias("marketing_total_posts"),
        (F.col("ig_reach_sum") + F.col("fb_total_reach_sum")).alias("marketing_total_reach"),
        (ig_eng + F.col("fb_total_engagement_sum")).alias("marketing_total_engagement"),
        (F.col("ig_views_sum") + F.col("fb_video_views_3s_sum")).alias("marketing_total_views_core"),
        (F.col("ig_comments_sum") + F.col("fb_comments_sum")).alias("marketing_total_comments"),
        (F.col("ig_shares_sum") + F.col("fb_shares_sum")).alias("marketing_total_shares"),
        F.col("fb_total_clicks_sum").alias("marketing_total_clicks_known"),
        F.col("fb_link_clicks_sum").alias("marketing_link_clicks_known"),
        (total_posts > 0).cast("int").alias("marketing_activity_day"),
        both.cast("int").alias("marketing_both_platforms_active"),
        ((F.col("ig_has_post") == 1) & (F.col("fb_has_post") == 0)).cast("int").alias("marketing_only_instagram_active"),
        ((F.col("ig_has_post") == 0) & (F.col("fb_has_post") == 1)).cast("int").alias("marketing_only_facebook_active"),
        (F.col("ig_has_post") + F.col("fb_has_post")).cast("int").alias("marketing_platforms_active_count"),
        (F.col("ig_views_sum") + F.col("fb_total_views_sum")).alias("marketing_total_views_meta_if_available"))
    return out.select(
        *[c for c in out.columns if c != "marketing_total_views_meta_if_available"],
        ratio_or_zero("marketing_total_reach", "marketing_total_posts").alias("marketing_avg_reach_per_post"),
        ratio_or_zero("marketing_total_engagement", "marketing_total_posts").alias("marketing_avg_engagement_per_post"),
        ratio_or_zero("marketing_total_views_core", "marketing_total_posts").alias("marketing_avg_views_per_post_core"),
        "marketing_total_views_meta_if_available")


def marketing_history(unified: DataFrame) -> DataFrame:
    """Lags 1, 3, 7 and prior 3- and 7-day sums of the totals, lags of the both-platforms flag,
    and 3-vs-7 momentum of posts, reach and engagement."""
    specs = (momentum_specs(UNIFIED_TOTALS + ["marketing_both_platforms_active"], rolls=())
             + momentum_specs(UNIFIED_TOTALS, lags=()))
    hist = unified.select(*DAY_KEYS, *history_columns(EDITION_KEYS, "sale_date", specs))
    return add_momentum(hist, MOMENTUM_TOTALS)


def date_coverage(posting_days: DataFrame, calendar: DataFrame, platform: str) -> DataFrame:
    """Per series: distinct posting days inside and outside the sales calendar (any edition)."""
    cal_days = calendar.select("series_id", F.col("sale_date").alias("post_day"), F.lit(1).alias("_in")).distinct()
    days = posting_days.select("series_id", "post_day").distinct().join(cal_days, ["series_id", "post_day"], "left")
    return days.groupBy("series_id").agg(
        F.lit(platform).alias("platform"),
        F.count_if(F.col("_in").isNotNull()).alias("days_inside"),
        F.count_if(F.col("_in").isNull()).alias("days_outside"))


def excluded_totals(daily: DataFrame, calendar: DataFrame, metrics: list[str]) -> DataFrame:
    """Per series and metric: total, the part on days outside the calendar, and its share."""
    cal_days = calendar.select("series_id", F.col("sale_date").alias("post_day"), F.lit(1).alias("_in")).distinct()
    flagged = daily.join(cal_days, ["series_id", "post_day"], "left")
    long = flagged.unpivot(["series_id", "_in"], metrics, "metric", "value")
    agg = long.groupBy("series_id", "metric").agg(
        F.sum(F.col("value").cast("double")).alias("total"),
        F.coalesce(F.sum(F.when(F.col("_in").isNull(), F.col("value").cast("double"))), F.lit(0.0)).alias("outside"))
    return agg.withColumn("outside_share", F.when(F.col("total") != 0, F.col("outside") / F.col("total")))
