"""The model table: one row per series, edition and day of the padded ticket
calendar with the sales target and every feature of the baseline and final
forecasting models, computed in one pass over one window partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date
from turnstile.operators.common import history_columns
from turnstile.operators.features import AMBASSADOR_DEFAULT_DAYS
from turnstile.operators.tickets import DAY_KEYS, EDITION_KEYS, editions_table

AMSTERDAM = "Europe/Amsterdam"

MODEL_COLUMNS = [
    "series_id", "festival_year", "sale_date", "tickets_sold", "days_since_sales_open", "sales_lag_1",
    "sales_roll_3_prior", "sales_roll_7_prior", "sales_roll_14_prior", "is_announcement", "sales_lag_14",
    "full_weekend_roll_3d", "marketing_total_engagement_roll_7_prior", "full_weekend_lag_1d",
    "fb_total_engagement_sum_roll_7_prior", "fb_total_reach_sum_roll_7_prior", "sales_lag_7",
    "sales_roll_30_prior", "cumulative_sales_prior", "days_until_ambassador_expires",
]
FINAL_FEATURES = [
    "days_since_sales_open", "sales_lag_1", "sales_roll_3_prior", "sales_roll_7_prior", "sales_roll_14_prior",
    "is_announcement", "sales_lag_14", "full_weekend_roll_3d", "marketing_total_engagement_roll_7_prior",
    "full_weekend_lag_1d", "fb_total_engagement_sum_roll_7_prior", "fb_total_reach_sum_roll_7_prior",
]
BASELINE_FEATURES = [
    "sales_lag_1", "sales_lag_7", "sales_lag_14", "sales_roll_3_prior", "sales_roll_7_prior",
    "sales_roll_14_prior", "sales_roll_30_prior", "cumulative_sales_prior",
]
# Column names some downstream tools expect for the full-weekend ticket features.
EXPORT_HEADER_NAMES = {"full_weekend_roll_3d": "Full Weekend_roll_3d", "full_weekend_lag_1d": "Full Weekend_lag_1d"}


def daily_marketing_local(ig_posts: DataFrame, fb_posts: DataFrame, tz: str = AMSTERDAM) -> DataFrame:
    """Per series and local day: Facebook engagement and reach sums, Instagram interactions
    (likes, comments, shares; no saves), and that the series posted at all."""
    fb = (fb_posts.where(F.col("publish_time").isNotNull())
          .select("series_id", local_date("publish_time", tz).alias("sale_date"),
                  F.coalesce("total_engagement", F.lit(0.0)).alias("_fe"), F.coalesce("total_reach", F.lit(0.0)).alias("_fr"),
                  F.lit(0.0).alias("_ig")))
    ig = (ig_posts.where(F.col("publish_time").isNotNull())
          .select("series_id", local_date("publish_time", tz).alias("sale_date"), F.lit(0.0).alias("_fe"),
                  F.lit(0.0).alias("_fr"), (F.col("likes") + F.col("comments") + F.col("shares")).alias("_ig")))
    return fb.unionByName(ig).groupBy("series_id", "sale_date").agg(
        F.sum("_fe").alias("fb_total_engagement_sum"), F.sum("_fr").alias("fb_total_reach_sum"),
        F.sum("_ig").alias("_ig_interactions"), F.lit(1).alias("_posted"))


def model_feature_table(padded: DataFrame, marketing: DataFrame, editions: DataFrame) -> DataFrame:
    """Target and model features for every day of the padded ticket calendar; no nulls remain."""
    ed = editions_table(editions).select(*EDITION_KEYS, "ambassador_expires")
    base = (padded.select(*DAY_KEYS, "tickets_sold", "full_weekend", "ambassador")
            .join(marketing, ["series_id", "sale_date"], "left")
            .join(ed, EDITION_KEYS, "left")
            .select(*DAY_KEYS, "tickets_sold", "full_weekend", "ambassador", "ambassador_expires",
                    F.coalesce("_posted", F.lit(0)).alias("is_announcement"),
                    F.coalesce("fb_total_engagement_sum", F.lit(0.0)).alias("fb_total_engagement_sum"),
                    F.coalesce("fb_total_reach_sum", F.lit(0.0)).alias("fb_total_reach_sum"),
                    (F.coalesce("fb_total_engagement_sum", F.lit(0.0))
                     + F.coalesce("_ig_interactions", F.lit(0.0))).alias("marketing_total_engagement")))
    edition = Window.partitionBy(*EDITION_KEYS)
    specs = [("sales_lag_1", "lag", "tickets_sold", 1), ("sales_lag_7", "lag", "tickets_sold", 7),
             ("sales_lag_14", "lag", "tickets_sold", 14), ("sales_roll_3_prior", "roll", "tickets_sold", 3),
             ("sales_roll_7_prior", "roll", "tickets_sold", 7), ("sales_roll_14_prior", "roll", "tickets_sold", 14),
             ("sales_roll_30_prior", "roll", "tickets_sold", 30), ("cumulative_sales_prior", "cum", "tickets_sold", 0),
             ("full_weekend_lag_1d", "lag", "full_weekend", 1), ("full_weekend_roll_3d", "roll", "full_weekend", 3),
             ("fb_total_engagement_sum_roll_7_prior", "roll", "fb_total_engagement_sum", 7),
             ("fb_total_reach_sum_roll_7_prior", "roll", "fb_total_reach_sum", 7),
             ("marketing_total_engagement_roll_7_prior", "roll", "marketing_total_engagement", 7)]
    first_amb = F.min(F.when(F.col("ambassador") > 0, F.col("sale_date"))).over(edition)
    expiry = F.coalesce(F.col("ambassador_expires"), F.date_add(first_amb, AMBASSADOR_DEFAULT_DAYS))
    wide = base.select(
        *DAY_KEYS, "tickets_sold", "is_announcement",
        F.datediff("sale_date", F.min("sale_date").over(edition)).alias("days_since_sales_open"),
        F.coalesce(F.greatest(F.datediff(expiry, F.col("sale_date")), F.lit(0)), F.lit(0)).alias("days_until_ambassador_expires"),
        *history_columns(EDITION_KEYS, "sale_date", specs))
    return wide.select(*MODEL_COLUMNS)


def zero_filled_report(padded: DataFrame, marketing: DataFrame) -> DataFrame:
    """How many calendar days had no marketing row, so their marketing features were filled with 0."""
    joined = padded.select("series_id", "sale_date").join(marketing, ["series_id", "sale_date"], "left")
    return joined.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("_posted").isNull()).alias("marketing_zero_filled_rows"))
