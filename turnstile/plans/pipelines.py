"""End-to-end tables: the prediction table built from raw transactions, and the
training table built from daily sales files.

Both tables are one wide row per series, edition and day. They are built in
layers of single ``select`` statements over one window partitioning (series
and edition, ordered by day), so each layer sorts every partition once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date
from turnstile.operators import features as feat
from turnstile.operators import lineup as lu
from turnstile.operators import marketing as mk
from turnstile.operators import social as so
from turnstile.operators.calendar import combine_daily_files, continuous_calendar, kept_lines
from turnstile.operators.common import enforce, history_columns, materialize
from turnstile.operators.model_table import FINAL_FEATURES
from turnstile.operators.tickets import DAY_KEYS, EDITION_KEYS, clean_transactions, editions_table, padded_ticket_calendar
from turnstile.sources.tables import Tables

AMSTERDAM = "Europe/Amsterdam"

# Columns dropped from the training table: Instagram counts that never vary, and sparse sums that only the newest Facebook exports have.
PRUNED_COLUMNS = ["ig_video_posts_count", "ig_other_posts_count", "fb_total_views_sum", "fb_organic_views_sum", "fb_promoted_views_sum",
                  "fb_unique_impressions_sum", "fb_negative_feedback_sum", "fb_unique_negative_feedback_sum",
                  "fb_has_promoted_views_posts_count", "marketing_total_views_meta_if_available"]

HISTORY_IG = ["posts_count", "likes_sum", "comments_sum", "saves_sum", "reach_sum", "views_sum", "follows_sum",
              "reel_posts_count", "carousel_posts_count", "image_posts_count"]
HISTORY_FB = ["posts_count", "total_engagement_sum", "total_reach_sum", "total_clicks_sum", "video_views_3s_sum", "comments_sum", "shares_sum"]
# Features that the prediction table's summary looks for: the final model's, and the offer countdown.
SUMMARY_FEATURES = [*FINAL_FEATURES, "days_until_ambassador_expires"]


# ------------------------------------------------------------ prediction table

def prediction_table(padded: DataFrame, ig_daily: DataFrame, fb_daily: DataFrame, editions: DataFrame, lineup: DataFrame) -> DataFrame:
    """The model-ready table: tickets per type, marketing, calendar, history, countdowns and lineup."""
    base = mk.attach_daily_features(mk.attach_daily_features(padded, ig_daily), fb_daily)
    layer = mk.unified_totals(base, include_saves=False, keep=[c for c in base.columns if c not in (*DAY_KEYS, "ig_has_post", "fb_has_post")])
    specs = (feat.sales_history_specs()
             + [(f"ig_{c}_{n}d_prior", "roll", f"ig_{c}", n) for c in HISTORY_IG for n in (3, 7, 14)]
             + feat.momentum_specs([f"fb_{c}" for c in HISTORY_FB] + mk.UNIFIED_TOTALS)
             + feat.ticket_type_history_specs())
    ed = editions_table(editions).select(*EDITION_KEYS, "ambassador_expires")
    edition = Window.partitionBy(*EDITION_KEYS)
    first_amb = F.min(F.when(F.col("ambassador") > 0, F.col("sale_date"))).over(edition)
    expiry = F.coalesce(F.col("ambassador_expires"), F.date_add(first_amb, feat.AMBASSADOR_DEFAULT_DAYS))
    days_left = F.coalesce(F.greatest(F.datediff(expiry, F.col("sale_date")), F.lit(0)), F.lit(0))
    wide = layer.join(ed, EDITION_KEYS, "left").select(
        "*", *history_columns(EDITION_KEYS, "sale_date", specs), *feat.calendar_parts(),
        F.datediff("sale_date", F.min("sale_date").over(edition)).alias("days_since_sales_open"),
        days_left.alias("days_until_ambassador_expires"))
    return (wide.drop("ambassador_expires")
            .withColumn("is_ambassador_expired", (F.col("days_until_ambassador_expires") == 0).cast("int"))
            .join(lineup.drop("lineup_year"), EDITION_KEYS, "left")
            .withColumns({"is_announcement": (F.col("marketing_platforms_active_count") > 0).cast("int"),
                          "copywriting_impact_score": F.lit(1.0)}))


def finalize(df: DataFrame, keep_null=(*mk.NULLABLE_FB_COLUMNS, "marketing_total_views_meta_if_available")) -> DataFrame:
    """Numbers with null as 0, except declared unknowns."""
    numeric = {c for c, t in df.dtypes if t in ("int", "bigint", "double")}
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in numeric and c not in keep_null else F.col(c)
                       for c in df.columns])


def prediction_summary(table: DataFrame, features: Sequence[str] = tuple(SUMMARY_FEATURES)) -> DataFrame:
    """One row per edition: rows, date range, tickets, posts, days with and without marketing, and the features that are always 0."""
    active = F.count_if(F.col("marketing_activity_day") == 1)
    largest = table.groupBy(*EDITION_KEYS).agg(
        F.count(F.lit(1)).alias("rows"), F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.sum("tickets_sold").alias("total_tickets"), F.sum(F.col("marketing_total_posts").cast("double")).alias("total_posts"),
        active.alias("active_days"), (F.count(F.lit(1)) - active).alias("inactive_days"),
        *[F.max(F.abs(F.coalesce(F.col(c), F.lit(0)))).alias(f"_{c}") for c in features])
    absent = F.filter(F.array(*[F.when(F.col(f"_{c}") == 0, F.lit(c)) for c in features]), lambda c: c.isNotNull())
    return largest.withColumn("absent_model_features", absent).drop(*[f"_{c}" for c in features])


def build_prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """For every edition at once: daily tickets per type, both platforms' marketing by Amsterdam day,
    calendar, history, countdown and lineup features in one model-ready table."""
    t = Tables(spark, folder)
    day = local_date("publish_time", AMSTERDAM)
    # The daily calendar feeds several joins and windows; it is one row per edition and day, so it is computed once and kept.
    padded = materialize(padded_ticket_calendar(clean_transactions(t.ticket_txns, t.event_editions), t.event_editions))
    lineup = lu.attach_lineup_with_fallback(editions_table(t.event_editions),
                                            lu.lineup_features(t.lineup_artists, t.genre_rules))
    return finalize(prediction_table(padded, so.instagram_daily(so.clean_instagram_posts(t.ig_posts), day),
                                     so.facebook_daily(so.clean_facebook_posts(t.fb_posts), day), t.event_editions, lineup))


def prediction_table_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction table in one row per edition, with the model features that have no data."""
    return prediction_summary(build_prediction_table(spark, folder))


# -------------------------------------------------------------- training table

def training_table(merged: DataFrame, lineup: DataFrame) -> DataFrame:
    """Calendar days with both platforms' features, plus unified totals, history windows, pruning,
    calendar parts, days since opening and the edition's lineup columns as ``artist_*``."""
    joined = mk.unified_totals(merged, keep=[c for c in merged.columns if c not in (*DAY_KEYS, "ig_has_post", "fb_has_post")])
    specs = (feat.momentum_specs(["tickets_sold"] + mk.UNIFIED_TOTALS)
             + [(f"marketing_both_platforms_active_lag_{k}", "lag", "marketing_both_platforms_active", k) for k in (1, 3, 7)])
    opened = F.min("sale_date").over(Window.partitionBy(*EDITION_KEYS))
    hist = joined.select("*", *history_columns(EDITION_KEYS, "sale_date", specs), *feat.calendar_parts(), opened.alias("sales_open_date"))
    hist = feat.add_momentum(hist, ["tickets_sold"] + mk.MOMENTUM_TOTALS).withColumn(
        "days_since_sales_open", F.datediff("sale_date", "sales_open_date"))
    artist = lineup.select(*EDITION_KEYS, *[F.col(c).alias(f"artist_{c}") for c in lu.LINEUP_NUMERIC])
    return hist.drop(*PRUNED_COLUMNS).join(artist, EDITION_KEYS, "left")


class TrainingSteps(NamedTuple):
    """The tables on the way to the training table."""

    files: list[DataFrame]
    stacked: DataFrame
    calendar: DataFrame
    merged: DataFrame
    table: DataFrame


def training_steps(t: Tables) -> TrainingSteps:
    """Stack the shops' own and their partners' daily files, fill the calendar, and attach marketing and lineups."""
    files = [combine_daily_files(t.daily_sales_exports), combine_daily_files(t.partner_daily_sales)]
    stacked = files[0].unionByName(files[1])
    calendar = materialize(continuous_calendar(stacked, t.event_editions))
    merged = mk.attach_daily_features(mk.attach_daily_features(calendar, so.instagram_daily(so.clean_instagram_posts(t.ig_posts))),
                                      so.facebook_daily(so.clean_facebook_posts(t.fb_posts)))
    merged = materialize(merged)
    return TrainingSteps(files, stacked, calendar, merged, training_table(merged, lu.lineup_features(t.lineup_artists, t.genre_rules)))


def build_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """The training table chained from validated daily sales files through the continuous calendar,
    both platforms' daily features, unified totals, history windows, pruning and lineup columns."""
    return training_steps(Tables(spark, folder)).table


def column_report(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: nulls, distinct values (null is one; fractions count to six places) and type."""
    types = dict(table.dtypes)
    text = [(F.round(c, 6) + 0.0 if types[c] == "double" else F.col(c)).cast("string").alias(c) for c in columns]
    values = table.select(*text).unpivot([], list(columns), "column_name", "value").groupBy("column_name", "value").count()
    named = F.create_map(*[F.lit(x) for c in columns for x in (c, types[c].upper())])
    return values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).alias("missing_count"),
        F.count(F.lit(1)).alias("distinct_values")).withColumn("data_type", named[F.col("column_name")])


def added_column_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values, distinct values and type of the calendar, opening and lineup columns of the training table."""
    added = ["month", "weekday", "weekofyear", "is_weekend", "sales_open_date", "days_since_sales_open"]
    return column_report(build_training_table(spark, folder), added + [f"artist_{c}" for c in lu.LINEUP_NUMERIC])


def preservation_report(steps: TrainingSteps) -> DataFrame:
    """Rows and tickets before and after every step of the training table; passed when both stay the same."""
    def side(step: str, name: str, df: DataFrame, counted: Column = F.lit(True)) -> DataFrame:
        return df.agg(F.lit(step).alias("step"), F.lit(name).alias("side"), F.count_if(counted).alias("n"),
                      F.coalesce(F.sum("tickets_sold"), F.lit(0.0)).alias("tickets"))

    sides = [*[side("stack", "in", f) for f in steps.files], side("stack", "out", steps.stacked),
             side("fill_calendar", "in", kept_lines(steps.stacked)),
             side("fill_calendar", "out", steps.calendar, F.col("was_original_ticket_row") == 1),
             side("join_marketing", "in", steps.calendar), side("join_marketing", "out", steps.merged),
             side("join_lineup", "in", steps.merged), side("join_lineup", "out", steps.table)]
    total = lambda name, value: F.sum(F.when(F.col("side") == name, F.col(value)))
    report = reduce(DataFrame.unionByName, sides).groupBy("step").agg(
        total("in", "n").alias("rows_in"), total("out", "n").alias("rows_out"),
        total("in", "tickets").alias("tickets_in"), total("out", "tickets").alias("tickets_out"))
    return report.withColumn("passed", (F.col("rows_in") == F.col("rows_out")) & (F.abs(F.col("tickets_in") - F.col("tickets_out")) <= 1e-4))


def row_preservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that no step towards the training table loses or multiplies rows or tickets; fail if one does."""
    return enforce(materialize(preservation_report(training_steps(Tables(spark, folder)))), what="row preservation")
