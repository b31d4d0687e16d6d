"""Social-media exports: cleaning, overlap resolution and daily aggregates.

Exports overlap (a newer file repeats posts of an older one with higher
metrics), so each platform is reduced to one row per permalink by an explicit
order, never by arrival. All null permalinks form one key; because the
reduction is a ``row_number() == 1`` filter, Spark limits every key to one row
per map task before the shuffle, so that shared null key cannot pile up in
one task. Daily aggregates keep "no post" (0) apart from "metric not in this
export era" (null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date, parse_instant, strip_ws, utc_date
from turnstile.functions.rules import FB_POST_TYPE_LABELS, IG_POST_TYPES, MULTILABEL_TYPE_TESTS, contains_any, fb_post_type_label
from turnstile.operators.common import first_per_key, ratio_or_zero
from turnstile.sources.tables import FB_METRICS, IG_METRICS

AMSTERDAM = "Europe/Amsterdam"
IG_HISTORY_FILE = "instagram_history.csv"
IG_CUTOVER_YEAR = 2025
IG_TEXT = ["post_id", "account_username", "account_name", "caption", "permalink", "post_type"]
IG_COLUMNS = ["post_id", "series_id", "account_username", "account_name", "caption", "duration_sec",
              "publish_time", "post_date", "permalink", "post_type", *IG_METRICS, "source_file", "export_row"]

FB_ERA_ORDER = ["2019", "2020", "2021", "2022", "2023", "2024", "sep2024", "sep2025"]
FB_NEW_ERA_METRICS = ["total_views", "organic_views", "promoted_views", "unique_impressions",
                      "estimated_earnings_usd", "advertising_cpm_usd", "negative_feedback",
                      "unique_negative_feedback"]
FB_NEW_ERA_TEXT = ["caption_type", "sponsored_content_status"]
FB_NEW_ERAS = ["sep2024", "sep2025"]
FB_ZEROED_2020_2024 = ["organic_reach", "promoted_reach", "video_views_3s", "video_views_1min",
                       "organic_video_views_3s", "promoted_video_views_3s"]
FB_2019_LACKS = ["is_crossposted", "ad_impressions"]
FB_TEXT = ["page_id", "page_name", "caption", "description", "permalink", "post_type", "is_shared_post",
           "is_crossposted", "caption_type", "sponsored_content_status"]
FB_COLUMNS = ["post_id", "series_id", "export_era", "source_file", "export_row", "page_id", "page_name",
              "caption", "description", "permalink", "post_type", "is_shared_post", "is_crossposted",
              "publish_time", "post_date", "caption_type", "sponsored_content_status", *FB_METRICS,
              "has_promoted_reach", "has_promoted_views"]
# The 18 summed daily metrics of the core Facebook table, in output order.
FB_CORE_SUMS = ["total_engagement", "reactions", "comments", "shares", "total_clicks", "link_clicks",
                "other_clicks", "video_clicks", "photo_clicks", "organic_reach", "promoted_reach",
                "total_reach", "video_views_3s", "video_views_1min", "organic_video_views_3s",
                "promoted_video_views_3s", "seconds_watched", "duration_sec"]
FB_CORE_AVERAGES = [("engagement", "total_engagement"), ("reactions", "reactions"), ("comments", "comments"),
                    ("shares", "shares"), ("clicks", "total_clicks"), ("reach", "total_reach"),
                    ("seconds_watched", "seconds_watched")]
IG_AVERAGES = ["views", "reach", "likes", "comments", "shares", "saves"]


# ---------------------------------------------------------------- Instagram

def clean_instagram_posts(raw: DataFrame, history_file: str = IG_HISTORY_FILE,
                          cutover_year: int = IG_CUTOVER_YEAR, tz: str = AMSTERDAM) -> DataFrame:
    """Merge newer Instagram exports into the post history, one row per permalink.

    New-export rows count from the cutover UTC year on, one per post; then
    history and new rows are reduced by permalink, the lowest export row (the
    history) winning. Missing metrics become 0 and missing text ''.
    """
    posts = raw.withColumn("publish_time", parse_instant("publish_time"))
    history = posts.where(F.col("source_file") == history_file)
    new = posts.where((F.col("source_file") != history_file)
                      & (F.year(utc_date("publish_time")) >= cutover_year))
    new = first_per_key(new, ["post_id"], ["export_row", "source_file"])
    merged = first_per_key(history.unionByName(new), ["permalink"], ["export_row", "source_file", "post_id"])
    return merged.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in IG_TEXT
          else F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in IG_METRICS or c == "duration_sec"
          else local_date("publish_time", tz).alias("post_date") if c == "post_date"
          else F.col(c)
          for c in IG_COLUMNS])


def instagram_daily(posts: DataFrame, day: Column | None = None) -> DataFrame:
    """Per series and ``day`` (by default the UTC day): post count, metric sums, per-post averages and type counts."""
    dated = posts.where(F.col("publish_time").isNotNull()).withColumn("post_day", utc_date("publish_time") if day is None else day)
    pt = strip_ws("post_type")
    type_counts = [F.count_if(pt == label).alias(f"ig_{name}_posts_count") for label, name in IG_POST_TYPES]
    other = F.count_if(~F.coalesce(pt.isin(*[label for label, _ in IG_POST_TYPES]), F.lit(False)))
    daily = dated.groupBy("series_id", "post_day").agg(
        F.count(F.lit(1)).alias("ig_posts_count"),
        *[F.sum(m).alias(f"ig_{m}_sum") for m in IG_METRICS],
        *type_counts, other.alias("ig_other_posts_count"))
    return daily.select(
        "series_id", "post_day", "ig_posts_count", *[f"ig_{m}_sum" for m in IG_METRICS],
        *[ratio_or_zero(f"ig_{m}_sum", "ig_posts_count").alias(f"ig_avg_{m}_per_post") for m in IG_AVERAGES],
        *[f"ig_{name}_posts_count" for _, name in IG_POST_TYPES], "ig_other_posts_count",
        F.lit(1).alias("ig_has_post"))


# ----------------------------------------------------------------- Facebook

def _era_rank(era: Column) -> Column:
    expr = None
    for i, e in enumerate(FB_ERA_ORDER):
        expr = F.when(era == e, i) if expr is None else expr.when(era == e, i)
    return expr.otherwise(len(FB_ERA_ORDER))


def conform_facebook_posts(raw: DataFrame) -> DataFrame:
    """Put posts of every export era on one schema, before deduplication.

    Columns an era's export lacks are null; carried numbers default to 0 and
    carried text to ''. Eras 2020 to 2024 carry only total reach, and 2019's
    total reach is organic plus promoted.
    """
    era = F.col("export_era")
    new_era = era.isin(*FB_NEW_ERAS)
    mid_era = era.isin("2020", "2021", "2022", "2023", "2024")

    def lacks(c: str) -> Column | None:
        if c in FB_NEW_ERA_METRICS or c in FB_NEW_ERA_TEXT:
            return ~new_era
        if c in FB_2019_LACKS:
            return era == "2019"
        return None

    out = {}
    for c in FB_METRICS + FB_TEXT:
        filled = F.coalesce(F.col(c), F.lit(0.0) if c in FB_METRICS else F.lit(""))
        if c in FB_ZEROED_2020_2024:
            filled = F.when(mid_era, F.lit(0.0)).otherwise(filled)
        cond = lacks(c)
        out[c] = filled if cond is None else F.when(cond, F.lit(None).cast("double" if c in FB_METRICS else "string")).otherwise(filled)
    reach_2019 = F.coalesce(F.col("organic_reach"), F.lit(0.0)) + F.coalesce(F.col("promoted_reach"), F.lit(0.0))
    out["total_reach"] = F.when(era == "2019", reach_2019).otherwise(out["total_reach"])
    published = parse_instant("publish_time")
    conformed = raw.select(
        "post_id", "series_id", "export_era", "source_file", "export_row",
        *[out[c].alias(c) for c in FB_TEXT if c != "post_type"],
        fb_post_type_label("post_type", "export_era").alias("post_type"),
        published.alias("publish_time"), utc_date(published).alias("post_date"),
        *[out[c].alias(c) for c in FB_METRICS])
    return conformed.withColumns({
        "has_promoted_reach": (F.col("promoted_reach") > 0).cast("int"),
        "has_promoted_views": F.when(new_era, (F.col("promoted_views") > 0).cast("int")),
    })


def without_publish_time(raw: DataFrame) -> DataFrame:
    """Exported rows of either platform whose publish time is missing or unreadable, with the text that stands there."""
    return raw.where(parse_instant("publish_time").isNull()).select("source_file", "export_row", "series_id", "post_id", "publish_time")


def clean_facebook_posts(raw: DataFrame) -> DataFrame:
    """Facebook posts of every era, one row per permalink: the earliest era, then the lowest export row."""
    conformed = conform_facebook_posts(raw).withColumn("_era_rank", _era_rank(F.col("export_era")))
    first = first_per_key(conformed, ["permalink"], ["_era_rank", "export_row", "source_file", "post_id"])
    return first.select(*FB_COLUMNS)


def _yes_no(c: str) -> Column:
    v = F.lower(strip_ws(c))
    return F.when(v == "yes", 1).when(v == "no", 0)


def facebook_daily(posts: DataFrame, day: Column | None = None) -> DataFrame:
    """All Facebook daily features per series and ``day`` (by default the UTC day) in one aggregation.

    Core sums and averages, post-type counts, crosspost availability, mean
    seconds viewed, export file count, and the newer-era sums that stay null
    on days when no post carried the metric.
    """
    dated = posts.where(F.col("publish_time").isNotNull()).withColumn("post_day", F.col("post_date") if day is None else day)
    has_link = F.coalesce(F.col("permalink") != "", F.lit(False))
    views_n = F.count("total_views")
    feedback_n = F.count("negative_feedback")

    def gated(n: Column, x: Column) -> Column:
        return F.when(n > 0, F.coalesce(F.sum(x), F.lit(0.0)))

    cross = _yes_no("is_crossposted")
    agg = dated.groupBy("series_id", "post_day").agg(
        F.count_if(has_link).alias("fb_posts_count"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(f"fb_{m}_sum") for m in FB_CORE_SUMS],
        F.avg(F.coalesce(F.col("duration_sec"), F.lit(0.0))).alias("fb_duration_sec_mean"),
        F.count_if(F.lower(strip_ws("is_shared_post")) == "yes").alias("fb_shared_posts_count"),
        F.coalesce(F.sum("has_promoted_reach"), F.lit(0)).cast("bigint").alias("fb_promoted_reach_posts_count"),
        *[F.count_if(has_link & (F.col("post_type") == f"FB-{t}")).alias(f"fb_{t}_posts_count")
          for t in FB_POST_TYPE_LABELS],
        F.coalesce(F.sum(cross), F.lit(0)).cast("bigint").alias("fb_crossposted_posts_count"),
        F.count(cross).alias("fb_crossposted_data_available_posts_count"),
        F.avg("avg_seconds_viewed").alias("fb_avg_seconds_viewed_mean"),
        F.count_distinct("source_file").alias("fb_source_files_count"),
        gated(views_n, F.col("total_views")).alias("fb_total_views_sum"),
        gated(views_n, F.col("organic_views")).alias("fb_organic_views_sum"),
        gated(views_n, F.col("promoted_views")).alias("fb_promoted_views_sum"),
        gated(views_n, F.col("unique_impressions")).alias("fb_unique_impressions_sum"),
        gated(feedback_n, F.col("negative_feedback")).alias("fb_negative_feedback_sum"),
        gated(feedback_n, F.col("unique_negative_feedback")).alias("fb_unique_negative_feedback_sum"),
        gated(feedback_n, F.col("has_promoted_views").cast("double")).alias("fb_has_promoted_views_posts_count"),
        views_n.alias("fb_total_views_data_available_posts"),
        feedback_n.alias("fb_negative_feedback_data_available_posts"))
    return agg.select(
        "series_id", "post_day", "fb_posts_count", *[f"fb_{m}_sum" for m in FB_CORE_SUMS],
        "fb_duration_sec_mean", "fb_shared_posts_count", "fb_promoted_reach_posts_count",
        *[ratio_or_zero(f"fb_{src}_sum", "fb_posts_count").alias(f"fb_avg_{name}_per_post")
          for name, src in FB_CORE_AVERAGES],
        F.lit(1).alias("fb_has_post"),
        *[f"fb_{t}_posts_count" for t in FB_POST_TYPE_LABELS],
        "fb_crossposted_posts_count", "fb_crossposted_data_available_posts_count",
        (F.col("fb_crossposted_data_available_posts_count") > 0).cast("int").alias("fb_crossposted_data_available"),
        "fb_avg_seconds_viewed_mean", "fb_source_files_count",
        "fb_total_views_sum", "fb_organic_views_sum", "fb_promoted_views_sum", "fb_unique_impressions_sum",
        "fb_negative_feedback_sum", "fb_unique_negative_feedback_sum", "fb_has_promoted_views_posts_count",
        "fb_total_views_data_available_posts", "fb_negative_feedback_data_available_posts",
        (F.col("fb_total_views_data_available_posts") > 0).cast("int").alias("fb_views_data_available"),
        (F.col("fb_negative_feedback_data_available_posts") > 0).cast("int").alias("fb_negative_feedback_data_available"))


FB_CORE_COLUMNS = (["series_id", "post_day", "fb_posts_count"] + [f"fb_{m}_sum" for m in FB_CORE_SUMS]
                   + ["fb_duration_sec_mean", "fb_shared_posts_count", "fb_promoted_reach_posts_count"]
                   + [f"fb_avg_{n}_per_post" for n, _ in FB_CORE_AVERAGES] + ["fb_has_post"])
FB_TYPE_COLUMNS = ["series_id", "post_day"] + [f"fb_{t}_posts_count" for t in FB_POST_TYPE_LABELS]
FB_CATEGORICAL_COLUMNS = ["series_id", "post_day", "fb_crossposted_posts_count",
                          "fb_crossposted_data_available_posts_count", "fb_crossposted_data_available",
                          "fb_avg_seconds_viewed_mean", "fb_source_files_count"]
FB_META_COLUMNS = ["series_id", "post_day", "fb_total_views_sum", "fb_organic_views_sum",
                   "fb_promoted_views_sum", "fb_unique_impressions_sum", "fb_negative_feedback_sum",
                   "fb_unique_negative_feedback_sum", "fb_has_promoted_views_posts_count",
                   "fb_total_views_data_available_posts", "fb_negative_feedback_data_available_posts",
                   "fb_views_data_available", "fb_negative_feedback_data_available"]


def facebook_post_type_counts(posts: DataFrame) -> DataFrame:
    """Per series and UTC day with a post that has a permalink: counts per post-type label."""
    dated = posts.where(F.col("publish_time").isNotNull() & (F.col("permalink") != ""))
    return (dated.groupBy("series_id", F.col("post_date").alias("post_day"))
            .agg(*[F.count_if(F.col("post_type") == f"FB-{t}").alias(f"fb_{t}_posts_count")
                   for t in FB_POST_TYPE_LABELS]))


# ------------------------------------------------------------ Cross-platform

def multilabel_type_counts(posts: DataFrame, platform: str, tz: str = AMSTERDAM) -> DataFrame:
    """Posts per series and local day by independent substring tests on the post type."""
    pt = F.lower(F.col("post_type"))
    dated = posts.where(F.col("publish_time").isNotNull()).withColumn("post_day", local_date("publish_time", tz))
    counts = [F.count_if(contains_any(pt, kws)).alias(f"{name}_posts") for name, kws in MULTILABEL_TYPE_TESTS]
    counts.append(F.count_if(pt.contains("video") & ~pt.contains("reel")).alias("video_posts"))
    if platform == "facebook":
        counts += [F.count_if(pt.contains("link")).alias("link_posts"),
                   F.count_if(contains_any(pt, ["status", "text"])).alias("text_posts")]
    else:
        counts += [F.lit(None).cast("bigint").alias("link_posts"), F.lit(None).cast("bigint").alias("text_posts")]
    agg = dated.groupBy("series_id", "post_day").agg(F.count(F.lit(1)).alias("posts"), *counts)
    typed = sum((F.coalesce(F.col(f"{n}_posts"), F.lit(0)) for n in
                 ["reel", "image", "carousel", "video", "link", "text"]), F.lit(0))
    return agg.select(F.lit(platform).alias("platform"), "series_id", "post_day", "posts", "reel_posts",
                      "image_posts", "carousel_posts", "video_posts", "link_posts", "text_posts",
                      F.greatest(F.col("posts") - typed, F.lit(0)).cast("bigint").alias("other_posts"))
