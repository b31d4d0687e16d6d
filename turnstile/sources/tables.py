"""Declared schemas of the raw export tables and a reader for a folder of them.

Raw exports keep their text as text (times, quantities, dates); the cleaning
operators parse it. Reading with a declared schema keeps a changed export
from silently changing types downstream, and lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from turnstile.operators.common import require_columns

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FB_METRICS = [
    "duration_sec", "total_engagement", "reactions", "comments", "shares", "total_clicks",
    "link_clicks", "other_clicks", "video_clicks", "photo_clicks", "organic_reach",
    "promoted_reach", "total_reach", "video_views_3s", "video_views_1min",
    "organic_video_views_3s", "promoted_video_views_3s", "seconds_watched",
    "avg_seconds_viewed", "ad_impressions", "total_views", "organic_views", "promoted_views",
    "unique_impressions", "estimated_earnings_usd", "advertising_cpm_usd",
    "negative_feedback", "unique_negative_feedback",
]

IG_METRICS = ["views", "reach", "likes", "shares", "comments", "saves", "follows"]

SCHEMAS: dict[str, T.StructType] = {
    "ticket_txns": _schema(
        ("txn_id", L), ("series_id", L), ("festival_year", I), ("order_ref", S), ("created", S),
        ("quantity", S), ("product_name", S), ("source_file", S), ("ingested_at", TS)),
    "daily_sales_exports": _schema(
        ("series_id", L), ("source_ticket_file", S), ("row_no", L), ("sale_date", S),
        ("festival_year", I), ("days_to_event", I), ("tickets_sold", D), ("is_event_day", I)),
    "partner_daily_sales": _schema(
        ("series_id", L), ("source_ticket_file", S), ("row_no", L), ("sale_date", S),
        ("festival_year", I), ("days_to_event", I), ("tickets_sold", D), ("is_event_day", I)),
    "event_editions": _schema(
        ("series_id", L), ("festival_year", I), ("festival_date", DT),
        ("event_days", T.ArrayType(DT)), ("ambassador_expires", DT), ("timezone", S)),
    "ig_posts": _schema(
        ("post_id", S), ("series_id", L), ("account_username", S), ("account_name", S),
        ("caption", S), ("duration_sec", D), ("publish_time", S), ("permalink", S),
        ("post_type", S), *[(m, D) for m in IG_METRICS], ("source_file", S), ("export_row", L)),
    "fb_posts": _schema(
        ("post_id", S), ("series_id", L), ("export_era", S), ("source_file", S),
        ("export_row", L), ("page_id", S), ("page_name", S), ("caption", S), ("description", S),
        ("permalink", S), ("post_type", S), ("is_shared_post", S), ("is_crossposted", S),
        ("publish_time", S), ("caption_type", S), ("sponsored_content_status", S),
        *[(m, D) for m in FB_METRICS]),
    "social_files": _schema(("file_id", L), ("series_id", L), ("file_name", S), ("header", T.ArrayType(S))),
    "social_file_lines": _schema(("file_id", L), ("line_no", L), ("cells", T.ArrayType(S))),
    "header_aliases": _schema(("priority", I), ("platform", S), ("header", S), ("column_name", S)),
    "lineup_artists": _schema(
        ("artist_row_id", L), ("series_id", L), ("festival_year", I), ("name", S), ("score", I),
        ("followers", L), ("genre", S), ("youtube_subscribers", L), ("youtube_views", L),
        ("headliner", I), ("headliner_2", I), ("popularity_score", D)),
    "playlist_pages": _schema(
        ("page_id", L), ("series_id", L), ("festival_year", I), ("playlist_url", S),
        ("page_no", I), ("fetched_at", TS),
        ("items", T.ArrayType(T.StructType([T.StructField("track", T.StructType([
            T.StructField("artists", T.ArrayType(T.StructType([
                T.StructField("id", S), T.StructField("name", S)])))]))])))),
    "artist_profiles": _schema(
        ("artist_id", S), ("name", S), ("popularity", I),
        ("followers", T.StructType([T.StructField("total", L)])),
        ("genres", T.ArrayType(S)), ("fetched_at", TS)),
    "artist_channels": _schema(
        ("channel_id", S), ("artist_name", S), ("result_rank", I), ("channel_title", S),
        ("subscriber_count", S), ("view_count", S)),
    "genre_rules": _schema(("priority", I), ("keyword", S), ("macro_genre", S)),
    "stop_words": _schema(("word", S)),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with its declared schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazily scanned tables of one folder; each name is scanned once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def require(self, name: str, columns: list[str]) -> None:
        """Fail when the table's own files lack any of ``columns``; a declared schema would fill them with nulls."""
        require_columns(self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet"), columns, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]
