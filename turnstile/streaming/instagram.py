"""The merged Instagram post history kept current while export rows arrive as a stream.

Rows arrive in export order. A newer-export row counts only from the cutover
UTC year on and only as the first arrival of its post; any row is kept only as
the first arrival of its permalink (all missing permalinks share one key).
Kept rows are appended and never replaced, so the history only grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.parsing import parse_instant, utc_date
from turnstile.operators.common import first_per_key
from turnstile.operators.social import IG_CUTOVER_YEAR, IG_HISTORY_FILE, clean_instagram_posts
from turnstile.sources.tables import SCHEMAS
from turnstile.streaming.state import read_all, read_before, write_batch

POSTS = "posts"
SEEN_POSTS = "seen_post_ids"
SEEN_LINKS = "seen_permalinks"
NULL_KEY = "\u0000"


def apply_instagram_batch(batch: DataFrame, batch_id: int, out: str,
                          history_file: str = IG_HISTORY_FILE, cutover_year: int = IG_CUTOVER_YEAR) -> None:
    spark = batch.sparkSession
    rows = batch.withColumn("_t", parse_instant("publish_time"))
    history = rows.where(F.col("source_file") == history_file)
    new = rows.where((F.col("source_file") != history_file) & (F.year(utc_date("_t")) >= cutover_year))
    new = first_per_key(new, ["post_id"], ["export_row", "source_file"])
    seen_posts = read_before(spark, f"{out}/{SEEN_POSTS}", batch_id, "post_id string")
    new = new.join(seen_posts, "post_id", "left_anti").cache()
    write_batch(new.select("post_id").distinct(), f"{out}/{SEEN_POSTS}", batch_id)
    candidates = history.unionByName(new).withColumn("_link", F.coalesce("permalink", F.lit(NULL_KEY)))
    first = first_per_key(candidates, ["_link"], ["export_row", "source_file", "post_id"])
    seen_links = read_before(spark, f"{out}/{SEEN_LINKS}", batch_id, "_link string")
    kept = first.join(seen_links, "_link", "left_anti").cache()
    write_batch(kept.select("_link"), f"{out}/{SEEN_LINKS}", batch_id)
    raw_columns = [f.name for f in SCHEMAS["ig_posts"].fields]
    write_batch(kept.select(*raw_columns), f"{out}/{POSTS}", batch_id)
    new.unpersist()
    kept.unpersist()


def start_instagram_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet Instagram export rows landing in ``source``."""
    stream = (spark.readStream.schema(SCHEMAS["ig_posts"]).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source))
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: apply_instagram_batch(df, bid, out)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def post_history(spark: SparkSession, out: str) -> DataFrame:
    """The merged history so far, cleaned like the batch job (defaults, dates)."""
    kept = read_all(spark, f"{out}/{POSTS}", SCHEMAS["ig_posts"]).drop("batch_id")
    return clean_instagram_posts(kept)
