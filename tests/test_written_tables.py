"""Tables that jobs write, their order, and the reports beside them."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from turnstile.plans import forecast, lineup, marketing, tickets
from turnstile.session import checkpoint_dir
from turnstile.sources.sinks import stored_in_order
from turnstile.sources.tables import Tables


def test_rows_are_numbered_as_they_lie_across_files(spark):
    # Without this, small ranges are put into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        shuffled = spark.range(1000).select(F.when(F.col("id") % 100 > 0, F.col("id") * 7919 % 1000).alias("at"), "id").repartition(5)
        found = stored_in_order(shuffled, "ordered", [F.asc_nulls_last("at"), F.asc("id")])
        files = len(found.inputFiles())
        rows = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files > 1
    assert [r[0] for r in rows] == list(range(1, 1001))
    assert [r[1:] for r in rows] == sorted((r[1:] for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_an_empty_table_has_no_positions(spark):
    assert stored_in_order(spark.createDataFrame([], "at int"), "ordered", [F.asc("at")]).count() == 0


@pytest.fixture
def written(spark):
    """A function that reads what has been written under a name since the test began."""
    folder = checkpoint_dir(spark)
    before = set(os.listdir(folder))

    def read(name):
        (path,) = [p for p in glob.glob(f"{folder}/{name}-*") if os.path.basename(p) not in before and len(os.path.basename(p)) < len(name) + 16]
        return spark.read.parquet(path)

    return read


def test_post_histories_report_unreadable_times(spark, odd, written):
    t = Tables(spark, odd)
    posts = marketing.ingest_facebook_posts(spark, odd)
    marketing.ingest_instagram_posts(spark, odd)
    for name, raw, history in (("instagram", t.ig_posts, "instagram-history"), ("facebook", t.fb_posts, "facebook-history")):
        report = written(f"{name}-posts-without-time")
        assert report.where("publish_time like '____-__-__ __:__:__'").count() == 0 < report.count() < raw.count()
        assert written(history).where("publish_time is null").join(report, ["source_file", "export_row"], "left_anti").count() == 0
    assert written("facebook-history").count() == posts.count()


def test_lineups_lie_in_order_by_edition(spark, small, written):
    artists = lineup.extract_lineup_artists(spark, small)
    table = written("lineup-artists").select("series_id", "festival_year", F.lower("name").alias("name"), F.col("_metadata.file_path").alias("file"),
                                             F.col("_metadata.row_index").alias("at"))
    editions = {}
    for r in table.orderBy("file", "at").collect():
        editions.setdefault((r.series_id, r.festival_year), []).append(r.name)
    assert editions and all(names == sorted(names) for names in editions.values())
    assert sum(map(len, editions.values())) == artists.count()
    missing = written("artists-without-profile")
    assert missing.count() > 0 == missing.join(Tables(spark, small).artist_profiles, "artist_id", "left_semi").count()


def test_tickets_and_features_lie_by_edition(spark, small, written):
    for job, name in ((tickets.ingest_ticket_txns, "tickets"), (forecast.model_feature_table, "model-features")):
        rows = job(spark, small)
        assert all("/festival_year=" in f for f in rows.inputFiles()) and rows.count() == written(name).count() > 0
    (report,) = written("model-features-zero-filled").collect()
    assert 0 < report.marketing_zero_filled_rows < report.rows == written("model-features").count()


def test_the_exported_model_table_is_computed_once(spark, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    days = spark.range(5).selectExpr("id AS series_id", "2024 AS festival_year", "date'2024-01-01' AS sale_date", "1.5D AS tickets_sold")
    monkeypatch.setattr(forecast, "_model_table", lambda tables: days.mapInArrow(counted, days.schema))
    assert forecast.export_model_table(spark, "unused").count() == 5
    assert computed.value == 5
