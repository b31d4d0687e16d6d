"""Parsing of raw export values and the keyword rules, on hand-made values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from turnstile.functions.parsing import local_date, parse_date_text, parse_instant, parse_locale_number, utc_date
from turnstile.functions.rules import fb_post_type_label, ticket_type


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_instants_accept_listed_styles_only(spark):
    values = ["2024-01-01 23:30:00+00:00", "2024-01-01T23:30:00Z", " 2024-01-01 23:30:00 ", "2024-01-01T23:30:00.5+02:00",
              "1/2/2024 9:05", "12/31/2023 23:59", "2023-02-30 10:00:00", "31-02-2024 25:00", "n/a", "", None,
              "2024-01-01", "2024-01-01 24:00:00"]
    rows = one_column(spark, values).select("v", parse_instant("v").alias("t")).collect()
    got = {r.v: r.t for r in rows}
    assert got["2024-01-01 23:30:00+00:00"] == dt.datetime(2024, 1, 1, 23, 30)
    assert got["2024-01-01T23:30:00Z"] == dt.datetime(2024, 1, 1, 23, 30)
    assert got[" 2024-01-01 23:30:00 "] == dt.datetime(2024, 1, 1, 23, 30)
    assert got["2024-01-01T23:30:00.5+02:00"] == dt.datetime(2024, 1, 1, 21, 30, 0, 500000)
    assert got["1/2/2024 9:05"] == dt.datetime(2024, 1, 2, 9, 5)
    assert got["12/31/2023 23:59"] == dt.datetime(2023, 12, 31, 23, 59)
    for bad in ["2023-02-30 10:00:00", "31-02-2024 25:00", "n/a", "", None, "2024-01-01", "2024-01-01 24:00:00"]:
        assert got[bad] is None, bad


def test_local_and_utc_dates_differ_near_midnight(spark):
    df = one_column(spark, ["2024-01-01 23:30:00+00:00", "2024-07-01 22:30:00+00:00"]).select(parse_instant("v").alias("t"))
    rows = df.select(local_date("t", "Europe/Amsterdam").alias("l"), utc_date("t").alias("u")).collect()
    assert [(r.l, r.u) for r in rows] == [(dt.date(2024, 1, 2), dt.date(2024, 1, 1)), (dt.date(2024, 7, 2), dt.date(2024, 7, 1))]


def test_local_date_ignores_session_time_zone(spark):
    df = one_column(spark, ["2024-01-01 23:30:00+00:00"]).select(parse_instant("v").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(local_date("t", "Europe/Amsterdam").alias("l"), utc_date("t").alias("u")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.l, row.u) == (dt.date(2024, 1, 2), dt.date(2024, 1, 1))


def test_dutch_counts(spark):
    cases = {"1.250": 1250.0, "2,0": 2.0, " 3 ": 3.0, "-2": -2.0, "n/a": 0.0, "twee": 0.0, "-": 0.0, "1-2": 0.0,
             "": 0.0, None: 0.0, "1 000": 1000.0, "1.234,5": 1234.5, ",5": 0.5}
    rows = one_column(spark, list(cases)).select("v", parse_locale_number("v").alias("n")).collect()
    assert {r.v: r.n for r in rows} == cases


def test_date_texts(spark):
    rows = one_column(spark, ["2024-03-01", " 3/1/2024 ", "2024-02-30", "junk", None]).select(
        "v", parse_date_text("v").alias("d")).collect()
    assert {r.v: r.d for r in rows} == {"2024-03-01": dt.date(2024, 3, 1), " 3/1/2024 ": dt.date(2024, 3, 1),
                                        "2024-02-30": None, "junk": None, None: None}


def test_ticket_types_first_rule_wins(spark):
    cases = {"Ambassador camping": "Ambassador", "Friday pass": "Single Day", "Zaterdag dagkaart": "Other",
             "  EARLYBIRD combi ": "Early Bird", "Weekendticket": "Full Weekend", "Camping Friday": "Camping",
             "3-Day Pass": "Full Weekend", None: "Other"}
    rows = one_column(spark, list(cases)).select("v", ticket_type("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_facebook_labels_depend_on_era(spark):
    df = spark.createDataFrame([("Reels", "sep2025"), ("Reels", "sep2024"), (" Foto ", "sep2025"), ("Album", "2022"),
                                ("Status", "2019"), ("Tekst", "sep2025"), (None, "2020"), ("Videos", "2021")],
                               "post_type string, era string")
    rows = df.select("post_type", "era", fb_post_type_label("post_type", "era").alias("l")).collect()
    assert [r.l for r in rows] == ["FB-reel", "FB-other", "FB-photo", "FB-other", "FB-other", "FB-text", "FB-other", "FB-video"]


def test_the_expression_for_purchase_times_stays_short(spark):
    # Every filter and date built on it repeats it; a long one leaves Spark's compiled code.
    shown = repr(parse_instant("created")).lower()
    assert 2 <= shown.count("rlike") + shown.count("regexp") <= 3 and len(shown) < 2000
    texts = ["8/5/2023 8:12\t", "\x0b2024-06-11 17:35:11-05:30\r\n", "2024-06-11T17:35:11.5", "13/5/2023 8:12", "2024-06-11 17:35:11 Z"]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, created string").orderBy("n")
    assert [r[0] for r in rows.select(F.unix_millis(parse_instant("created"))).collect()] == [1691223120000, 1718147111000, 1718127311500, None, None]
