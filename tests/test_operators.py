"""Operators on small hand-built tables, including the worked examples of each job."""

from __future__ import annotations

import datetime as dt
import difflib
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F
from turnstile.operators import lineup as lu
from turnstile.operators import quality as qa
from turnstile.operators.common import CheckFailed, enforce, first_per_key, history_columns
from turnstile.operators.features import add_momentum, momentum_specs, sales_by_load_day, sales_history_as_known
from turnstile.operators.tickets import DAY_KEYS, EDITION_KEYS, choose_transaction_rows, clean_transactions
from turnstile.sources.tables import SCHEMAS

D = dt.date


def daily(spark, values, start=D(2024, 1, 1), series=1, year=2024):
    rows = [(series, year, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id long, festival_year int, sale_date date, tickets_sold double")


def test_history_windows_example(spark):
    specs = [("lag1", "lag", "tickets_sold", 1), ("roll3", "roll", "tickets_sold", 3), ("cum", "cum", "tickets_sold", 0)]
    out = daily(spark, [1, 2, 3, 4, 5]).select("sale_date", *history_columns(EDITION_KEYS, "sale_date", specs))
    rows = out.orderBy("sale_date").collect()
    assert [r.lag1 for r in rows] == [0, 1, 2, 3, 4]
    assert [r.roll3 for r in rows] == [0, 1, 3, 6, 9]
    assert [r.cum for r in rows] == [0, 1, 3, 6, 10]


def test_history_never_crosses_editions(spark):
    a = daily(spark, [5, 5, 5], year=2023)
    b = daily(spark, [7, 7], start=D(2024, 1, 4), year=2024)
    specs = [("lag1", "lag", "tickets_sold", 1)]
    rows = a.unionByName(b).select(*DAY_KEYS, *history_columns(EDITION_KEYS, "sale_date", specs)).orderBy("sale_date").collect()
    assert [r.lag1 for r in rows] == [0, 5, 5, 0, 7]


def test_late_loads_count_from_the_day_after(spark):
    # One ticket of 1 May is loaded on 3 May at noon, and one of 2 May on 3 May just before and at midnight in Amsterdam.
    loaded = [(D(2024, 5, 1), "2024-05-03 10:00:00"), (D(2024, 5, 2), "2024-05-03 21:59:59"), (D(2024, 5, 2), "2024-05-03 22:00:00")]
    clean = spark.createDataFrame([(1, 2024, day, 1.0, "Other", at) for day, at in loaded],
                                  "series_id long, festival_year int, sale_date date, ticket_count double, ticket_type string, at string")
    clean = clean.withColumn("ingested_at", F.to_timestamp(F.concat("at", F.lit("+00:00"))))
    editions = spark.createDataFrame([(1, "Europe/Amsterdam")], "series_id long, timezone string")
    rows = sales_history_as_known(daily(spark, [1, 2, 0, 0, 0, 0, 0, 0, 0, 0], start=D(2024, 5, 1)), sales_by_load_day(clean, editions))
    got = [tuple(r)[3:] for r in rows.orderBy("sale_date").collect()]
    assert got == [(0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 3), (0, 2, 2, 1), (0, 3, 3, 0), (0, 3, 3, 0), (0, 3, 3, 0), (0, 3, 3, 0), (0, 2, 3, 0), (0, 0, 3, 0)]


def test_momentum_example(spark):
    hist = daily(spark, [1, 2, 3, 4, 5]).select(*DAY_KEYS, "tickets_sold", *history_columns(
        EDITION_KEYS, "sale_date", momentum_specs(["tickets_sold"])))
    rows = add_momentum(hist, ["tickets_sold"]).orderBy("sale_date").collect()
    assert [round(r.tickets_sold_momentum_3_vs_7, 9) for r in rows] == [0, 1, 1, 1, 0.9]


def test_first_per_key_keeps_order_first_and_null_keys_together(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), (None, 5, "n1"), (None, 3, "n2"), ("b", 1, "z")],
                               "k string, pos int, v string")
    rows = first_per_key(df, ["k"], ["pos"]).collect()
    assert sorted((r.k or "", r.v) for r in rows) == [("", "n2"), ("a", "y"), ("b", "z")]


def test_enforce_raises_only_on_failures(spark):
    ok = spark.createDataFrame([(1, True)], "k int, passed boolean")
    assert enforce(ok) is ok
    with pytest.raises(CheckFailed):
        enforce(spark.createDataFrame([(1, True), (2, False)], "k int, passed boolean"))


def test_genre_normalisation_examples(spark):
    df = spark.createDataFrame([(1, 1, 2024, "Post_Punk, R&B,K-Pop, rhythm and blues,psych/rock"), (2, 1, 2024, None),
                                (3, 1, 2024, "")], "artist_row_id long, series_id long, festival_year int, genre string")
    rows = lu.explode_genres(df).orderBy("artist_row_id", "position").collect()
    assert [(r.artist_row_id, r.position, r.genre) for r in rows] == [
        (1, 0, "post punk"), (1, 1, "rnb"), (1, 2, "k pop"), (1, 3, "rnb"), (1, 4, "psych rock"),
        (2, 0, None), (3, 0, "")]


def closest(spark, words, keywords):
    rules = spark.createDataFrame([(n, k, f"macro {k}") for n, k in enumerate(keywords)], "priority int, keyword string, macro_genre string")
    return {r.genre: r for r in lu.fuzzy_match_genres(spark.createDataFrame([(w,) for w in words], "genre string"), rules).collect()}


def test_fuzzy_matching_examples(spark):
    keywords = ["metal", "reggae", "punk", "hardcore", "rock", "folk"]
    got = closest(spark, ["metel", "regae", "funk", "zzz  hardcor regae"], keywords)
    assert {g: (r.matched_token, r.matched_keyword, r.macro_genre) for g, r in got.items()} == {
        "metel": ("metel", "metal", "macro metal"), "regae": ("regae", "reggae", "macro reggae"), "funk": (None, None, "other"),
        "zzz  hardcor regae": ("hardcor", "hardcore", "macro hardcore")}


def test_no_close_keyword_is_missed(spark):
    # Random words of few letters, so that many pairs lie near the limit, and all short ones.
    draw = random.Random(3)
    short = ["".join(w) for n in (1, 2, 3) for w in itertools.product("abc", repeat=n)]
    words, keywords = (sorted({"".join(draw.choices("abcd", k=draw.randint(3, 12))) for _ in range(400)} | set(draw.sample(short, 25))) for _ in range(2))
    expected = {w: (difflib.get_close_matches(w, keywords, n=1, cutoff=0.8) or [None])[0] for w in words}
    assert 100 < sum(k is not None for k in expected.values()) < len(words)
    assert {w: r.matched_keyword for w, r in closest(spark, words, keywords).items()} == expected


def test_genre_diversity_example(spark):
    artists = spark.createDataFrame([(1, 1, 2024, "metal", 50.0), (2, 1, 2024, "zzz", 100.0)],
                                    "artist_row_id long, series_id long, festival_year int, genre string, popularity_score double")
    rules_table = spark.createDataFrame([(1, "metal", "metal")], "priority int, keyword string, macro_genre string")
    pieces = lu.explode_genres(artists)
    macros = lu.map_macro_genres(pieces, rules_table)
    shares = {r.macro_genre: r.share for r in lu.genre_shares(artists, pieces, macros).collect()}
    assert shares["metal"] == 0.5 and shares["other"] == 0.5 and sum(shares.values()) == 1.0
    div = lu.genre_diversity(lu.genre_shares(artists, pieces, macros)).first()
    assert abs(div.num_genres - 2.0) < 1e-6 and div.dominant_genre == "metal" and div.dominant_genre_ratio == 0.5


def test_all_zero_shares_pick_first_genre(spark):
    artists = spark.createDataFrame([(1, 1, 2024, "metal", None)],
                                    "artist_row_id long, series_id long, festival_year int, genre string, popularity_score double")
    rules_table = spark.createDataFrame([(1, "metal", "metal")], "priority int, keyword string, macro_genre string")
    pieces = lu.explode_genres(artists)
    shares = lu.genre_shares(artists, pieces, lu.map_macro_genres(pieces, rules_table))
    assert lu.genre_diversity(shares).first().dominant_genre == "punk_hardcore"


def test_order_check_chunks_agree_with_one_window(spark):
    # Times deliberately out of order across and inside chunks.
    values = [3, 1, 2, None, 5, 4, 4, 6, 0, None, 7, 8]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)] + [("g", 0, 1), ("g", 1, 2)],
                               "file string, pos long, v int")
    brute = {}
    for f in ("f", "g"):
        seq = [v for ff, _, v in sorted(((r.file, r.pos, r.v) for r in df.collect())) if ff == f and v is not None]
        brute[f] = (len(seq), sum(1 for a, b in zip(seq, seq[1:]) if b < a))
    for chunk in (1, 2, 3, 100):
        got = {r.file: (r.rows, r.decreases) for r in qa.order_check(df, "file", "pos", "v", chunk_rows=chunk).collect()}
        assert got == brute, chunk


def test_transactions_are_sorted_by_a_hash_of_their_ids_first(spark):
    # Made-up exports of one transaction; the later one repeats it.
    rows = [("1000-1", "b.csv", "2024-02-02"), ("1000-1", "a.csv", "2024-02-01"), ("1000-2", "b.csv", "2024-02-02")]
    txns = spark.createDataFrame(rows, "txn_id string, source_file string, ingested_at string").selectExpr(
        "*", "'2024-01-01 10:00:00' AS created", "'1' AS quantity", "'Day' AS product_name", "1L AS series_id", "2024 AS festival_year")
    chosen = choose_transaction_rows(txns)
    assert chosen.columns == txns.columns
    assert sorted((r.txn_id, r.source_file) for r in chosen.collect()) == [("1000-1", "a.csv"), ("1000-2", "b.csv")]
    assert "Sort [_id_hash#" in chosen._jdf.queryExecution().executedPlan().toString()


def test_purchase_times_are_parsed_once(spark):
    # Made-up exports of one transaction; the earlier one decides.
    rows = [(1, "b.csv", "2024-02-02", "1/2/2024 9:05"), (1, "a.csv", "2024-02-01", "2024-01-01 23:30:00Z"), (2, "a.csv", "2024-02-01", "soon")]
    txns = spark.createDataFrame(rows, "txn_id long, source_file string, ingested_at string, created string").selectExpr(
        "*", "'1' AS quantity", "'Day' AS product_name", "1L AS series_id", "2024 AS festival_year").repartition(2)
    clean = clean_transactions(txns, spark.createDataFrame([], SCHEMAS["event_editions"]))
    assert [(r.txn_id, r.source_file, str(r.sale_date)) for r in clean.collect()] == [(1, "a.csv", "2024-01-02")]
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as timestamp)") == 1
