"""Artist lineups: stored playlist and profile payloads, genre mapping and
per-edition lineup features (popularity, headliner tiers, genre diversity).
"""

from __future__ import annotations

import difflib
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from turnstile.functions.parsing import parse_digits, strip_ws
from turnstile.functions.text import normalize_genre
from turnstile.operators.common import first_per_key, materialize
from turnstile.operators.tickets import EDITION_KEYS

# The eleven macro genres, in tie-break order (earlier wins).
MACRO_GENRES = ["punk_hardcore", "metal", "industrial", "electronic", "hip_hop", "rock_alt", "pop",
                "folk", "reggae", "classical", "other"]
FUZZY_CUTOFF = 0.8
OTHER_WEIGHT_FACTOR = 0.5


# ------------------------------------------------------------ stored payloads

def flatten_playlist_artists(pages: DataFrame) -> DataFrame:
    """Distinct artists per series, edition and playlist, with the first non-null name seen."""
    items = pages.select(
        "series_id", "festival_year", "page_no",
        F.substring_index(F.substring_index("playlist_url", "?", 1), "/", -1).alias("playlist_id"),
        F.posexplode("items").alias("item_pos", "item"))
    artists = (items.where(F.col("item.track").isNotNull() & F.col("item.track.artists").isNotNull())
               .select("series_id", "festival_year", "playlist_id", "page_no", "item_pos",
                       F.posexplode("item.track.artists").alias("artist_pos", "artist"))
               .where(F.col("artist").isNotNull() & F.col("artist.id").isNotNull()))
    named = F.when(F.col("artist.name").isNotNull(),
                   F.struct("page_no", "item_pos", "artist_pos", F.col("artist.name").alias("name")))
    return (artists.groupBy("series_id", "festival_year", "playlist_id", F.col("artist.id").alias("artist_id"))
            .agg(F.min(named).alias("_first"))
            .select("series_id", "festival_year", "playlist_id", "artist_id", F.col("_first.name").alias("playlist_name")))


def enrich_artists(flat: DataFrame, profiles: DataFrame, channels: DataFrame) -> DataFrame:
    """Playlist artists with their latest profile and the statistics of their top channel.

    Artists without a profile are dropped. The channel is the best-ranked
    search result whose name matches the playlist name, ignoring case and padding.
    """
    latest = first_per_key(profiles, ["artist_id"], [F.col("fetched_at").desc(), "name", "popularity"])
    top_channel = first_per_key(channels.withColumn("_key", F.lower(strip_ws("artist_name"))),
                                ["_key"], ["result_rank", "channel_id"])
    joined = (flat.join(latest.select("artist_id", F.col("name").alias("_pname"), "popularity",
                                      F.col("followers.total").alias("_followers"), "genres"), "artist_id")
              .withColumn("_key", F.lower(strip_ws("playlist_name")))
              .join(top_channel.select("_key", "subscriber_count", "view_count"), "_key", "left"))
    return joined.select(
        "series_id", "festival_year", "artist_id",
        F.when(F.coalesce(F.col("_pname"), F.lit("")) != "", F.col("_pname")).otherwise(F.col("playlist_name")).alias("name"),
        F.col("popularity").alias("score"), F.col("_followers").alias("followers"),
        F.coalesce(F.array_join("genres", ", "), F.lit("")).alias("genre"),
        parse_digits("subscriber_count").alias("youtube_subscribers"),
        parse_digits("view_count").alias("youtube_views"))


def artists_without_profile(flat: DataFrame, profiles: DataFrame) -> DataFrame:
    """Playlist artists that have no stored profile."""
    return flat.join(profiles.select("artist_id").distinct(), "artist_id", "left_anti")


# ------------------------------------------------------------------- genres

def explode_genres(artists: DataFrame) -> DataFrame:
    """One row per comma-separated genre piece of each artist row, with its normalised form."""
    pieces = F.when(F.col("genre").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.split("genre", ","))
    exploded = artists.select("artist_row_id", "series_id", "festival_year",
                              F.posexplode(pieces).alias("position", "raw_genre"))
    return exploded.select("artist_row_id", F.col("position").cast("int"), "series_id", "festival_year",
                           "raw_genre", normalize_genre("raw_genre").alias("genre"))


def rule_matches(genres: DataFrame, rules: DataFrame) -> DataFrame:
    """The first (lowest priority) rule whose keyword is a substring of each genre.

    Written as an equi-join: every substring of a genre whose length is a
    keyword length is matched against the keywords, so the work grows with the
    genre vocabulary and no genre is compared with every rule.
    """
    g = F.col("genre")
    lengths = sorted(r[0] for r in rules.where("keyword != ''").select(F.length("keyword")).distinct().collect())
    subs = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(g) - m + 1, F.lit(1))), _substring_fn(m)) for m in lengths]
    found = F.array_distinct(F.flatten(F.array(*subs))) if subs else F.array().cast("array<string>")
    candidates = genres.where(F.coalesce(g, F.lit("")) != "").select("genre", F.explode(found).alias("keyword"))
    hits = candidates.join(rules.select("keyword", "priority", "macro_genre"), "keyword")
    return hits.groupBy("genre").agg(F.min(F.struct("priority", "macro_genre")).alias("_r")).select(
        "genre", F.col("_r.macro_genre").alias("rule_macro"))


def _substring_fn(m: int):
    return lambda i: F.substring(F.col("genre"), i, m)


@F.pandas_udf(DoubleType())
def similarity(keyword: pd.Series, word: pd.Series) -> pd.Series:
    """The Ratcliff-Obershelp ratio of two words: twice the matched characters over all characters."""
    return pd.Series([difflib.SequenceMatcher(None, k, w, autojunk=False).ratio() for k, w in zip(keyword, word)], dtype="float64")


def letter_runs(word: str) -> Column:
    """What two words with a similarity of at least 0.8 have in common.

    So few of their letters go unmatched that some two letters in a row match. Only words of two and three letters can do
    without; these then begin alike.
    """
    w = F.col(word)
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(w) - 1, F.lit(1))), lambda i: F.substring(w, i, F.lit(2)))
    return F.array_distinct(F.when(F.length(w) <= 3, F.concat(pairs, F.array(F.concat(F.lit("^"), F.substring(w, 1, 1))))).otherwise(pairs))


def fuzzy_match_genres(genres: DataFrame, rules: DataFrame) -> DataFrame:
    """For genres no rule matches: the first word with a close keyword decides the macro genre.

    A keyword is close from a similarity of 0.8; the closest one counts, on ties the greatest. Shared letter runs
    propose the keywords that a word is compared with, so neither words nor rules are limited in number.
    """
    words = genres.select("genre", F.posexplode(F.split("genre", " ")).alias("at", "word")).where("word != ''")
    keywords = rules.where("keyword != ''").groupBy("keyword").agg(F.min(F.struct("priority", "macro_genre"))["macro_genre"].alias("_macro"))
    short, both = F.least(F.length("word"), F.length("keyword")), F.length("word") + F.length("keyword")
    pairs = (words.select("word").distinct().select("word", F.explode(letter_runs("word")).alias("run"))
             .join(keywords.select("keyword", F.explode(letter_runs("keyword")).alias("run")), "run")
             .where(10 * short >= 4 * both).select("word", "keyword").distinct())
    best = (pairs.withColumn("ratio", similarity("keyword", "word")).where(F.col("ratio") >= FUZZY_CUTOFF)
            .groupBy("word").agg(F.max(F.struct("ratio", "keyword"))["keyword"].alias("keyword")))
    first = words.join(best, "word").groupBy("genre").agg(F.min(F.struct("at", "word", "keyword")).alias("_m")).select(
        "genre", F.col("_m.word").alias("matched_token"), F.col("_m.keyword").alias("keyword"))
    return genres.join(first.join(keywords, "keyword"), "genre", "left").select(
        "genre", "matched_token", F.col("keyword").alias("matched_keyword"), F.coalesce("_macro", F.lit("other")).alias("macro_genre"))


def map_macro_genres(pieces: DataFrame, rules: DataFrame, fuzzy: bool = True) -> DataFrame:
    """Every distinct normalised genre with its rule macro and final macro genre.

    The result is the genre vocabulary, small next to the lineups; it is
    checkpointed once because every caller joins it back to the genre pieces,
    and so that the Python fallback step runs once per genre.
    """
    distinct = pieces.select("genre").distinct()
    matched = rule_matches(distinct, rules).withColumnRenamed("genre", "_matched_genre")
    ruled = distinct.join(matched, F.col("genre") == F.col("_matched_genre"), "left").select("genre", "rule_macro")
    if fuzzy:
        unmatched = ruled.where(F.col("rule_macro").isNull() & (F.coalesce(F.col("genre"), F.lit("")) != ""))
        fz = fuzzy_match_genres(unmatched.select("genre"), rules).select("genre", F.col("macro_genre").alias("_fuzzy"))
        ruled = ruled.join(fz, "genre", "left")
    else:
        ruled = ruled.withColumn("_fuzzy", F.lit(None).cast("string"))
    return materialize(ruled.select("genre", "rule_macro",
                                    F.coalesce("rule_macro", "_fuzzy", F.lit("other")).alias("macro_genre")))


# ---------------------------------------------------------------- features

def headliner_stats(artists: DataFrame) -> DataFrame:
    """Per edition: mean popularity overall and count and mean popularity per headliner tier."""
    tiers = {"headliner": F.col("headliner") == 1, "headliner_2": F.col("headliner_2") == 1,
             "headliner_combined": (F.col("headliner") == 1) | (F.col("headliner_2") == 1)}
    aggs = [F.avg("popularity_score").alias("avg_popularity"), F.avg("score").alias("avg_popularity_spotify")]
    for name, cond in tiers.items():
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(c).alias(f"num_{name}"),
                 F.avg(F.when(c, F.col("popularity_score"))).alias(f"{name}_popularity"),
                 F.avg(F.when(c, F.col("score"))).alias(f"{name}_popularity_spotify")]
    return artists.groupBy(*EDITION_KEYS).agg(*aggs)


def genre_shares(artists: DataFrame, pieces: DataFrame, macros: DataFrame) -> DataFrame:
    """Popularity-weighted share of each macro genre per edition; 'other' counts half."""
    lookup = macros.select(F.col("genre").alias("_macro_genre_key"), "macro_genre")
    per_row = (pieces.join(lookup, F.col("genre").eqNullSafe(F.col("_macro_genre_key")))
               .select("artist_row_id", "macro_genre").distinct())
    n_macros = per_row.groupBy("artist_row_id").agg(F.count(F.lit(1)).alias("_n"))
    weighted = (per_row.join(n_macros, "artist_row_id")
                .join(artists.select("artist_row_id", *EDITION_KEYS, "popularity_score"), "artist_row_id")
                .groupBy(*EDITION_KEYS, "macro_genre")
                .agg(F.sum(F.coalesce(F.col("popularity_score"), F.lit(0.0)) / F.col("_n")).alias("_w")))
    grid = (artists.select(*EDITION_KEYS).distinct()
            .select(*EDITION_KEYS, F.explode(F.array(*[F.lit(m) for m in MACRO_GENRES])).alias("macro_genre")))
    w = F.coalesce(F.col("_w"), F.lit(0.0))
    w = F.when(F.col("macro_genre") == "other", w * OTHER_WEIGHT_FACTOR).otherwise(w)
    full = grid.join(weighted, EDITION_KEYS + ["macro_genre"], "left").select(*EDITION_KEYS, "macro_genre", w.alias("weight"))
    total = F.sum("weight").over(Window.partitionBy(*EDITION_KEYS))
    return full.withColumn("share", F.when(total != 0, F.col("weight") / total).otherwise(F.lit(0.0)))


def genre_diversity(shares: DataFrame) -> DataFrame:
    """Normalised entropy, effective number and dominant macro genre of each edition's shares."""
    order = F.create_map(*[x for i, m in enumerate(MACRO_GENRES) for x in (F.lit(m), F.lit(i))])
    h = -F.sum(F.col("share") * F.log2(F.col("share") + F.lit(1e-9)))
    agg = shares.groupBy(*EDITION_KEYS).agg(
        h.alias("_h"), F.max("share").alias("dominant_genre_ratio"),
        F.max_by("macro_genre", F.struct(F.col("share"), -order[F.col("macro_genre")])).alias("dominant_genre"))
    return agg.select(*EDITION_KEYS, (F.col("_h") / F.lit(math.log2(len(MACRO_GENRES)))).alias("genre_entropy"),
                      F.pow(F.lit(2.0), F.col("_h")).alias("num_genres"), "dominant_genre_ratio", "dominant_genre")


def lineup_features(artists: DataFrame, rules_table: DataFrame, fuzzy: bool = True) -> DataFrame:
    """One row of fifteen lineup features per edition with artists.

    Checkpointed (one row per edition) since callers join it more than once,
    as the fallback to a series' latest lineup does.
    """
    pieces = explode_genres(artists)
    macros = map_macro_genres(pieces, rules_table, fuzzy)
    shares = genre_shares(artists, pieces, macros)
    return materialize(headliner_stats(artists).join(genre_diversity(shares), EDITION_KEYS))


LINEUP_NUMERIC = ["avg_popularity", "avg_popularity_spotify", "num_headliner", "headliner_popularity",
                  "headliner_popularity_spotify", "num_headliner_2", "headliner_2_popularity",
                  "headliner_2_popularity_spotify", "num_headliner_combined", "headliner_combined_popularity",
                  "headliner_combined_popularity_spotify", "genre_entropy", "num_genres", "dominant_genre_ratio"]


def attach_lineup_with_fallback(editions: DataFrame, features: DataFrame) -> DataFrame:
    """Lineup features per edition; editions without a lineup take the series' latest one."""
    years = features.select(*EDITION_KEYS)
    latest = years.groupBy("series_id").agg(F.max("festival_year").alias("_latest"))
    own = years.withColumn("_own", F.lit(1))
    chosen = (editions.select(*EDITION_KEYS).distinct()
              .join(own, EDITION_KEYS, "left")
              .join(latest, "series_id", "left")
              .select(*EDITION_KEYS, F.when(F.col("_own") == 1, F.col("festival_year"))
                      .otherwise(F.col("_latest")).alias("lineup_year")))
    feats = features.select("series_id", F.col("festival_year").alias("lineup_year"), *LINEUP_NUMERIC)
    return chosen.join(feats, ["series_id", "lineup_year"], "left").select(*EDITION_KEYS, "lineup_year", *LINEUP_NUMERIC)
