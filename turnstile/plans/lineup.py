"""Jobs over artist lineups and stored artist payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import lineup as lu
from turnstile.operators.tickets import EDITION_KEYS, editions_table
from turnstile.plans.reference_sql import ENRICHED, FLAT, GENRE_NORM
from turnstile.sources.sinks import stored
from turnstile.sources.tables import Tables


def headliner_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition: mean artist popularity and count and mean popularity per headliner tier."""
    return lu.headliner_stats(Tables(spark, folder).lineup_artists)


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Every artist's genre text split into normalised genre names, one row per piece."""
    return lu.explode_genres(Tables(spark, folder).lineup_artists)


def map_macro_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct normalised genre mapped to a macro genre by ordered keyword rules, fuzzy fallback."""
    t = Tables(spark, folder)
    return lu.map_macro_genres(lu.explode_genres(t.lineup_artists), t.genre_rules)


def fuzzy_match_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Genres no keyword rule matches, classified by the closest keyword to one of their words."""
    t = Tables(spark, folder)
    ruled = lu.map_macro_genres(lu.explode_genres(t.lineup_artists), t.genre_rules, fuzzy=False)
    unmatched = ruled.where(F.col("rule_macro").isNull() & (F.coalesce(F.col("genre"), F.lit("")) != ""))
    return lu.fuzzy_match_genres(unmatched.select("genre"), t.genre_rules)


def _shares(t: Tables) -> DataFrame:
    artists = t.lineup_artists
    pieces = lu.explode_genres(artists)
    macros = lu.map_macro_genres(pieces, t.genre_rules)
    return lu.genre_shares(artists, pieces, macros)


def genre_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition, the popularity-weighted share of each of the eleven macro genres."""
    return _shares(Tables(spark, folder))


def genre_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition, entropy, effective number and dominant macro genre of the lineup."""
    return lu.genre_diversity(_shares(Tables(spark, folder)))


def _features(t: Tables) -> DataFrame:
    return lu.lineup_features(t.lineup_artists, t.genre_rules)


def build_lineup_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row of fifteen lineup features per edition with a lineup, written as a table."""
    return stored(_features(Tables(spark, folder)), "lineup-features")


def attach_lineup_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Lineup features for every edition, falling back to the series' latest lineup."""
    t = Tables(spark, folder)
    return lu.attach_lineup_with_fallback(editions_table(t.event_editions), _features(t))


def flatten_playlist_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct artists of each series' edition playlist from stored playlist pages."""
    return lu.flatten_playlist_artists(Tables(spark, folder).playlist_pages)


def _enriched(t: Tables) -> DataFrame:
    return lu.enrich_artists(lu.flatten_playlist_artists(t.playlist_pages), t.artist_profiles, t.artist_channels)


def enrich_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Playlist artists with their stored profile and top channel statistics."""
    return _enriched(Tables(spark, folder))


def extract_lineup_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' edition artist table from stored payloads, ready for lineup feature work.

    Writes a folder per series and edition, ordered by lower-cased name, and beside them the playlist artists without a profile.
    """
    t = Tables(spark, folder)
    stored(lu.artists_without_profile(lu.flatten_playlist_artists(t.playlist_pages), t.artist_profiles), "artists-without-profile")
    return stored(_enriched(t).drop("artist_id").orderBy(*EDITION_KEYS, F.lower("name"), "name"), "lineup-artists", EDITION_KEYS)


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names), written from what each job above returns; tests compare every job
# with its statement.

HEADLINER_STATS_SQL = """
SELECT series_id, festival_year, avg(popularity_score) AS avg_popularity, avg(score) AS avg_popularity_spotify,
  count(*) FILTER (WHERE headliner = 1) AS num_headliner,
  avg(popularity_score) FILTER (WHERE headliner = 1) AS headliner_popularity,
  avg(score) FILTER (WHERE headliner = 1) AS headliner_popularity_spotify,
  count(*) FILTER (WHERE headliner_2 = 1) AS num_headliner_2,
  avg(popularity_score) FILTER (WHERE headliner_2 = 1) AS headliner_2_popularity,
  avg(score) FILTER (WHERE headliner_2 = 1) AS headliner_2_popularity_spotify,
  count(*) FILTER (WHERE headliner = 1 OR headliner_2 = 1) AS num_headliner_combined,
  avg(popularity_score) FILTER (WHERE headliner = 1 OR headliner_2 = 1) AS headliner_combined_popularity,
  avg(score) FILTER (WHERE headliner = 1 OR headliner_2 = 1) AS headliner_combined_popularity_spotify
FROM lineup_artists GROUP BY series_id, festival_year"""

EXPLODE_GENRES_SQL = f"""
WITH p AS (SELECT artist_row_id, series_id, festival_year,
                  CASE WHEN genre IS NULL THEN [NULL::VARCHAR] ELSE string_split(genre, ',') END AS pieces FROM lineup_artists),
e AS (SELECT artist_row_id, series_id, festival_year, unnest(pieces) AS raw_genre,
             unnest(range(0, len(pieces))) AS position FROM p)
SELECT artist_row_id, CAST(position AS INTEGER) AS position, series_id, festival_year, raw_genre, {GENRE_NORM} AS genre FROM e"""

FLATTEN_PLAYLIST_ARTISTS_SQL = f"WITH {FLAT} SELECT * FROM flat"

ENRICH_ARTISTS_SQL = f"WITH {ENRICHED} SELECT * FROM enriched"

EXTRACT_LINEUP_ARTISTS_SQL = f"WITH {ENRICHED} SELECT * EXCLUDE (artist_id) FROM enriched"
