"""Jobs over Instagram captions: cleaned texts, frequent terms, engagement and
sales lift of words and phrases, the phrase dictionary and caption scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators import captions as cp
from turnstile.functions.parsing import utc_date
from turnstile.operators.calendar import combine_daily_files, continuous_calendar
from turnstile.operators.common import materialize
from turnstile.operators.social import clean_instagram_posts
from turnstile.operators.tickets import clean_transactions, padded_ticket_calendar
from turnstile.plans.reference_sql import CAPTIONS, COPY_DAYS, IG_CLEAN, LIFTS, PHRASES, TERMS, WORD_LIFT
from turnstile.sources.tables import Tables

TOP_K = 20
PREVIEW_K = 10
TEST_EDITION = 2026


def _posts(t: Tables) -> DataFrame:
    return clean_instagram_posts(t.ig_posts)


def _shared_posts(t: Tables) -> DataFrame:
    """The columns of clean posts that caption analysis uses, computed once for several branches."""
    return materialize(_posts(t).select("post_id", "series_id", "post_date", "publish_time", "caption", "likes"))


def _terms(t: Tables, posts: DataFrame | None = None, kinds: Sequence[str] = cp.TERM_KINDS) -> DataFrame:
    posts = _posts(t) if posts is None else posts
    return cp.caption_terms(cp.clean_captions(posts), t.stop_words, kinds=kinds)


def _lifts(t: Tables, posts: DataFrame) -> DataFrame:
    daily = cp.daily_sales_utc(clean_transactions(t.ticket_txns, t.event_editions))
    return cp.post_sales_lift(posts, daily)


def _phrase_lifts(t: Tables, posts: DataFrame | None = None) -> DataFrame:
    posts = _shared_posts(t) if posts is None else posts
    return cp.phrase_sales_lift(_terms(t, posts, ["phrase"]), _lifts(t, posts))


def clean_captions(spark: SparkSession, folder: str) -> DataFrame:
    """The two cleaned caption texts of every clean Instagram post."""
    return cp.clean_captions(_posts(Tables(spark, folder)))


def caption_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per post, the distinct words and 2-/3-word phrases that occur in at least five posts of the series."""
    return _terms(Tables(spark, folder))


def high_performance_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Posts flagged when their likes are strictly above their series' exact median."""
    posts = _shared_posts(Tables(spark, folder))
    return cp.performance_flags(posts, cp.exact_median(posts, ["series_id"], "likes"))


def approx_high_performance_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Posts flagged against an approximate series median computed in one cheap aggregation."""
    posts = _posts(Tables(spark, folder))
    return cp.performance_flags(posts, cp.approx_median(posts, ["series_id"], "likes"))


def word_engagement_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and caption word: mean likes with and without it, and the lift."""
    t = Tables(spark, folder)
    posts = _shared_posts(t)
    return cp.word_engagement_lift(posts, _terms(t, posts, ["word"]))


def top_words_by_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' twenty caption words with the highest engagement lift."""
    t = Tables(spark, folder)
    posts = _shared_posts(t)
    lifts = cp.word_engagement_lift(posts, _terms(t, posts, ["word"]))
    top = cp.top_k(lifts, ["series_id"], [F.col("lift").desc(), F.col("word")], TOP_K)
    return top.select("series_id", "rank", "word", "lift", "avg_likes_with", "count")


def post_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """For every post: mean daily sales in the three days from its date over the fourteen days before."""
    t = Tables(spark, folder)
    return _lifts(t, _posts(t))


def phrase_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and caption phrase: the mean sales lift of posts containing it and their count."""
    return _phrase_lifts(Tables(spark, folder))


def phrase_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' scoring dictionary: phrases with a plausible sales lift, capped."""
    return cp.phrase_dictionary(_phrase_lifts(Tables(spark, folder)))


def top_phrases_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' twenty strongest two-word and three-word phrases by mean sales lift."""
    lifts = _phrase_lifts(Tables(spark, folder)).withColumn("n_words", F.size(F.split("phrase", " ")).cast("int"))
    top = cp.top_k(lifts, ["series_id", "n_words"], [F.col("avg_sales_lift").desc(), F.col("phrase")], TOP_K)
    return top.select("series_id", "n_words", "rank", "phrase", "avg_sales_lift", "occurrence_count")


def _scores(t: Tables, keep: tuple[str, ...] = ()) -> DataFrame:
    posts = _shared_posts(t)
    dictionary = cp.phrase_dictionary(_phrase_lifts(t, posts))
    return cp.score_posts(posts, dictionary, keep)


def score_posts_by_phrase(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's caption score: the highest dictionary lift among phrases its caption contains."""
    return _scores(Tables(spark, folder))


def _calendar(t: Tables) -> DataFrame:
    return continuous_calendar(combine_daily_files(t.daily_sales_exports), t.event_editions)


def daily_copy_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales calendar day's highest caption score among that day's posts."""
    t = Tables(spark, folder)
    return cp.daily_copy_score(_calendar(t), _scores(t))


def top_copy_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' twenty calendar days with the highest caption score."""
    t = Tables(spark, folder)
    days = cp.daily_copy_score(_calendar(t), _scores(t))
    top = cp.top_k(days, ["series_id"], [F.col("copywriting_impact_score").desc(), F.col("sale_date"),
                                         F.col("festival_year")], TOP_K)
    return top.select("series_id", "rank", "festival_year", "sale_date", "copywriting_impact_score")


def preview_top_scored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the first ten posts whose caption score reaches the cap."""
    scores = _scores(Tables(spark, folder), keep=("publish_time", "caption"))
    capped = scores.where(F.col("copywriting_impact_score") >= cp.PHRASE_CAP)
    top = cp.top_k(capped, ["series_id"], [F.col("publish_time").asc_nulls_last(), F.col("post_id")], PREVIEW_K)
    return top.select("series_id", "rank", "post_id", "publish_time", "caption", "copywriting_impact_score")


def caption_scores_with_cutoff(t: Tables, test_edition: int = TEST_EDITION) -> DataFrame:
    """Day scores on both sales calendars (daily files and transactions), from a dictionary
    mined only on posts before each series' test edition.

    The cutoff is the first sale of the test edition; a post counts for mining
    only when its whole sales window closes before it, so no score uses sales
    of the edition it is meant to help forecast.
    """
    posts = _shared_posts(t)
    # Every use of the transactions below needs only daily sums, so the clean
    # table is aggregated once (by local and UTC day and ticket type) and kept.
    clean = materialize(clean_transactions(t.ticket_txns, t.event_editions)
                        .groupBy("series_id", "festival_year", "sale_date", "ticket_type",
                                 utc_date("created_at").alias("day"))
                        .agg(F.sum("ticket_count").alias("ticket_count")))
    cutoff = (clean.where(F.col("festival_year") == test_edition)
              .groupBy("series_id").agg(F.min("sale_date").alias("_cutoff")))
    training = cp.posts_before(posts, cutoff)
    daily_utc = clean.groupBy("series_id", "day").agg(F.sum("ticket_count").alias("sales"))
    lifts = cp.post_sales_lift(training, daily_utc)
    dictionary = cp.phrase_dictionary(cp.phrase_sales_lift(_terms(t, training, ["phrase"]), lifts))
    days = _calendar(t).select("series_id", "festival_year", "sale_date").unionByName(
        padded_ticket_calendar(clean, t.event_editions).select("series_id", "festival_year", "sale_date")).distinct()
    return cp.daily_copy_score(days, cp.score_posts(posts, dictionary))


def build_caption_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Caption scores of every calendar day, with phrases mined before the test edition only."""
    return caption_scores_with_cutoff(Tables(spark, folder))


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their own
# names), written from what each job above returns; tests compare every job
# with its statement.

CLEAN_CAPTIONS_SQL = f"WITH {CAPTIONS} SELECT * FROM cleaned"

CAPTION_TERMS_SQL = f"WITH {TERMS} SELECT * FROM terms"

WORD_ENGAGEMENT_LIFT_SQL = f"WITH {WORD_LIFT} SELECT series_id, word, avg_likes_with, avg_likes_without, count, lift FROM word_lift"

TOP_WORDS_BY_LIFT_SQL = f"""WITH {WORD_LIFT}
SELECT series_id, rank, word, lift, avg_likes_with, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY lift DESC, word) AS INTEGER) AS rank FROM word_lift) WHERE rank <= 20"""

HIGH_PERFORMANCE_FLAG_SQL = f"""WITH {IG_CLEAN},
m AS (SELECT series_id, median(likes) AS median_likes FROM ig_clean GROUP BY series_id)
SELECT post_id, series_id, likes, median_likes, CAST(likes > median_likes AS INTEGER) AS high_performance
FROM ig_clean JOIN m USING (series_id)"""

POST_SALES_LIFT_SQL = f"WITH {LIFTS} SELECT * FROM post_lifts"

PHRASE_SALES_LIFT_SQL = f"WITH {PHRASES} SELECT * FROM phrase_lift"

PHRASE_DICTIONARY_SQL = f"WITH {PHRASES} SELECT * FROM dictionary"

TOP_PHRASES_BY_LENGTH_SQL = f"""WITH {PHRASES}
SELECT series_id, n_words, rank, phrase, avg_sales_lift, occurrence_count FROM (
  SELECT *, CAST(len(string_split(phrase, ' ')) AS INTEGER) AS n_words,
         CAST(row_number() OVER (PARTITION BY series_id, len(string_split(phrase, ' ')) ORDER BY avg_sales_lift DESC, phrase) AS INTEGER) AS rank
  FROM phrase_lift) WHERE rank <= 20"""

SCORE_POSTS_BY_PHRASE_SQL = f"WITH {PHRASES} SELECT post_id, series_id, post_date, copywriting_impact_score FROM scores"

PREVIEW_TOP_SCORED_POSTS_SQL = f"""WITH {PHRASES}
SELECT series_id, rank, post_id, publish_time, caption, copywriting_impact_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY publish_time NULLS LAST, post_id) AS INTEGER) AS rank
  FROM scores WHERE copywriting_impact_score >= 3.0) WHERE rank <= 10"""

DAILY_COPY_SCORE_SQL = f"WITH {COPY_DAYS} SELECT * FROM copy_days"

TOP_COPY_DAYS_SQL = f"""WITH {COPY_DAYS}
SELECT series_id, rank, festival_year, sale_date, copywriting_impact_score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY copywriting_impact_score DESC, sale_date, festival_year) AS INTEGER) AS rank
  FROM copy_days) WHERE rank <= 20"""
