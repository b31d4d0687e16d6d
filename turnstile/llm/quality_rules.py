"""Keep documents whose n-grams look like trusted prose rather than like the raw corpus.

Hashes of words and of word pairs fall into a fixed number of buckets. Two multinomials over
the buckets are counted over the whole table: one of trusted texts, one of all. A
document's score is the mean log ratio of the two over its n-grams, and a document below the
threshold goes. Plain rules on length and repetition are applied first. All work is done by
Spark's own functions; scoring is one pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import table

SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 15
#: Least mean log ratio, in nats per n-gram, of a kept document.
LEAST_RATIO = -0.06
WINDOW = 8


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, also where ``use`` loops over it."""
    return F.get(F.transform(F.array(value), use), 0)


def words(text: Column) -> Column:
    """Words parted by ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def pairs(hashes: Column, step: int = 1) -> Column:
    """One hash for every element and the one ``step`` places on."""
    return F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - step, F.lit(0))),
                       lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def repeated_words(hashes: Column) -> Column:
    """Words that lie in a window of eight words which the text has at least twice.

    Pairs of words, pairs of those, and pairs of those stand for eight words; a text in which no
    four words return needs no more. Windows are sorted by hash, so that equal ones are
    neighbours, and the places of repeated ones are then walked in order: the cost is that of a
    sort, also for very long texts.
    """
    def places(rows: Column) -> Column:
        same = lambda row, other: F.coalesce(row.h == F.get(rows, other).h, F.lit(False))
        return F.sort_array(F.transform(F.filter(rows, lambda r, k: same(r, k - 1) | same(r, k + 1)), lambda r: r.i))

    def covered(at: Column) -> Column:
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(at, start, lambda a, i: F.struct(
            (a.n + i + WINDOW - F.greatest(a.end, i)).alias("n"), (i + WINDOW).alias("end")), lambda a: a.n)

    def repeats(eight: Column) -> Column:
        return let(F.sort_array(F.transform(eight, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda rows: covered(places(rows)))

    def unless_distinct(found: Column, then) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(then)

    four = let(pairs(hashes), lambda two: pairs(two, 2))
    return let(four, lambda four: unless_distinct(four, let(pairs(four, 4), lambda eight: unless_distinct(eight, repeats(eight)))))


def prose(text: Column, share: float = 0.9) -> Column:
    """Whether a text is trusted as prose: at least ``share`` lower-case letters and white space.

    Letters of scripts without case, and the marks that belong to letters, count as lower-case ones.
    """
    return F.length(F.regexp_replace(text, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}\s]+", "")) <= (1 - share) * F.length(text)


def hashed(found: Column) -> Column:
    return F.transform(found, lambda w: F.xxhash64(w))


def log_ratios(docs: DataFrame, trusted: Column, n: int = BUCKETS) -> np.ndarray:
    """Log of trusted over raw probability for each bucket, counted over all of ``docs`` with add-one smoothing."""
    grams = let(hashed(words(F.col("text"))), lambda h: F.concat(h, pairs(h)))
    rows = docs.select(F.coalesce(trusted, F.lit(False)).cast("int").alias("t"), grams.alias("grams")).select(
        "t", F.explode_outer("grams").alias("gram")).where("gram is not null").withColumn("bucket", F.pmod("gram", F.lit(n)))
    counts = np.ones((n, 2))
    for bucket, raw, good in rows.groupBy("bucket").agg(F.count("*"), F.sum("t")).collect():
        counts[bucket] += raw, good
    share = np.log(counts / counts.sum(0))
    return share[:, 1] - share[:, 0]


def judged(docs: DataFrame, ratios: np.ndarray, least: float = LEAST_RATIO) -> DataFrame:
    """Add a struct column ``quality`` to ``docs``: the counts, the rules' and the final verdict.

    Null and empty texts have no words, fail the rules and go. Every row is judged by its own
    text alone, so repeated rows get equal verdicts. Other columns pass through unchanged; one
    already named ``quality`` is replaced.
    """
    text, table_ = F.coalesce("text", F.lit("")), F.lit(ratios)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def total(grams: Column) -> Column:
        return F.aggregate(grams, F.lit(0.0), lambda a, h: a + F.get(table_, F.pmod(h, F.lit(len(ratios))).cast("int")))

    def counted(found: Column, h: Column) -> Column:
        return F.struct(
            F.size(h).cast("bigint").alias("n_words"), F.length(F.array_join(found, "")).cast("bigint").alias("word_chars"),
            F.when(text.rlike(f"[{SYMBOLS}]"), F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).otherwise(0).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            repeated_words(h).cast("bigint").alias("n_repeat_words"),
            ((total(h) + total(pairs(h))) / F.greatest(2 * F.size(h) - 1, F.lit(1))).alias("log_ratio"))

    def verdict(q: Column) -> Column:
        failed = (q.n_words < 20) | (100 * q.n_repeat_words > 30 * q.n_words)
        return q.withField("base_failed", failed).withField("kept", ~failed & (q.log_ratio >= least))

    return docs.withColumn("quality", let(let(words(F.col("text")), lambda w: let(hashed(w), lambda h: counted(w, h))), verdict))


def keep_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules and the ratio, with the columns of ``docs``."""
    ratios = log_ratios(docs, prose(F.col("text")))
    return judged(docs.select(F.struct("*").alias("row"), "text"), ratios).where("quality.kept").select("row.*")


def document_quality(spark, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every whole document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judged(docs, log_ratios(docs, prose(F.col("text")))).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                              "base_failed", "kept", "log_ratio")])
