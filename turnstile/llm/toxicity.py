"""Toxicity of texts by boosted trees over a dozen dense features, with isotonic calibration.

Features are shares of insulting words, also when spelt with digits or signs, insults close to a
second person, capitals, punctuation, and disguised or stretched words. Beside a written list
of insults there is a lexicon of word beginnings learned from labelled texts, for languages and
inflections that the list lacks. Trees and calibration are MLlib's, fitted to a bounded labelled sample;
lexicon, trees and calibration each learn from texts of their own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import id_remainder, saved, table, words_of
from turnstile.llm.quality_model import labelled_sample

#: Most labelled texts that the trees are fitted to.
SAMPLE = 20_000
#: A label with fewer texts lends all of them to the lexicon, the trees and the calibration alike.
FEW = 40

#: Insults and degrading words in English, German, French and Spanish.
INSULTS = """
    idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile cretin fool loser losers scum trash garbage filth filthy
    worthless pathetic disgusting vile clown clowns jerk creep freak lunatic psycho retard retarded pig swine vermin
    parasite coward liar bastard bitch asshole arsehole bollocks bullshit crap damn shit shitty fuck fucking fucker motherfucker
    dickhead prick cunt twat wanker slut whore skank ugly
    idiotisch dumm dummkopf trottel depp arschloch scheisse scheiße schwein schlampe hure wichser abschaum wertlos ekelhaft
    idiote stupide imbécile connard connasse salope pute merde ordure minable dégoûtant abruti crétin
    idiota estúpido estúpida imbécil tonto gilipollas cabrón puta mierda basura escoria asqueroso patético inútil
""".split()
SECOND_PERSON = "you your yours yourself youre ur u du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre tú ti tus usted ustedes vosotros eres".split()
FEATURES = ("insults", "insult_share", "near_person", "disguised", "learned", "learned_share", "learned_most",
            "capitals", "exclaimed", "punctuated", "digits", "stretched", "mean_word", "size")
DISGUISED = re.compile(r"(?<![A-Za-z])[A-Za-z]+[0-9@$!*]+[A-Za-z][A-Za-z0-9@$!*]*")
PLAIN = str.maketrans("013457@$!", "oieastasi")
STRETCHED = re.compile(r"([A-Za-z])\1{3}")
#: Bytes of the word beginnings that the lexicon may hold, and its size.
BEGINNINGS = range(4, 11)
LEXICON = 2_000


class Features:
    """The features of a text, with a learned lexicon of word beginnings and their log odds."""

    def __init__(self, lexicon: dict[bytes, float]):
        self.lexicon, self.known = lexicon, {}
        self.insults, self.person = {w.encode() for w in INSULTS}, {w.encode() for w in SECOND_PERSON}

    def weight(self, word: bytes) -> float:
        """The highest log odds of the word's beginnings."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= 200_000:
                self.known.clear()
            found = self.known[word] = max((self.lexicon.get(word[:n], 0.0) for n in BEGINNINGS if n <= len(word)), default=0.0)
        return found

    def __call__(self, text: str | None) -> list[float]:
        """All features; those of null and empty texts are 0."""
        words, text = words_of(text), text or ""
        distinct, n, size = set(words), max(1, len(words)), max(1, len(text))
        at = [i for i, w in enumerate(words) if w in self.insults] if distinct & self.insults else []
        near = sum(not self.person.isdisjoint(words[max(0, i - 4):i + 5]) for i in at)
        disguised = sum(m.translate(PLAIN).replace("*", "").lower().encode() in self.insults for m in DISGUISED.findall(text))
        learned = [w for w in map(self.weight, distinct) if w]
        chars = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
        marks = chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum()
        return [len(at), len(at) / n, near, disguised, sum(learned), sum(learned) / n, max(learned, default=0.0),
                chars[65:91].sum() / size, chars[33] / size, marks / size, chars[48:58].sum() / size,
                len(STRETCHED.findall(text)) / n, len(text) / n, log1p(len(words))]


def features(text: Column, lexicon: dict[bytes, float]) -> Column:
    """The features of a text as an array of doubles."""
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = Features(lexicon)
        for batch in batches:
            yield pa.array([[float(v) for v in of(t.as_py())] for t in batch], pa.list_(pa.float64()))

    return F.arrow_udf(compute, "array<double>")(text)


def learn_lexicon(rows: DataFrame, least: int = 4, odds: float = 6.0) -> dict[bytes, float]:
    """Word beginnings that stand in at least ``least`` toxic texts, ``odds`` times the share of other texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch[0], batch[1].to_pylist()):
                (toxic if label else other).update({w[:n] for w in set(words_of(text.as_py())) for n in BEGINNINGS if n <= len(w)})
        found = list(toxic.keys() | other.keys())
        yield pa.RecordBatch.from_pydict({"start": pa.array(found, pa.binary()), "toxic": pa.array([toxic[w] for w in found], pa.int64()),
                                          "other": pa.array([other[w] for w in found], pa.int64())})

    sizes = {int(label): n for label, n in rows.groupBy("label").count().collect()}
    share = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("other") + 0.5) / (sizes.get(0, 0) + 1))
    return {bytes(start): value for start, value in
            rows.select("text", "label").mapInArrow(count, "start binary, toxic bigint, other bigint")
            .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= least)
            .select("start", share.alias("share")).where(F.col("share") >= log(odds))
            .orderBy(F.desc("share"), "start").limit(LEXICON).collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE, trees: int = 15):
    """Learn from a labelled sample; returns a function that adds ``score`` to a table with ``text``.

    Without labels of both kinds every text scores their share. Other columns pass through, whatever their names; a ``score`` is replaced.
    """
    rows = saved(labelled_sample(docs, labels, label, sample).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(8))), "toxicity-sample")
    few = [r["label"] for r in rows.groupBy("label").count().where(F.col("count") < FEW).collect()]
    rows = rows.withColumn("part", F.explode(F.when(F.col("label").isin(few), F.array(*map(F.lit, (0, 3, 6)))).otherwise(F.array(F.col("part").cast("int")))))
    lexicon = learn_lexicon(rows.where("part < 3"))

    def vectors(df: DataFrame) -> DataFrame:
        return df.withColumn("features", array_to_vector(features(F.col("text"), lexicon)))

    rows = saved(vectors(rows.where("part >= 3")).select("features", F.col("label").cast("double").alias("label"), "part"), "toxicity-features")
    fitting, held = rows.where("part < 6").coalesce(1), rows.where("part >= 6")
    seen = {(r.held, r.label) for r in rows.select((F.col("part") >= 6).alias("held"), "label").distinct().collect()}
    if len(seen) < 4:
        share = rows.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return lambda df: df.withColumn("score", F.lit(share))
    model = GBTClassifier(maxIter=trees, maxDepth=3, stepSize=0.3, maxBins=64, seed=7).fit(fitting)
    raised = lambda df: model.transform(df).withColumn("raised", vector_to_array("probability")[1])
    steps = IsotonicRegression(featuresCol="raised", predictionCol="calibrated").fit(raised(held))
    #: The trees' own probability breaks ties within a step of the calibration.
    score = (0.98 * F.col("calibrated") + 0.02 * F.col("raised")).alias("score")
    return lambda df: steps.transform(raised(vectors(df.select(F.struct(*[c for c in df.columns if c != "score"]).alias("row"), "text")))).select("row.*", score)


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every whole document, learned from the labelled ones; one id in five is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    score = fit_toxicity(docs, labels.where(~held_out))
    scored = score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
