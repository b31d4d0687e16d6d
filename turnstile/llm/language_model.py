"""Score texts with a unigram model over subword pieces that sums over all segmentations.

The pieces and their order of frequency come from an existing vocabulary; their
probabilities start from that order and are fitted to the training texts by one round of expected
counts. A word's probability is the sum over all ways to build it from pieces, computed by a forward
recursion in log space. It does not depend on the word's neighbours, so it is computed once
for each distinct word of the corpus, and documents add up their words.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import id_remainder, saved, table

#: Words that every task gets with the documents; all rarer ones are joined by word.
FREQUENT = 100_000
#: Longest word, in bytes, among them.
FREQUENT_BYTES = 64
START = "▁"


def pieces_of(model_file: str) -> dict[str, float]:
    """Pieces of a vocabulary with log probabilities by Zipf's law from its own scores' order."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i))]
    ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
    weights = 1 / (np.arange(len(ranked)) + 2.7)
    return dict(zip((model.id_to_piece(i) for i in ranked), np.log(weights / weights.sum()).tolist()))


class Lattice:
    """All segmentations of a word into pieces; characters without a piece are built from byte pieces."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.floor = min(pieces.values(), default=-20.0)

    def spelt(self, char: str) -> float:
        """Log probability of a character's byte pieces."""
        return sum(self.pieces.get(f"<0x{b:02X}>", self.floor) for b in char.encode("utf-8", "surrogatepass"))

    def forward(self, text: str) -> tuple[list[float], list[list[tuple[int, str, float]]]]:
        """Log of the summed probability of all segmentations of every beginning of ``text``, and the pieces by their end."""
        get, longest, total, arcs = self.pieces.get, self.longest, [0.0], []
        for end in range(1, len(text) + 1):
            found = [(start, piece, score) for start in range(max(0, end - longest), end)
                     if (score := get(piece := text[start:end])) is not None]
            if not found or found[-1][0] != end - 1:
                found.append((end - 1, "", self.spelt(text[end - 1])))
            arcs.append(found)
            if len(found) == 1:
                total.append(total[found[0][0]] + found[0][2])
            else:
                terms = [total[start] + score for start, _, score in found]
                top = max(terms)
                total.append(top + log(sum([exp(t - top) for t in terms])))
        return total, arcs

    def score(self, text: str) -> float:
        """Log probability of ``text`` over all its segmentations."""
        return self.forward(text)[0][-1]

    def add_expected(self, text: str, weight: float, counts: Counter) -> None:
        """Add the expected number of uses of every piece in ``text``, times ``weight``."""
        total, arcs = self.forward(text)
        after = [0.0] * len(text) + [weight]
        for end in range(len(text), 0, -1):
            if after[end]:
                for start, piece, score in arcs[end - 1]:
                    share = after[end] * exp(total[start] + score - total[end])
                    after[start] += share
                    if piece:
                        counts[piece] += share


def fitted(words: DataFrame, pieces: dict[str, float], texts: int) -> tuple[dict[str, float], float]:
    """Log probabilities of the pieces, and of a text's end, after one round of expected counts over ``words`` (word, seen)."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = Lattice(pieces), Counter()
        for batch in batches:
            for word, seen in zip(batch[0], batch[1].to_pylist()):
                lattice.add_expected(START + word.as_py(), seen, counts)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(list(counts), pa.string()), "uses": pa.array(list(counts.values()), pa.float64())})

    uses = dict(words.where("seen > 0").select("word", "seen").mapInArrow(expect, "piece string, uses double")
                .groupBy("piece").agg(F.sum("uses")).collect())
    total = sum(uses.values()) + len(pieces) + texts + 1
    return {p: log((uses.get(p, 0.0) + 1) / total) for p in pieces}, log((texts + 1) / total)


def count_words(docs: DataFrame, train: Column) -> DataFrame:
    """Every distinct word of ``docs`` (text) with its number of places in training texts: word, seen."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(counts: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in counts], pa.string()),
                                               "seen": pa.array(list(counts.values()), pa.int64())})

        seen, other = Counter(), set()
        for batch in batches:
            for text, train in zip(batch[0], batch[1].to_pylist()):
                words = (text.as_py() or "").encode().lower().split()
                seen.update(words) if train else other.update(words)
                if len(seen) + len(other) > 500_000:
                    yield batch_of(dict.fromkeys(other - seen.keys(), 0) | seen)
                    seen, other = Counter(), set()
        yield batch_of(dict.fromkeys(other - seen.keys(), 0) | seen)

    return docs.select("text", train.alias("train")).mapInArrow(count, "word string, seen bigint").groupBy("word").agg(F.sum("seen").alias("seen"))


def score_documents(docs: DataFrame, train: Column, model_file: str) -> DataFrame:
    """Score all of ``docs`` (doc_id, text) by models learned from the rows where ``train`` holds.

    Returns doc_id, in_training, n_tokens, n_known, train_tokens, base_score and score. Words are parted by
    ASCII white space after lower-casing A-Z, and every text has an end token. ``base_score``
    is an add-one word model, ``score`` the subword model, both in log10. Null and empty texts are an end token
    alone. Every row gives one row, also repeated ones; other columns are ignored. Without any training text, all words are unknown.
    """
    train = F.coalesce(train, F.lit(False))
    words = saved(count_words(docs, train), "words")
    train_docs = docs.where(train).count()
    seen, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    total, room = seen + train_docs, seen + train_docs + distinct + 1 + (train_docs > 0)
    pieces, end = fitted(words, pieces_of(model_file), train_docs)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = Lattice(pieces)
        for batch in batches:
            yield pa.array([lattice.score(START + w.as_py()) / log(10) for w in batch], pa.float64())

    judged = saved(words.withColumn("piece_score", F.arrow_udf(judge, "double")("word")), "scored-words")
    frequent = docs.sparkSession.sparkContext.broadcast({
        word.encode(): (seen, score) for word, seen, score in judged.where(F.octet_length("word") <= FREQUENT_BYTES)
        .orderBy(F.desc("seen"), "word").limit(FREQUENT).collect()})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {w: (seen > 0, log10((seen + 1) / room), score) for w, (seen, score) in frequent.value.items()}
        for batch in batches:
            rows = []
            for doc_id, text, train in zip(batch[0].to_pylist(), batch[1], batch[2].to_pylist()):
                words = (text.as_py() or "").encode().lower().split()
                n_known, base, score, rare = int(train_docs > 0), log10((train_docs + 1) / room), end / log(10), []
                for word, n in Counter(words).items():
                    if (found := known.get(word)) is None:
                        rare.append({"word": word.decode(), "n": n})
                    else:
                        n_known += n * found[0]
                        base += n * found[1]
                        score += n * found[2]
                rows.append((doc_id, train, len(words) + 1, n_known, base, score, rare))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(PART), PART)], schema=PART)

    part = saved(docs.select(F.col("doc_id").cast("bigint"), "text", train.alias("train")).mapInArrow(
        add_up, "doc_id bigint, in_training boolean, n_tokens bigint, n_known bigint, base_score double, score double, "
                "rare array<struct<word: string, n: int>>").withColumn("row", F.monotonically_increasing_id()), "document-words")
    rare = (part.select("row", F.explode("rare").alias("w")).select("row", "w.word", "w.n").join(judged, "word")
            .groupBy("row").agg(F.sum(F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("more_known"),
                                F.sum(F.col("n") * F.log10((F.col("seen") + 1) / F.lit(room))).alias("more_base"),
                                F.sum(F.col("n") * F.col("piece_score")).alias("more_score")))
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return part.drop("rare").join(rare, "row", "left").select(
        "doc_id", "in_training", "n_tokens", plus("n_known", "more_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"))


PART = pa.schema([("doc_id", pa.int64()), ("in_training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                  ("base_score", pa.float64()), ("score", pa.float64()),
                  ("rare", pa.list_(pa.struct([("word", pa.string()), ("n", pa.int32())])))])


def document_scores(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language-model scores of every whole document; one id in seven is held out of training."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_documents(table(spark, folder, "documents"), id_remainder(F.col("doc_id"), 7) != 2, model_file)
    return scored.select("doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
