"""Phrases of two and three words that stand together more often than their parts would suggest.

Counting follows the stripes pattern. Each pair of words keeps one counter of the words that follow it, in
which the end of a piece of text counts as a word too. Tasks count stripes of their own texts, and equal stripes
are merged by adding their counters. A merged stripe tells how often the pair and each of its extensions
occur, and how frequent its most frequent extension is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.common import saved, table

#: Bytes of text whose stripes one task merges on average, and characters that are counted at a time.
TASK_BYTES = 8_000_000
CHUNK_CHARS = 8_000_000
#: For ``bytes.translate``: A-Z become a-z, a tab a space, and all marks that end a piece a full stop.
PIECES = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b == 9 else 0x2E if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
END = b"."
#: Groups that a language's phrases are dealt to before they are ranked.
RANK_GROUPS = 64

STRIPES = ("task int, lang string, words array<binary>, singles array<int>, single_counts array<bigint>, first array<int>, second array<int>, "
           "sizes array<int>, following array<int>, counts array<bigint>")
PHRASES = "lang string, phrase string, words int, n bigint, extended bigint"


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values).cast(kind))


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def count_stripes(lang: str, texts: list[str], tasks: int) -> pa.RecordBatch:
    """Stripes of some texts of one language: a row for every task that merges some of them."""
    data = "\n".join(texts).encode().translate(PIECES).replace(END, b" . ")
    coded = pa.array([END, *data.split(), END, END], pa.binary()).dictionary_encode()
    word, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    size = len(names)
    hashes = np.fromiter(map(crc32, names.to_pylist()), np.uint64, size)
    a, b, c = word[:-2], word[1:-1], word[2:]
    whole = (a > 0) & (b > 0)
    pair, of = np.unique(a[whole] * size + b[whole], return_inverse=True)
    triple, counts = np.unique(of * size + c[whole], return_counts=True)
    mixed = (hashes[pair // size] * np.uint64(0x9E3779B97F4A7C15) + hashes[pair % size]) * np.uint64(0xC2B2AE3D27D4EB4F)
    task = ((mixed >> np.uint64(33)) % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task[triple // size], kind="stable")
    triple, counts = triple[order], counts[order]
    stripe = _starts(triple // size)
    key = triple[stripe] // size
    singles = np.argsort(hashes[1:] % np.uint64(tasks), kind="stable") + 1
    totals = np.bincount(word, minlength=size)
    edges = np.arange(tasks + 1)
    of_stripe, of_triple, of_single = (np.searchsorted(t, edges) for t in (task[key], task[triple // size], (hashes[singles] % np.uint64(tasks)).astype(np.int64)))
    # Every task gets the words that it needs, numbered anew.
    fields = [singles, pair[key] // size, pair[key] % size, triple % size]
    bounds = [of_single, of_stripe, of_stripe, of_triple]
    owner = np.concatenate([np.repeat(edges[:-1], np.diff(x)) for x in bounds])
    used, number = np.unique(owner * size + np.concatenate(fields), return_inverse=True)
    of_word = np.searchsorted(used, edges * size)
    number = np.split(number - of_word[owner], np.cumsum([len(f) for f in fields])[:-1])
    return pa.RecordBatch.from_arrays([
        pa.array(edges[:-1], pa.int32()), pa.array([lang] * tasks, pa.string()), pa.ListArray.from_arrays(pa.array(of_word, pa.int32()), names.take(pa.array(used % size))),
        _lists(number[0], of_single, pa.int32()), _lists(totals[singles], of_single, pa.int64()), _lists(number[1], of_stripe, pa.int32()),
        _lists(number[2], of_stripe, pa.int32()), _lists(np.diff(np.append(stripe, len(triple))), of_stripe, pa.int32()),
        _lists(number[3], of_triple, pa.int32()), _lists(counts, of_triple, pa.int64())], names=[f.split()[0] for f in STRIPES.split(", ")])


class Merged:
    """The stripes of one language that one task merges."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {END: 0}
        self.singles: list[tuple[np.ndarray, np.ndarray]] = []
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.waiting = self.merged = 0

    def add(self, row: dict[str, pa.Scalar]) -> None:
        """Take one row of stripes; merge what has come in once it is as large as what was merged before."""
        of = {name: value.values.to_numpy() for name, value in row.items() if name not in ("task", "lang", "words")}
        number, fresh = self.numbers, count(len(self.numbers))
        known = np.array([number[w] if w in number else number.setdefault(w, next(fresh)) for w in row["words"].values.to_pylist()], np.int64)
        self.singles.append((known[of["singles"]], of["single_counts"]))
        pair = (known[of["first"]] << 32) + known[of["second"]]
        self.parts.append((np.repeat(pair, of["sizes"]), known[of["following"]], of["counts"]))
        self.waiting += len(of["counts"])
        if self.waiting > max(self.merged, 2_000_000):
            self.parts = [self.stripes()]
            self.waiting, self.merged = 0, len(self.parts[0][0])

    def stripes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All stripes added up: pair, following word, count."""
        pair, following, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((following, pair))
        pair, following, counts = pair[order], following[order], counts[order]
        first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (following[1:] != following[:-1]))) if len(pair) else order
        return pair[first], following[first], np.add.reduceat(counts, first) if len(first) else counts

    def phrases(self, least: int) -> Iterator[tuple[str, int, int, int]]:
        """Phrase, number of words, occurrences and those of its most frequent extension, from ``least`` occurrences on.

        The empty phrase has the number of all words.
        """
        names = list(self.numbers)
        text = lambda *words: b" ".join(names[w] for w in words).decode()
        word, counts = (np.concatenate(x) for x in zip(*self.singles))
        totals = np.bincount(word, counts, len(names)).astype(np.int64) if len(word) else np.zeros(1, np.int64)
        yield "", 0, int(counts.sum()), 0
        for w in np.flatnonzero(totals >= least).tolist():
            yield text(w), 1, int(totals[w]), 0
        pair, following, counts = self.stripes()
        first = _starts(pair)
        if not len(first):
            return
        extension = np.where((following > 0) & (counts >= least), counts, 0)
        for p, n, most in zip(pair[first].tolist(), np.add.reduceat(counts, first).tolist(), np.maximum.reduceat(extension, first).tolist()):
            if n >= least:
                yield text(p >> 32, p & 0xFFFFFFFF), 2, n, most
        for i in np.flatnonzero(extension).tolist():
            p = int(pair[i])
            yield text(p >> 32, p & 0xFFFFFFFF, following[i]), 3, int(counts[i]), 0


def frequent_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """Phrases of one to three words with at least ``least`` occurrences, by language: lang, phrase, words, n, extended.

    The phrase of no words has the number of all words. ``extended`` is how often a pair's most frequent extension by one word occurs, and 0 if none is frequent.
    """
    if least < 1:
        raise ValueError("least must be at least 1")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    tasks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1]):
                text = text.as_py()
                waiting.setdefault(lang, []).append(text)
                size[lang] = size.get(lang, 0) + len(text)
                if sum(size.values()) >= CHUNK_CHARS:
                    largest = max(size, key=size.get)
                    size.pop(largest)
                    yield count_stripes(largest, waiting.pop(largest), tasks)
        for lang, texts in waiting.items():
            yield count_stripes(lang, texts, tasks)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, Merged] = {}
        for batch in batches:
            for n in range(batch.num_rows):
                row = {name: batch[name][n] for name in batch.schema.names}
                langs.setdefault(row["lang"].as_py(), Merged()).add(row)
        for lang in list(langs):
            found = list(zip(*langs.pop(lang).phrases(least)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found[0]), pa.string()), *(
                pa.array(x, t) for x, t in zip(found, (pa.string(), pa.int32(), pa.int64(), pa.int64())))], names=[f.split()[0] for f in PHRASES.split(", ")])

    return docs.mapInArrow(stripes, STRIPES).repartitionById(tasks, F.col("task")).mapInArrow(merge, PHRASES)


def collocations(docs: DataFrame, least: int = 10, contained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language whose words belong together: lang, rank, phrase, a, l, r, n, score.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored, a null ``lang`` is ``und``, and null texts are empty. Texts are lower-cased (A-Z) and
    cut at ``.,;:!?`` and line breaks; words are parted by spaces and tabs. A phrase occurs ``a`` times,
    its halves ``l`` and ``r`` times at the cut where a million times a * a / (l * r), rounded down, is
    smallest, and ``n`` words are counted. A pair goes when a phrase of three words around it has ``contained`` percent of its occurrences or more.
    Repeated rows count each time. Languages without frequent phrases, and empty tables, give no rows.
    """
    phrases = saved(frequent_phrases(docs, least), "phrases")
    words = phrases.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    part = lambda first, size: F.array_join(F.slice(F.split("phrase", " "), first, size), " ")
    around = (phrases.where("words = 3").select("lang", part(2, 2).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("preceded")))
    kept = (phrases.where("words >= 2").join(around, ["lang", "phrase"], "left")
            .where(F.greatest("extended", F.coalesce("preceded", F.lit(0))) * 100 < F.col("n") * contained))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.lit(3)).alias("right"))
    known = phrases.where("words between 1 and 2")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(13,0)")
    cuts = cuts.withColumn("million", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("product", exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("million div product").alias("score"), "cut", "l", "r")).alias("best")).select(
        "lang", "phrase", "a", "best.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = scored.withColumn("group", F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS)))
    for keys in (["lang", "group"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the whole ``documents`` table."""
    return collocations(table(spark, folder, "documents"))
