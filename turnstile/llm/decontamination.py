"""Find verbatim passages of a test set in training documents and drop the documents they spoil.

Documents are read in shards, one Arrow batch each. A shard's suffix array holds its word
suffixes in lexical order; every suffix of every test item is looked up in it by binary
search, which gives all places where the item's next ``window`` words stand in the shard.
Places that follow each other are joined into the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import saved, table, words_of

#: Words of the test set that one pass over the documents looks for; a larger set takes more passes.
BLOCK_WORDS = 2_000_000
MATCHES = "struct<n_words: bigint, matches: array<struct<items: array<string>, item_start: int, doc_start: int, n_words: int>>>"


class TestBlock(NamedTuple):
    """Part of a test set: word ids, the distinct word sequences, and the items that have them."""

    vocabulary: dict[bytes, int]
    texts: list[np.ndarray]
    items: list[list[str]]


def test_blocks(items: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[TestBlock]:
    """Read ``items`` (item_id, text) in blocks of about ``block_words`` words. Items without words are left out."""
    def block(texts: dict[tuple[bytes, ...], list[str]]) -> TestBlock:
        vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for t in texts for w in t), 1)}
        return TestBlock(vocabulary, [np.array([vocabulary[w] for w in t], ">u4") for t in texts],
                         [sorted(set(ids)) for ids in texts.values()])

    texts, size = {}, 0
    for item_id, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if words := tuple(words_of(text)):
            size += 0 if words in texts else len(words)
            texts.setdefault(words, []).append(item_id)
        if size >= block_words:
            yield block(texts)
            texts, size = {}, 0
    if texts:
        yield block(texts)


class _Windows:
    """The test windows as fixed-width keys in the order of suffixes."""

    def __init__(self, block: TestBlock, window: int):
        self.window = window
        sizes = np.array([min(window, len(t)) for t in block.texts])
        counts = np.array([len(t) for t in block.texts]) - sizes + 1
        self.text = np.repeat(np.arange(len(block.texts)), counts)
        self.start = np.concatenate([np.arange(c) for c in counts])
        self.size = sizes[self.text]
        self.shortest = int(sizes.min())
        words = np.concatenate([*block.texts, np.zeros(window, ">u4")])
        first = np.concatenate(([0], np.cumsum([len(t) for t in block.texts])[:-1]))[self.text] + self.start
        keys = words[first[:, None] + np.arange(window)]
        unused = np.arange(window) >= self.size[:, None]
        self.low, self.high = (_keys(np.where(unused, fill, keys)) for fill in (0, 2**32 - 1))


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort alike."""
    return np.ascontiguousarray(words, ">u4").view(f"S{4 * words.shape[1]}").ravel()


def _places(words: np.ndarray, tests: _Windows) -> tuple[np.ndarray, np.ndarray]:
    """All (window, position) pairs with that test window at that position of ``words``."""
    known = np.concatenate((words > 0, np.zeros(tests.shortest, bool)))
    gaps = np.cumsum(~known)
    #: A suffix that meets a word of no test item before the shortest window ends can match nothing.
    suffixes = np.flatnonzero(known[:len(words)] & (gaps[tests.shortest - 1:len(words) + tests.shortest - 1] == gaps[:len(words)]))
    padded = np.concatenate((words, np.zeros(tests.window, np.uint32)))
    keys = _keys(padded[suffixes[:, None] + np.arange(tests.window)])
    order = np.argsort(keys, kind="stable")
    array, suffixes = keys[order], suffixes[order]
    low, high = np.searchsorted(array, tests.low, "left"), np.searchsorted(array, tests.high, "right")
    found = np.repeat(np.arange(len(low)), high - low)
    rank = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return found, suffixes[low[found] + rank]


def longest_matches(words: np.ndarray, tests: _Windows) -> np.ndarray:
    """Longest verbatim matches of a shard as rows (test text, its start, shard position, words)."""
    window, place = _places(words, tests)
    text, start, size = tests.text[window], tests.start[window], tests.size[window]
    order = np.lexsort((place, place - start, text))
    text, start, size, place = text[order], start[order], size[order], place[order]
    opens = np.ones(len(text), bool)
    opens[1:] = (np.diff(text) != 0) | (np.diff(place - start) != 0) | (np.diff(place) != 1)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(text)) - 1
    return np.stack((text[first], start[first], place[first], place[last] - place[first] + size[last]), 1) if len(first) \
        else np.zeros((0, 4), np.int64)


def test_matches(text: Column, block: TestBlock, window: int = 13) -> Column:
    """Number of words of a text, and its longest verbatim matches of at least ``window`` words.

    Test items of fewer words match as a whole. Null and wordless texts have no words and no matches.
    """
    shared = table_broadcast(block)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = shared.value
        tests, number = _Windows(block, window), block.vocabulary.get
        for batch in batches:
            ids, counts = [], []
            for text in batch:
                words = words_of(text.as_py())
                counts.append(len(words))
                ids.append(np.array([number(w, 0) for w in words] + [0], np.uint32))
            starts = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
            out = [{"n_words": n, "matches": []} for n in counts]
            if ids:
                for item, start, place, size in longest_matches(np.concatenate(ids), tests).tolist():
                    doc = int(np.searchsorted(starts, place, "right")) - 1
                    out[doc]["matches"].append({"items": block.items[item], "item_start": start,
                                                "doc_start": place - int(starts[doc]), "n_words": size})
            yield pa.array(out, ARROW_MATCHES)

    return F.arrow_udf(search, MATCHES)(text)


ARROW_MATCHES = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(pa.struct([
    ("items", pa.list_(pa.string())), ("item_start", pa.int32()), ("doc_start", pa.int32()), ("n_words", pa.int32())])))])


def table_broadcast(block: TestBlock):
    """Send one block, whose size is bounded, to all executors."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(block)


def words_hit(matches: Column) -> Column:
    """How many words of the document lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_start.alias("s"), (m.doc_start + m.n_words).alias("e"))))
    zero = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    return F.aggregate(spans, zero, lambda a, m: F.struct(
        (a.hit + F.greatest(F.lit(0), m.e - F.greatest(m.s, a.end))).alias("hit"), F.greatest(a.end, m.e).alias("end")),
        lambda a: a.hit.cast("bigint"))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05,
                       block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a struct column ``contamination`` to ``docs``: n_words, n_hit, items, matches, contaminated.

    ``docs`` needs ``text``; ``items`` needs ``item_id`` and ``text``. A document is contaminated
    when at least ``share`` of its words, and at least one, lie in matches. Null texts have no
    words; repeated items are listed under each of their ids, a null id as an empty one. Other
    columns pass through unchanged; one already named ``contamination`` is replaced.
    """
    found = None
    for block in test_blocks(items, block_words):
        if found is None:
            docs = docs.withColumn("contamination", test_matches(F.col("text"), block, window))
        else:
            docs = saved(docs, "contamination").withColumn("_more", test_matches(F.col("text"), block, window)).withColumn(
                "contamination", F.struct("contamination.n_words", F.concat(
                    "contamination.matches", "_more.matches").alias("matches"))).drop("_more")
        found = docs
    if found is None:
        empty = TestBlock({}, [np.array([1], ">u4")], [[]])
        docs = docs.withColumn("contamination", test_matches(F.col("text"), empty, window))
    got = F.col("contamination")
    return (docs.withColumn("contamination", F.struct(
                got.n_words.alias("n_words"), words_hit(got.matches).alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(F.transform(got.matches, lambda m: m["items"])))).alias("items"),
                got.matches.alias("matches")))
            .withColumn("contamination", got.withField("contaminated", (got.n_hit > 0) & (got.n_hit >= share * got.n_words))))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with the columns of ``docs``."""
    marked = find_contamination(docs.select(F.struct("*").alias("row"), "text"), items, window, share)
    return marked.where(~F.col("contamination.contaminated")).select("row.*")


def document_contamination(spark, folder: str) -> DataFrame:
    """How far each whole document holds passages of the ``benchmark`` table, with its verdict.

    ``items_sha256`` is the digest of the matched item ids in text order, comma-joined.
    """
    found = F.col("contamination")
    return find_contamination(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark")).select(
        "doc_id", found.n_words.alias("n_words"), found.n_hit.alias("n_hit"), F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"), found.contaminated.alias("contaminated"),
        found.matches.alias("matches"))
