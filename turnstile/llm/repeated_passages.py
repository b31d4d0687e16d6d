"""Remove passages that an earlier document already has, found with suffix arrays.

A suffix array lists places of a text in the order of what follows them. Here only matches of at
least ``length`` bytes count, so places are ordered by a digest of their next ``length`` bytes; two
arrays in that order are merged and compared like lexical ones. Every task of the search keeps a
family of arrays: a new batch is added as an array of its own, and arrays of like size are merged,
so that a place moves only a logarithmic number of times. Then each batch is scanned against all
levels, and places that stand in a document with a smaller id begin a repeated passage. Digests have 64
bits and are compared within a task only; two different strings are taken for one about once in 10 TB.

Places are dealt to the tasks by the smallest hash of the short strings within their next ``length``
bytes. Equal passages thus meet in one task, and neighbouring places mostly travel together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import saved, table

#: Bytes of text that a task searches on average, and that are cut into runs at a time.
TASK_BYTES = 4_000_000
BLOCK_BYTES = 1 << 21
#: Places that a task adds to its index at a time.
BATCH_PLACES = 1_000_000
#: Length of the short strings whose smallest hash deals out the places.
SEED = 16
#: Odd multipliers of the digests.
FACTORS = np.random.default_rng(50).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
LAST = 2**63 - 1


def _mixed(data: np.ndarray, count: int) -> np.ndarray:
    """A hash of the eight bytes at each of the first ``count`` places."""
    words = np.ndarray((count,), "<u8", np.ascontiguousarray(data), strides=(1,)) * FACTORS[0]
    words ^= words >> np.uint64(32)
    words *= FACTORS[1]
    words ^= words >> np.uint64(29)
    return words


def digests(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit digests of all strings of ``length`` bytes in ``data``, by their first byte."""
    out = np.empty(max(0, len(data) - length + 1), np.uint64)
    for first in range(0, len(out), 1 << 15):
        part = data[first:first + (1 << 15) + length - 1]
        count = len(part) - length + 1
        words = _mixed(part, len(part) - 7)
        total = words[:count] * FACTORS[2]
        for n, at in enumerate([*range(8, length - 8, 8), length - 8], 3):
            total += words[at:at + count] * FACTORS[n]
        out[first:first + count] = total ^ total >> np.uint64(32)
    return out


def _seeds(data: np.ndarray) -> np.ndarray:
    """32-bit hashes of all strings of ``SEED`` bytes."""
    words, count = _mixed(data, len(data) - 7), len(data) - SEED + 1
    return ((words[:count] * FACTORS[2] + words[8:8 + count] * FACTORS[3]) >> np.uint64(32)).astype(np.uint32)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    have = 1
    while have * 2 <= width:
        values, have = np.minimum(values[:-have], values[have:]), have * 2
    return np.minimum(values[:len(values) - width + have], values[width - have:]) if width > have else values


def _runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places that travel together: first place, number of places, and the hash that deals them out.

    ``ends`` has the end of every text in ``data``; no run passes one, or has more than ``length`` places.
    """
    count = len(data) - length + 1
    least = _smallest(_seeds(data), length - SEED + 1)
    crossing = np.zeros(count + 1, np.int32)
    np.add.at(crossing, np.clip(ends[:-1] - length + 1, 0, count), 1)
    np.add.at(crossing, np.clip(ends[:-1], 0, count), -1)
    inside = np.cumsum(crossing[:-1]) == 0
    opens, closes = inside.copy(), inside.copy()
    change = least[1:] != least[:-1]
    opens[1:] &= ~inside[:-1] | change
    closes[:-1] &= ~inside[1:] | change
    first = np.flatnonzero(opens)
    size = np.flatnonzero(closes) - first + 1
    pieces = -(-size // length)
    piece = _spread(np.zeros(len(size), np.int64), pieces)
    return np.repeat(first, pieces) + piece * length, np.minimum(np.repeat(size, pieces) - piece * length, length), np.repeat(least[first], pieces)


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first``."""
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(size.sum())


SHARDS = "task int, runs binary, data binary"
#: A run: number of the row and id of its document, first place, number of places, and the number of an equal run before it or -1.
RUN = ("row", "doc", "start", "size", "same")


def _shards(length: int, parts: int):
    """Cut texts into runs and pack the runs of each task; equal runs of a block are sent once."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, docs = batch[0].to_numpy(), batch[1].to_numpy()
            texts = batch[2].cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            if not len(texts) or bounds[-1] == bounds[0]:
                continue
            data = np.frombuffer(texts.buffers()[2], np.uint8)
            for low in range(int(bounds[0]), int(bounds[-1]), BLOCK_BYTES):
                high = min(int(bounds[-1]), low + BLOCK_BYTES + length - 1)
                if high - low >= length:
                    yield from pack(rows, docs, bounds, data, low, high)

    def pack(rows, docs, bounds, data, low, high):
        # The texts are most of what is shuffled; a higher level than usual saves a tenth of them.
        packed = pa.Codec("zstd", compression_level=6)
        from_doc, to_doc = np.searchsorted(bounds, low, "right") - 1, np.searchsorted(bounds, high, "left")
        block = data[low:high]
        first, size, least = _runs(block, np.minimum(bounds[from_doc + 1:to_doc + 1], high) - low, length)
        task = least % np.uint32(parts)
        of = np.searchsorted(bounds, first + low, "right") - 1
        # Of equal runs, the one in the document with the smallest id is searched; the others follow it.
        # The first and the last ``length`` bytes cover a run.
        digest = digests(block, length)
        key = digest[first] + digest[first + size - 1] * FACTORS[5] + size.astype(np.uint64) * FACTORS[6]
        order = np.lexsort((docs[of], key, task))
        first, size, task, of, key = (x[order] for x in (first, size, task, of, key))
        leads = np.ones(len(key), bool)
        leads[1:] = (key[1:] != key[:-1]) | (task[1:] != task[:-1])
        cuts = np.flatnonzero(np.append(True, task[1:] != task[:-1])) if len(task) else task
        fields = np.stack((rows[of], docs[of], first + low - bounds[of], size, np.maximum.accumulate(np.where(leads, np.arange(len(key)), 0))))
        out = []
        for a, b in zip(cuts, np.append(cuts[1:], len(task))):
            sent = leads[a:b]
            part = fields[:, a:b].copy()
            part[4] = np.where(sent, -1, part[4] - a)
            text = block[_spread(first[a:b][sent], size[a:b][sent] + length - 1)]
            part[:3] = np.diff(part[:3], axis=1, prepend=0)
            out.append((int(task[a]), pa.compress(part.tobytes(), "zstd", asbytes=True), packed.compress(text, asbytes=True)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))],
                                             names=["task", "runs", "data"])

    return cut


class Levels:
    """Suffix arrays of geometrically growing size: sorted digests, each with the smallest document id."""

    def __init__(self):
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, digest: np.ndarray, doc: np.ndarray) -> None:
        """Add a batch, in the order of its digests, as an array of its own and merge arrays of like size."""
        new = self._distinct(digest, doc)
        while self.arrays and len(self.arrays[-1][0]) < 2 * len(new[0]):
            new = self._merged(self.arrays.pop(), new)
        self.arrays.append(new)

    def _merged(self, old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        place = np.searchsorted(old[0], new[0]) + np.arange(len(new[0]))
        rest = np.ones(len(old[0]) + len(new[0]), bool)
        rest[place] = False
        merged = tuple(np.empty(len(rest), x.dtype) for x in old)
        for out, a, b in zip(merged, old, new):
            out[place], out[rest] = b, a
        return self._distinct(*merged)

    @staticmethod
    def _distinct(digest: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fresh = np.append(True, digest[1:] != digest[:-1])[:len(digest)]
        if fresh.all():
            return digest, doc
        first = np.flatnonzero(fresh)
        return digest[first], np.minimum.reduceat(doc, first)

    def owner(self, digest: np.ndarray) -> np.ndarray:
        """The smallest id of a document that has each of the strings, which come in the order of their digests."""
        least = np.full(len(digest), LAST)
        for known, doc in self.arrays:
            at = np.minimum(np.searchsorted(known, digest), len(known) - 1)
            least = np.minimum(least, np.where(known[at] == digest, doc[at], LAST))
        return least


def _search(length: int):
    """Find the repeated places among the runs of a task: row, first and last byte of every stretch."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, before = [], 0
        for batch in batches:
            for packed, data in zip(batch[1], batch[2]):
                runs, *rest = unpack(packed.as_py(), data.as_py())
                runs[4] = np.where(runs[4] < 0, np.arange(runs.shape[1]), runs[4]) + before
                before += runs.shape[1]
                parts.append((runs, *rest))
        if parts:
            runs, text, least = (np.concatenate(x, axis=-1) for x in zip(*parts))
            parts.clear()
            yield repeated(runs, text, least)

    def unpack(packed: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs, the text of those that were sent, and the hash that dealt each of these out."""
        import zstandard

        plain = lambda x: zstandard.ZstdDecompressor().decompressobj().decompress(x)
        runs = np.frombuffer(plain(packed), np.int64).reshape(len(RUN), -1).copy()
        runs[:3] = np.cumsum(runs[:3], axis=1)
        text, bytes_of = np.frombuffer(plain(data), np.uint8), runs[3][runs[4] < 0] + length - 1
        first = np.cumsum(bytes_of) - bytes_of
        return runs, text, np.minimum.reduceat(np.append(_seeds(text), np.uint32(0)), np.stack((first, first + length - SEED + 1), 1).ravel())[::2]

    def repeated(runs: np.ndarray, text: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
        row, doc, start, size, lead = runs
        sent = np.flatnonzero(lead == np.arange(len(lead)))
        # A string that repeats has its smallest hash in two runs, so runs with a hash of their own are done.
        of = np.searchsorted(sent, lead)
        _, number, counts = np.unique(least[of], return_inverse=True, return_counts=True)
        kept = np.flatnonzero(counts[number] > 1)
        bytes_of = size[sent] + length - 1
        first = np.cumsum(bytes_of) - bytes_of
        chosen = np.unique(of[kept])
        places = size[sent[chosen]]
        levels, seen = Levels(), []
        for part in np.split(np.arange(len(chosen)), np.flatnonzero(np.diff(np.cumsum(places) // BATCH_PLACES)) + 1):
            n, run = places[part], chosen[part]
            digest = digests(text[_spread(first[run], bytes_of[run])], length)[_spread(np.cumsum(n + length - 1) - n - length + 1, n)]
            order = np.argsort(digest)
            levels.add(digest[order], np.repeat(doc[sent[run]], n)[order])
            seen.append((digest[order], order))
        owner = []
        for digest, order in seen:
            owner.append(np.empty(len(order), np.int64))
            owner[-1][order] = levels.owner(digest)
        # An equal run has the owners of the run it follows.
        offset = (np.cumsum(places) - places)[np.searchsorted(chosen, of[kept])]
        row, doc, start, size = row[kept], doc[kept], start[kept], size[kept]
        found = np.flatnonzero(np.concatenate(owner)[_spread(offset, size)] < np.repeat(doc, size))
        run = np.searchsorted(np.cumsum(size), found, "right")
        place = found - (np.cumsum(size) - size)[run] + start[run]
        opens = np.append(True, (np.diff(found) > 1) | (np.diff(run) > 0))[:len(found)]
        closes = np.append(opens[1:], True)[:len(found)]
        return pa.RecordBatch.from_arrays([pa.array(row[run[opens]]), pa.array(place[opens]), pa.array(place[closes] + length)],
                                          names=["row", "start", "end"])

    return search


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add ``repeats`` to ``docs``: the stretches of UTF-8 bytes that documents with smaller ids have already.

    A byte is in a stretch when a string of ``length`` bytes (at least 24) around it also stands in a
    document with a smaller ``doc_id``. Stretches are maximal, ordered structs of start and end
    (exclusive); a text without any has an empty array. Null texts count as empty. Rows with one id don't make each
    other's texts repeated; a null id counts as the largest. An existing column ``repeats`` is replaced, others pass through. ``docs`` is read
    twice and must give its rows in the same order, as saved tables do.
    """
    if length < SEED + 8:
        raise ValueError(f"length must be at least {SEED + 8}")
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // TASK_BYTES
    found = (rows.select("_row", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
             .mapInArrow(_shards(length, parts), SHARDS).repartitionById(parts, F.col("task"))
             .mapInArrow(_search(length), "row bigint, start bigint, end bigint"))
    spans = saved(found.groupBy("row").agg(joined_spans(F.collect_list(F.struct("start", "end"))).alias("repeats")), "repeats")
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return (rows.drop("repeats").join(spans, F.col("_row") == F.col("row"), "left").drop("_row", "row")
            .withColumn("repeats", F.coalesce("repeats", none)))


def joined_spans(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap made one."""
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fields, bounds = batch.flatten(), batch.offsets.to_numpy() - batch.offsets[0].as_py()
            start, end = (fields.field(n).to_numpy() for n in (0, 1))
            of = np.repeat(np.arange(len(batch)), np.diff(bounds))
            order = np.lexsort((start, of))
            # Later lists are moved beyond all earlier ones, so that one running maximum serves all.
            shift = of[order] * (int(end.max(initial=0)) + 1)
            start, end = start[order] + shift, np.maximum.accumulate(end[order] + shift)
            opens = np.append(True, start[1:] > end[:-1]) | np.append(True, np.diff(of[order]) > 0) if len(start) else np.zeros(0, bool)
            first = np.flatnonzero(opens)
            last = np.append(first[1:], len(start)) - 1 if len(first) else first
            counts = np.bincount(of[order][first], minlength=len(batch))
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(start[first] - shift[first]), pa.array(end[last] - shift[last])], names=["start", "end"]))

    return F.arrow_udf(join, "array<struct<start: bigint, end: bigint>>")(spans)


def without_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of a text outside ordered ``spans``. Null texts give no bytes."""
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            out = []
            for text, cuts in zip(texts.cast(pa.binary()), spans.to_pylist()):
                text = text.as_py() or b""
                edges = [0, *(edge for s in cuts for edge in (s["start"], s["end"])), len(text)] if cuts else [0, len(text)]
                out.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.array(out, pa.binary())

    return F.arrow_udf(cut, "binary")(text, spans)


def document_repeats(spark, folder: str) -> DataFrame:
    """Bytes of the whole ``documents`` table that earlier documents have in strings of 50, and a digest of the others."""
    found = repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate("repeats", F.lit(0).cast("bigint"), lambda n, s: n + s.end - s.start).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"), F.sha2(without_spans(F.col("text"), F.col("repeats")), 256).alias("kept_sha256"))
