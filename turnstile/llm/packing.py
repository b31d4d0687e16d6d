"""Pack documents into training sequences of several context lengths, without padding.

A document's tokens end with a separator. Whole long windows are cut off first; the rest
of a document is routed to the shortest tier that holds it. Each tier packs its pieces into
windows of its own length, longest first; gaps of longer windows are filled from shorter tiers,
and a last gap by cutting a piece. What is left at the end of a task is cut into windows of
powers of two. Step groups have equal numbers of tokens, so that steps cost the same.
"""

from __future__ import annotations

import base64
import json
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import table

TIERS = (128, 256, 512, 1024)
STEP_TOKENS = 8192
SEPARATOR = bytes(4)
#: The published split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers.
REMEMBERED = 200_000

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("context", pa.int32()), ("step_group", pa.int64()), ("ids", pa.binary())])


class Ids:
    """Token ids of a text as little-endian 32-bit numbers.

    A space before a visible character always begins a new token, so texts are encoded
    word by word, and frequent words only once. ``added`` has the ids of tokens that stand
    outside the ranks, such as an end-of-text mark; a text is cut at them first.
    """

    def __init__(self, ranks: bytes, added: dict[str, int]):
        import tiktoken

        mergeable = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=mergeable, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}
        self.added = {token: n.to_bytes(4, "little") for token, n in added.items()}
        self.cuts = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def __call__(self, text: str) -> bytes:
        if not any(token in text for token in self.added):
            return self.plain(text)
        return b"".join(self.added[part] if n % 2 else self.plain(part) for n, part in enumerate(self.cuts.split(text)))

    def plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        from array import array

        known, out = self.known, []
        if "  " in text or text[-1:] == " ":
            return array("I", self.encode(text)).tobytes()
        for n, word in enumerate(text.split(" ")):
            word = " " + word if n else word
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = array("I", self.encode(word)).tobytes()
                if len(word) <= 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


class Packer:
    """Packs the pieces of one task. A piece is (length, document, start, ids)."""

    def __init__(self, first_sequence: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers, self.step_tokens, self.waiting = tiers, step_tokens, {t: [] for t in tiers}
        self.sequence, self.rows = first_sequence, []
        self.group, self.filled = dict.fromkeys(tiers, first_sequence), dict.fromkeys(tiers, 0)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Cut off full long windows and let the rest wait in its tier."""
        total, longest = len(ids) // 4, self.tiers[-1]
        doc = (doc_id, total)
        for start in range(0, total - longest + 1, longest):
            self.emit([(longest, doc, start, ids[4 * start:4 * (start + longest)])], longest)
        start = total - total % longest
        if start < total:
            self.wait((total - start, doc, start, ids[4 * start:]))

    def wait(self, piece: tuple) -> None:
        insort(self.waiting[next(t for t in self.tiers if t >= piece[0])], piece, key=lambda p: p[0])

    def pack(self, last: bool = False) -> None:
        """Fill windows of every tier, longest first, as long as there are tokens for them."""
        for tier in reversed(self.tiers):
            shorter = [t for t in reversed(self.tiers) if t <= tier]
            while self.waiting[tier] and sum(p[0] for t in shorter for p in self.waiting[t][:tier]) >= tier:
                window, gap = [], tier
                while gap:
                    fits = next((w for t in shorter if (w := self.waiting[t]) and w[0][0] <= gap), None)
                    if fits is not None:
                        piece = fits.pop(bisect_right(fits, gap, key=lambda p: p[0]) - 1)
                    else:
                        length, doc, start, ids = next(self.waiting[t] for t in reversed(shorter) if self.waiting[t]).pop(0)
                        piece = (gap, doc, start, ids[:4 * gap])
                        self.wait((length - gap, doc, start + gap, ids[4 * gap:]))
                    window.append(piece)
                    gap -= piece[0]
                self.emit(window, tier)
        if last:
            rest = [p for t in self.tiers for p in self.waiting[t]]
            size = sum(p[0] for p in rest)
            for power in reversed(range(self.tiers[-1].bit_length())):
                while size >= 1 << power:
                    window, gap = [], 1 << power
                    while gap:
                        length, doc, start, ids = rest.pop()
                        used = min(gap, length)
                        window.append((used, doc, start, ids[:4 * used]))
                        if used < length:
                            rest.append((length - used, doc, start + used, ids[4 * used:]))
                        gap -= used
                    self.emit(window, 1 << power)
                    size -= 1 << power

    def emit(self, window: list[tuple], context: int) -> None:
        tier = next(t for t in self.tiers if t >= context)
        if self.filled[tier] + context > self.step_tokens:
            self.group[tier], self.filled[tier] = self.sequence, 0
        self.filled[tier] += context
        offset = 0
        for length, (doc_id, total), start, ids in window:
            self.rows.append((doc_id, start, length, crc32(ids), total, self.sequence, offset, context, self.group[tier], ids))
            offset += length
        self.sequence += 1

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(PIECES), PIECES)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most 1024 tokens, and their ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts are a
    separator alone. Repeated rows are packed each time. ``tokenizer_dir``, by default the
    environment variable TOKENIZER_DIR, holds ``byte_bpe_50k.tiktoken`` and, for the added tokens,
    ``byte_bpe_50k.json``. Tasks pack on their own: nothing is shuffled, and a task holds one batch of documents and fewer waiting tokens than two windows of each tier.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{vocabulary}.tiktoken", "rb") as file:
        ranks = file.read()
    with open(f"{vocabulary}.json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = Ids(ranks, added), Packer(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                for doc_id, text in zip(part[0].to_pylist(), part[1]):
                    packer.add(doc_id, encode(text.as_py() or "") + SEPARATOR)
                packer.pack()
                yield packer.taken()
        packer.pack(last=True)
        yield packer.taken()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pack, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
              "offset bigint, context int, step_group bigint, ids binary")


def packed_documents(spark, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences: one row per piece, without the ids themselves."""
    return pack_documents(table(spark, folder, "documents")).drop("ids")
