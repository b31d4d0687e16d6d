"""Align the tokens of two tokenizers, and count which ids stand for the same stretches of text.

Both tokenizers cut the same bytes, so the places where a token of each ends part a text into groups. An
id pair is linked where both ids occur in one group. How many documents link a pair tells which id of
the second vocabulary matches an id of the first best, for example to carry embeddings over.

Texts are handled as Arrow tables: token lists are flattened with the numbers of their texts, running
sums of token lengths give their ends, and a hash join on text and end finds the shared ones.
Each batch counts its pairs, and Spark adds the counts up.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import saved, table
from turnstile.llm.packing import PATTERN

#: Characters of text that are aligned at a time, and id pairs that are listed at a time.
CHUNK_CHARS = 1_000_000
PAIRS = 4_000_000
#: Most counted pairs that are sent to all executors at once. More pairs take more passes.
BROADCAST_PAIRS = 2_000_000
REMEMBERED = 200_000

ALIGNED = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
           "a array<int>, b array<int>, links array<bigint>")


class Tokens:
    """The token ids of a space and a text, as 32-bit numbers, and the bytes of every token.

    Where no token has a space after another character, words are encoded one by one, and frequent ones once.
    """

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]):
        self.encode, self.tokens, self.known = encode, tokens, {}
        self.by_word = not any(b" " in t.lstrip(b" ") for t in tokens)

    def __call__(self, text: str) -> bytes:
        if not self.by_word or "  " in text or text[:1] == " " or text[-1:] == " ":
            return array("I", self.encode(text)).tobytes()
        known, words = self.known, text.split(" ")
        ids = list(map(known.get, words))
        if None in ids:
            if len(known) >= REMEMBERED:
                known.clear()
            for n, word in enumerate(words):
                if ids[n] is None:
                    ids[n] = known.get(word) or array("I", self.encode(word)).tobytes()
                    if len(word) <= 64:
                        known[word] = ids[n]
        return b"".join(ids)


def byte_tokens(ranks: bytes) -> Tokens:
    """A byte-level vocabulary given as ranks, split by its published pattern."""
    import tiktoken

    mergeable = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encode = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=mergeable, special_tokens={}).encode_ordinary
    tokens = {rank: token for token, rank in mergeable.items()}
    return Tokens(lambda text: encode(" " + text), [tokens.get(n, b"") for n in range(max(tokens) + 1)])


def piece_tokens(model: bytes) -> Tokens:
    """A sentencepiece vocabulary, which puts a space before the text itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(n) for n in range(pieces.get_piece_size())]
    return Tokens(pieces.encode, [bytes([int(p[3:5], 16)]) if pieces.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(names)])


class Aligner:
    """Aligns batches of texts; ``first`` and ``second`` encode a text and list the bytes of their tokens."""

    def __init__(self, first: Tokens, second: Tokens):
        self.sides = (first, second)
        self.bytes = [pa.array(side.tokens, pa.large_binary()) for side in self.sides]
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]
        # Each id as text, followed by the sign for "more of this side" or for "the side ends".
        self.labels = pa.array([b"%d%c" % (n, sign) for side, signs in zip(self.sides, (b",|", b",;")) for sign in signs
                                for n in range(len(side.tokens))], pa.large_binary())
        self.label_at = np.cumsum([0, len(first.tokens), len(first.tokens), len(second.tokens)])

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Token lists of both sides; empty where the tokens of either don't spell a space and the text."""
        plain = [b" " + t.encode() if t else b"" for t in texts]
        ids = [[side(t) if t else b"" for t in texts] for side in self.sides]
        for known, encoded in zip(self.bytes, ids):
            spelt = known.take(pa.array(np.frombuffer(b"".join(encoded), np.uint32)))
            data = spelt.buffers()[2]
            if (data.to_pybytes() if data else b"") != b"".join(plain):
                ends = np.frombuffer(spelt.buffers()[1], np.int64)
                bounds = ends[np.cumsum([0] + [len(e) // 4 for e in encoded])]
                for n, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    if data[int(a):int(b)].to_pybytes() != plain[n]:
                        texts[n] = ""
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(e) // 4 if t else 0 for e, t in zip(encoded, texts)]), pa.int32()),
                                         np.frombuffer(b"".join(e for e, t in zip(encoded, texts) if t), np.uint32).astype(np.int32)) for encoded in ids]

    def __call__(self, texts: list[str]) -> list[tuple]:
        """Per text: numbers of tokens of both sides, of groups and of links, digest of the groups, and the linked pairs."""
        lists = self.encode(list(texts))
        token = [pc.list_flatten(x).to_numpy() for x in lists]
        text = [pc.list_parent_indices(x).to_numpy().astype(np.int64) for x in lists]
        counts = [np.diff(x.offsets.to_numpy()) for x in lists]
        end = []
        for sizes, t, of, x in zip(self.sizes, token, text, lists):
            total = np.append(0, pc.cumulative_sum(pa.array(sizes[t])).to_numpy())
            end.append(total[1:] - total[x.offsets.to_numpy()[:-1]][of])
        ends = [pa.table({"text": of, "end": e}) for of, e in zip(text, end)]
        shared = ends[0].join(ends[1], ["text", "end"], join_type="inner", use_threads=False)
        longest = int(max((e.max(initial=0) for e in end))) + 1
        cuts = np.sort(shared["text"].to_numpy() * longest + shared["end"].to_numpy())
        place = [of * longest + e for of, e in zip(text, end)]
        group = [np.searchsorted(cuts, p) for p in place]
        closes = [cuts[g] == p for g, p in zip(group, place)]
        groups = np.bincount(cuts // longest, minlength=len(texts))
        order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
        label = np.concatenate([t + self.label_at[2 * n + c.astype(np.int64)] for n, (t, c) in enumerate(zip(token, closes))])
        joined = self.labels.take(pa.array(label[order]))
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[np.append(0, np.cumsum(counts[0] + counts[1]))].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        pairs = self.pairs(group, token, cuts // longest)
        rows = np.searchsorted(pairs["text"], np.arange(len(texts) + 1)).tolist()
        return [(int(counts[0][n]), int(counts[1][n]), int(groups[n]), int(pairs["links"][a:b].sum()),
                 sha256(data[bounds[n]:bounds[n + 1] - 1]).hexdigest() if counts[0][n] else "",
                 pairs["a"][a:b], pairs["b"][a:b], pairs["links"][a:b]) for n, (a, b) in enumerate(zip(rows[:-1], rows[1:]))]

    def pairs(self, group: list[np.ndarray], token: list[np.ndarray], text: np.ndarray) -> dict[str, np.ndarray]:
        """Distinct linked ids of every text with their number of links, ordered by text and ids.

        ``text`` has the text of each group. Ids that repeat in a group are paired once and multiplied.
        """
        width = [len(side.tokens) for side in self.sides]
        (a_key, a_count), (b_key, b_count) = (np.unique(g * w + t, return_counts=True) for g, w, t in zip(group, width, token))
        low, high = (np.searchsorted(b_key, (a_key // width[0] + n) * width[1]) for n in (0, 1))
        slices = np.append(np.flatnonzero(np.diff(np.cumsum(high - low) // PAIRS, prepend=-1)), len(a_key))
        parts = []
        for first, last in zip(slices[:-1], slices[1:]):
            size = high[first:last] - low[first:last]
            a = np.repeat(np.arange(first, last), size)
            b = np.arange(size.sum()) + np.repeat(low[first:last] - (np.cumsum(size) - size), size)
            key = (text[a_key[a] // width[0]] * width[0] + a_key[a] % width[0]) * width[1] + b_key[b] % width[1]
            parts.append(pa.table({"pair": key, "links": a_count[a] * b_count[b]}).group_by("pair", use_threads=False).aggregate([("links", "sum")]))
        if not parts:
            return dict.fromkeys(("text", "a", "b", "links"), np.zeros(0, np.int64))
        found = parts[0] if len(parts) == 1 else pa.concat_tables(parts).rename_columns(["pair", "links"]).group_by("pair", use_threads=False).aggregate([("links", "sum")])
        order = np.argsort(found["pair"].to_numpy())
        pair, links = found["pair"].to_numpy()[order], found["links_sum"].to_numpy()[order]
        return {"text": pair // (width[0] * width[1]), "a": pair // width[1] % width[0], "b": pair % width[1], "links": links}


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Align both tokenizers on every text: row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, a, b, links.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``a``, ``b`` and ``links`` are arrays of linked ids and how often
    they are linked. Special tokens in a text are plain text. Null and empty texts, and those that a
    tokenizer changes, have no tokens and an empty digest. Every row gives one row, numbered by ``row``; an empty table gives none.
    ``tokenizer_dir``, by default the environment variable TOKENIZER_DIR, holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``.
    """
    names = ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    ranks, model = (open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], n), "rb").read() for n in names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_tokens(ranks), piece_tokens(model))
        for batch in batches:
            first, sizes = 0, np.cumsum(pc.fill_null(pc.binary_length(batch[2]), 0).to_numpy())
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + CHUNK_CHARS, "right")))
                part = batch.slice(first, last - first)
                columns = list(zip(*aligner([t or "" for t in part[2].to_pylist()])))
                types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part[0], part[1], *[pa.array(c, t) if not pa.types.is_list(t) else pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0] + [len(x) for x in c]), pa.int32()), pa.array(np.concatenate(c)).cast(t.value_type)) for c, t in zip(columns, types)]],
                    names=[f.split()[0] for f in ALIGNED.split(", ")])
                first = last

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each id pair is linked, and whether no other pair of ``a`` is in more: a, b, documents, best."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.table({"a": pc.list_flatten(batch[0]), "b": pc.list_flatten(batch[1])}).group_by(["a", "b"], use_threads=False)
            yield from found.aggregate([([], "count_all")]).rename_columns(["a", "b", "n"]).to_batches()

    counts = aligned.select("a", "b").mapInArrow(count, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("documents"))
    counts = saved(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def support(aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How well the corpus supports a document's links: row, n_best and count_sum, for rows with links.

    ``n_best`` counts links whose pair is the best of its ``a``, and ``count_sum`` adds the documents of every link's
    pair. Counts are sent to the executors in blocks of about ``broadcast_pairs``; both vocabularies bound their number.
    """
    counts = saved(counts, "pair-support")
    blocks, totals = 1 + counts.count() // broadcast_pairs, None
    links = aligned.select("row", F.explode(F.arrays_zip("a", "b", "links")).alias("link")).select("row", "link.*")
    for block in range(blocks):
        known = counts.where(F.pmod(F.hash("a", "b"), F.lit(blocks)) == block)
        found = links.join(F.broadcast(known), ["a", "b"]).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
        found = found if blocks == 1 else saved(found, "support")
        totals = found if totals is None else totals.union(found)
    return totals if blocks == 1 else totals.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignments(spark, folder: str) -> DataFrame:
    """Token alignment of every whole document, and how common its links are in the whole ``documents`` table."""
    aligned = saved(align_tokens(table(spark, folder, "documents")), "aligned")
    found = support(aligned, pair_counts(aligned))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return aligned.drop("a", "b", "links").join(found, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
