"""Near-duplicate documents by 64-bit SimHash fingerprints within a bit distance.

A fingerprint has a bit set where more than half of the document's shingle hashes
have it. Documents within the radius of each other are linked, and linked documents
form a component, named by its smallest ``doc_id``.

The search is exact. Fingerprints are cut into radius + 2 bands; two of them within
the radius agree on at least two whole bands, so every link lies in some bucket of
equal band pairs. Buckets hold distinct fingerprints only, and a bucket above
``BUCKET`` members is dealt out as pairs of blocks, so that no task receives one
whole. Inside a bucket, fingerprints are compared as vertical bit planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import saved, table

#: Most fingerprints of one block of a bucket.
BUCKET = 2048
EDGES = "array<struct<a: bigint, b: bigint>>"


def _fingerprint(text: str | None, shingle: int) -> int:
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends[width - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 65536):
        part = hashes[block:block + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """SimHash of word shingles as a signed 64-bit number.

    Words are parted by ASCII white space after lower-casing A-Z; repeated shingles count
    each time. A text shorter than a shingle is one shingle; null and wordless texts give 0.
    """
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_fingerprint(t.as_py(), shingle) for t in batch], pa.int64())

    return F.arrow_udf(compute, "bigint")(text)


def links_within(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints within ``radius`` of each other: a spanning forest.

    The fingerprints are stored as 64 bit planes, one lane each. For every fingerprint,
    the planes' differences are added to carry-save counters, 64 lanes in a machine word; words
    in which all lanes are beyond the radius are left out of the remaining planes.
    """
    n, counters = len(prints), max(1, int(radius).bit_length())
    lanes = np.zeros((-n % 64 + n, 64), np.uint8)
    lanes[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(lanes.T, axis=1, bitorder="little")).view("<u8")
    label, links, full = np.arange(n), [], np.uint64(2**64 - 1)
    for i in range(n - 1):
        alive = np.arange(i // 64, planes.shape[1])
        count = np.zeros((counters, len(alive)), np.uint64)
        beyond = np.zeros(len(alive), np.uint64)
        for p in range(64):
            carry = planes[p, alive] ^ (full if lanes[i, p] else np.uint64(0))
            for c in range(counters):
                count[c], carry = count[c] ^ carry, count[c] & carry
            beyond |= carry
            if p % 8 == 7:
                over = beyond | _above(count, radius)
                if (over == full).any():
                    keep = over != full
                    alive, count, beyond = alive[keep], count[:, keep], beyond[keep]
                    if not len(alive):
                        break
        if not len(alive):
            continue
        near = ~(beyond | _above(count, radius))
        bits = np.unpackbits(np.ascontiguousarray(near).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").reshape(len(alive), 64)
        found = (alive[:, None] * 64 + np.arange(64))[bits == 1]
        found = found[(found > i) & (found < n)]
        for other in np.unique(label[found]):
            if other != label[i]:
                links.append((i, int(found[label[found] == other][0])))
                label[label == other] = label[i]
    return links


def _above(count: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose counter is over ``radius``, compared from the highest bit plane down."""
    above, equal = np.zeros(count.shape[1], np.uint64), np.full(count.shape[1], 2**64 - 1, np.uint64)
    for c in reversed(range(len(count))):
        if radius >> c & 1:
            equal &= count[c]
        else:
            above |= equal & count[c]
            equal &= ~count[c]
    return above


def _bucket_links(prints: Column, radius: int) -> Column:
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for row in batch:
                values = np.array(row.as_py(), "<i8")
                out.append([{"a": int(values[i]), "b": int(values[j])} for i, j in links_within(values, radius)])
            yield pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return F.arrow_udf(compute, EDGES)(prints)


def near_links(prints: DataFrame, radius: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Pairs (a, b) that connect the distinct values of ``fingerprint`` within ``radius``."""
    bands = radius + 2
    cuts = [64 * k // bands for k in range(bands + 1)]
    value = F.col("fingerprint")
    band = [F.shiftrightunsigned(value, cuts[k]).bitwiseAND((1 << (cuts[k + 1] - cuts[k])) - 1) for k in range(bands)]
    keys = F.array(*[F.struct(F.lit(n).alias("pair"), (F.shiftleft(band[i], 32) + band[j]).alias("bits"))
                     for n, (i, j) in enumerate(combinations(range(bands), 2))])
    rows = prints.select("fingerprint", F.explode(keys).alias("key"))
    large = rows.groupBy("key").count().where(F.col("count") > bucket)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / bucket).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (rows.join(large, "key", "left").select("fingerprint", "key", blocks.alias("blocks"))
             .withColumn("own", own)
             .select("fingerprint", "key", F.explode(F.transform(
                 F.sequence(F.lit(0), F.col("blocks") - 1),
                 lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")))).alias("block")))
    return (dealt.groupBy("key", "block").agg(F.collect_list("fingerprint").alias("prints"))
            .where(F.size("prints") > 1)
            .select(F.explode(_bucket_links(F.col("prints"), radius)).alias("link"))
            .select("link.a", "link.b").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (a, b): node, root.

    Alternates two joining steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest. The first
    keeps a hub's links apart, so no list of neighbours is ever gathered. Each step is saved.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))

    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                  "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = large.join(smallest(large), "u")
        edges = saved(small.select("u", F.col("m").alias("v"))
                      .union(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def _fingerprinted(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """All columns but ``text`` with the fingerprint of every row, and for each distinct fingerprint its component: root and smallest id."""
    rows = saved(docs.select(*[c for c in docs.columns if c != "text"], fingerprints(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    nodes = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(nodes.select("fingerprint"), radius))
    linked = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return rows, named.select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document: doc_id, fingerprint, component_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every row gives one row,
    also repeated ones. Null and empty texts share fingerprint zero and so one component. A null
    id never names a component unless all its members lack one. An empty table gives no rows.
    """
    rows, named = _fingerprinted(docs.select("doc_id", "text"), shingle, radius)
    return rows.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of every component, that with the smallest ``doc_id``, with the columns of ``docs``.

    Rows are told apart by their place in ``docs``, so different texts under one id both stay, and of exact
    repeats one does. A row without an id stays only where its whole component has none. ``docs`` is read
    twice and must give its rows in the same order, as saved tables do.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    rows, named = _fingerprinted(numbered.select("_row", "doc_id", "text"), shingle, radius)
    first = rows.join(named.select("fingerprint", "root"), "fingerprint").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row")).alias("first"))
    return numbered.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def document_components(spark, folder: str) -> DataFrame:
    """SimHash components of the whole ``documents`` table: three-word shingles, at most three bits apart."""
    return near_duplicates(table(spark, folder, "documents"))
