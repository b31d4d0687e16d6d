"""Near-duplicate groups and test-set passages against brute force."""

import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash

from turnstile.llm import decontamination, simhash
from turnstile.llm.common import saved


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = Counter(xxhash.xxh64_intdigest(s, 42) for s in shingles)
    return sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes.items() if h >> b & 1) > len(shingles))


def plain_groups(prints, radius):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    return label


def test_every_row_gets_its_fingerprint_and_smallest_id(odd_docs):
    rows = odd_docs.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    groups = plain_groups(prints, 3)
    want = Counter((r.doc_id, f"{p:016x}", min((x.doc_id for x, h in zip(rows, groups) if h == g and x.doc_id is not None), default=None))
                   for r, p, g in zip(rows, prints, groups))
    assert Counter(map(tuple, simhash.near_duplicates(odd_docs).collect())) == want


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_bit_planes_connect_what_pairwise_distances_connect(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    prints = np.concatenate([centres, *[centres ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (k, 20), dtype=np.uint64)) for k in (1, 2, 3, 5)]])
    links, label = simhash.links_within(prints.view("<i8"), radius), list(range(len(prints)))
    for i, j in links:
        assert (int(prints[i]) ^ int(prints[j])).bit_count() <= radius
        label = [label[i] if x == label[j] else x for x in label]
    want = plain_groups([int(p) for p in prints], radius)
    assert len(set(zip(label, want))) == len(set(label)) == len(set(want))


def test_a_bucket_dealt_out_in_blocks_loses_no_link(spark):
    values = [(1 << i) ^ (1 << j) for i in range(12) for j in range(i)] + [0]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [tuple(r) for r in simhash.near_links(prints, radius=2, bucket=8).collect()]
    label = {v: v for v in values}
    for a, b in links:
        label = {k: label[a] if x == label[b] else x for k, x in label.items()}
    assert len(set(label.values())) == 1


def test_a_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in simhash.components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_one_row_of_each_group_stays(odd_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert len(ids) == len(set(ids)) and 1 in ids and 2 not in ids and 4 in ids and 5 not in ids


def test_rows_without_an_id_are_told_apart(spark):
    named, other, third = ("the old mill by the river " * 3, "a long winter came to the valley " * 3, "children played in the green fields " * 3)
    rows = [(1, named), (None, named), (None, other), (None, other), (None, other), (None, third)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, named), (None, other), (None, third)])


def test_passages_equal_brute_force(spark, odd_docs):
    items = spark.createDataFrame([(1, "the old mill and the quiet fields where the children used to play before the long"), (2, "Word!"), (2, "b, c"), (3, None),
                                   (None, "ça va"), (11, "the old mill and the quiet fields where the children used to play before the long"), (12, "nowhere to be found")],
                                  "item_id long, text string")
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(tuple(w[i:i + 13]), str(r.item_id) if r.item_id is not None else "") for r in items.collect() if (w := lower(r.text)) for i in range(max(1, len(w) - 12))]
    for block_words in (2_000_000, 5):
        for row in decontamination.find_contamination(odd_docs, items, block_words=block_words).where("doc_id <> 9").collect():
            words, hit, found, got = lower(row.text), set(), set(), row.contamination
            for window, item in windows:
                for i in range(len(words)):
                    if tuple(words[i:i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found.add(item)
            assert (got.n_words, got.n_hit, got["items"]) == (len(words), len(hit), sorted(found))
            assert got.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_clean_rows_and_columns_pass(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("x", "the old mill and the quiet fields where the children used to play before the long")], "item_id string, text string")
    kept = decontamination.decontaminate(odd_docs, items)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 3
    assert decontamination.decontaminate(odd_docs, items.limit(0)).count() == odd_docs.count()
    assert decontamination.decontaminate(no_docs, items).count() == 0 and simhash.near_duplicates(no_docs).count() == 0


def test_saving_deletes_what_was_shuffled_for_it(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    numbers = saved(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert numbers.count() == 1000
