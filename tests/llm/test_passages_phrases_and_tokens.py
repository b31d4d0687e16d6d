"""Repeated passages, collocations and token alignment against brute force over small made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from turnstile.llm import alignment, collocations, repeated_passages

LAST = 2**63 - 1


def saved(df, folder):
    df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def plain_repeats(rows, length=50):
    first = {}
    for doc, text in rows:
        data, doc = (text or "").encode(), LAST if doc is None else doc
        for p in range(len(data) - length + 1):
            first[data[p:p + length]] = min(first.get(data[p:p + length], LAST), doc)
    for doc, text in rows:
        data, key = (text or "").encode(), LAST if doc is None else doc
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p:p + length]] < key:
                gone[p:p + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        yield doc, len(data), sum(gone), spans, sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()


@pytest.mark.parametrize("task_bytes, block_bytes", [(4_000_000, 1 << 21), (3000, 1777)])
def test_bytes_that_earlier_documents_have_are_removed(spark, tmp_path, monkeypatch, task_bytes, block_bytes):
    monkeypatch.setattr(repeated_passages, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    draw = random.Random(1)
    prose = lambda n: " ".join(draw.choice(["alpha", "beta", "gamma", "délta", "omega", "x"]) for _ in range(n))
    shared = [prose(20) for _ in range(6)]
    rows = [(n, prose(draw.randrange(60)) + draw.choice(shared) + prose(5) + draw.choice(shared)[:draw.randrange(30, 120)]) for n in range(120, 0, -1)]
    rows += [(500, None), (501, ""), (502, "=" * 3000), (503, "=" * 70 + "a"), (3, prose(30)), (3, shared[0]), (None, shared[1]),
             (None, shared[1] + "zz"), (505, "ab" * 500), (504, "ab" * 40 + "c"), (506, "x" * 49), (507, "x" * 49)]
    folder = saved(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), tmp_path)
    assert Counter(map(tuple, repeated_passages.document_repeats(spark, folder).collect())) == Counter(plain_repeats(rows))


def test_repeats_keep_other_columns_and_take_empty_tables(odd_docs, no_docs):
    found = repeated_passages.repeated_passages(odd_docs)
    assert found.columns == [*odd_docs.columns, "repeats"] and found.count() == odd_docs.count()
    assert repeated_passages.repeated_passages(no_docs).count() == 0


def plain_collocations(rows, least=10, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * known[q]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, left, right = min((10**6 * a * a // (known[p[:k]] * known[p[k:]]), k, known[p[:k]], known[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("task_bytes, chunk, top", [(8_000_000, 8_000_000, 2000), (20_000, 5_000, 7)])
def test_phrases_are_counted_cut_and_ranked(spark, monkeypatch, task_bytes, chunk, top):
    monkeypatch.setattr(collocations, "TASK_BYTES", task_bytes)
    monkeypatch.setattr(collocations, "CHUNK_CHARS", chunk)
    draw = random.Random(3)
    rows = [("qq", " ".join(draw.choice("abcdé") for _ in range(60)) + draw.choice(". !\n")) for _ in range(80)]
    rows += [(None, "A b c. a\tb  c! " * 30), ("und", "a b c"), ("xx", None), ("yy", ""), ("zz", "one"), ("en", "Same SAME same " * 2000)]
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5), top=top)
    assert sorted(map(tuple, found.collect())) == sorted(plain_collocations(rows, top=top))


def test_no_documents_have_no_phrases(no_docs):
    assert collocations.collocations(no_docs.selectExpr("doc_id", "text", "'en' as lang")).count() == 0


def byte_alphabet():
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def plain_alignments(rows, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    first.encode_special_tokens, alphabet = True, byte_alphabet()
    piece = lambda n: bytes([int(second.id_to_piece(n)[3:5], 16)]) if second.is_byte(n) else second.id_to_piece(n).replace("▁", " ").encode()
    aligned, documents = [], Counter()
    for doc, text in rows:
        sides = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        spelt = [[bytes(alphabet[c] for c in first.id_to_token(n)) for n in sides[0]], [piece(n) for n in sides[1]]]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelt):
            aligned.append((doc, [], [], [], Counter()))
            continue
        ends = [[sum(map(len, s[:n + 1])) for n in range(len(s))] for s in spelt]
        groups, before = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[n for n, e in zip(ids, end) if before < e <= cut] for ids, end in zip(sides, ends)])
            before = cut
        links = Counter((a, b) for x, y in groups for a in x for b in y)
        documents.update(links.keys())
        aligned.append((doc, *sides, groups, links))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    for doc, a, b, groups, links in aligned:
        digest = sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if a else ""
        yield (doc, len(a), len(b), len(groups), links.total(), sum(n for p, n in links.items() if documents[p] == highest[p[0]]),
               sum(n * documents[p] for p, n in links.items()), digest)


@pytest.mark.parametrize("pairs, broadcast_pairs", [(4_000_000, 2_000_000), (50, 40)])
def test_tokens_of_both_vocabularies_are_aligned(spark, tmp_path, monkeypatch, pairs, broadcast_pairs):
    monkeypatch.setattr(alignment, "PAIRS", pairs)
    monkeypatch.setattr(alignment.support, "__defaults__", (broadcast_pairs,))
    texts = ["The old mill stood by the river.", "Der Fluß fließt, das Ufer bleibt.", None, "", " ", "  lead", "trail ", "a▁b", "x <|endoftext|> </s><s>",
             "日本語のテキスト 🎉🎉 é\x00\x01", "=" * 300, "tab\there\r\nnew \n line", "a" * 300, "a b   c d", "word " * 100, "The river, the mill: unbelievable!"]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    folder = saved(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tmp_path)
    found = alignment.document_alignments(spark, folder).collect()
    assert Counter(map(tuple, found)) == Counter(plain_alignments(rows, os.environ["TOKENIZER_DIR"]))


def test_no_documents_have_no_alignment(no_docs):
    aligned = alignment.align_tokens(no_docs)
    assert aligned.count() == 0 and alignment.pair_counts(aligned).count() == 0
