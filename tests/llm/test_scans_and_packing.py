"""Secret, licence and quality scans against plain expressions, and packing as an exact round trip."""

import os
import random
import re
import string
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from turnstile.llm import licenses, packing, quality_rules, secrets

# The credentials below are made up for the test.
FAKE_KEY = "AKIA" + "QX7ZD2M9RT5WKB3E"
RANDOM = "q7Rz0LmX4vT9cYb2WnK8pJ5s"


@pytest.mark.parametrize("text, kinds", [
    (None, []), ("", []), ("the token of love", []), ('api_key = "abc12"', []), ('é Password:  "hunter22" x', ["assign"]),
    (f"use {FAKE_KEY} here", ["access"]), ("x" + "0123456789abcdef" * 2, ["hex"]), (f"see {RANDOM} now", ["entropy"]),
    ("id 123e4567-e89b-12d3-a456-426614174000 ok", []), ("antidisestablishmentarianism is a word", [])])
def test_secrets_by_kind(text, kinds):
    found = secrets.find_secrets(text)
    assert [k for k, _, _ in found] == kinds
    assert all(0 <= s < e <= len(text) for _, s, e in found)


@pytest.mark.parametrize("chars", [string.digits, string.digits + "ABCDEF", string.digits + string.ascii_lowercase, string.digits + string.ascii_letters])
def test_random_keys_are_masked_from_end_to_end(chars):
    # The keys are drawn at random for the test. A few have no digit and pass as names.
    draw = random.Random(7)
    keys = ["".join(draw.choices(chars, k=draw.randint(20, 64))) for _ in range(1000)]
    assert sum(secrets.masked(f"see {key} now") == "see [SECRET] now" for key in keys) >= 990


@pytest.mark.parametrize("before, after", [
    ("users/123e4567-e89b-12d3-a456-426614174000/", ""), ("example/", ""), ("", "/example"), ("0123456789-", "-abcdefghijkl"), ("session=", "")])
def test_a_harmless_part_does_not_hide_a_secret_beside_it(before, after):
    assert secrets.masked(f"see {before}{RANDOM}{after} now") == f"see {before}[SECRET]{after} now"


# The second is the sample key of a public manual, not a real one.
@pytest.mark.parametrize("text", ["users/123e4567-e89b-12d3-a456-426614174000/profile", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
                                  "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"])
def test_harmless_parts_alone_are_no_secrets(text):
    assert secrets.find_secrets(text) == []


@pytest.mark.parametrize("text", ["reports/2024-01-05/summary-of-the-year-12", "how-to-repair-10-old-water-mills-in-2024", "Chapter12_Section3_Appendix_4"])
def test_names_with_numbers_are_no_secrets(text):
    assert secrets.find_secrets(text) == []


def test_sliding_entropy_equals_that_of_each_window():
    text = "aaaaaaaaaaaaaaaaaaaa" + RANDOM + "bbbbbbbbbbbbbbbbbbbbbbb"
    entropy = lambda w: -sum(p * np.log2(p) for p in (np.unique(list(w), return_counts=True)[1] / len(w)))
    over = [i for i in range(len(text) - 19) if entropy(text[i:i + 20]) >= 3.9]
    assert secrets.random_window(text, 3.9) == (over[0], over[-1] + 20)


def test_masking_keeps_rows_and_columns(spark, odd_docs):
    assert secrets.masked(f"a secret={RANDOM} b") == "a [SECRET] b"
    out = secrets.mask_secrets(odd_docs)
    assert out.columns == odd_docs.columns and out.count() == odd_docs.count()


def test_licence_phrases_count_words_not_marks():
    found = licenses.find_licenses("Under the GNU  General-Public, License; or CC BY. cc by", licenses.rules())
    assert (found["places"], found["base"]) == ([2, 7, 9], ["cc-by", "gpl"])
    assert licenses.find_licenses(None, licenses.rules())["labels"] == []


def matches(parsed) -> list[str]:
    """Texts that a parsed pattern matches: all its branches, each repeat as often as it must be and once more."""
    found = [""]
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "IN":
            more = [chr(v) if str(k) == "LITERAL" else chr(v[0]) if str(k) == "RANGE" else "x" for k, v in value]
        elif name == "BRANCH":
            more = [m for branch in value[1] for m in matches(branch)]
        elif name == "SUBPATTERN":
            more = matches(value[3])
        elif name == "MAX_REPEAT":
            least, most, inner = value
            more = [m * n for n in {least, min(least + 1, most)} for m in matches(inner)]
        else:
            assert name == "ASSERT_NOT", name
            continue
        found = list(dict.fromkeys(f + m for f in found for m in more))
    return found


def test_every_match_of_a_licence_rule_holds_its_keyword():
    wrong = set()
    for rule in licenses.rules():
        texts = matches(re._parser.parse(rule.pattern.pattern))
        assert any(rule.pattern.fullmatch(t) for t in texts)
        wrong |= {(rule.label, rule.keyword, t) for t in texts if rule.pattern.fullmatch(t) and rule.keyword not in t.split()}
    assert not wrong


@pytest.mark.parametrize("text, label", [("Licensed under the GPL", "gpl"), ("GNU Library General Public License", "lgpl"),
                                         ("PSF license agreement", "python-2.0"), ("OpenRAIL-M license", "openrail")])
def test_licences_are_found_by_each_of_their_names(text, label):
    assert licenses.find_licenses(text, licenses.rules())["labels"] == [label]


def test_a_contained_detection_gives_way():
    found = licenses.find_licenses("Licensed under CC BY-NC-SA 4.0 and the Mozilla Public License, v. 2.0", licenses.rules())
    assert {"cc-by-nc-sa", "mpl-2.0", "cc-by"} == set(found["labels"]) and 0 < found["score"] <= 1


def test_quality_counts_equal_plain_ones(odd_docs):
    rows = quality_rules.judged(odd_docs, np.zeros(16)).collect()
    for row in rows:
        text, q = row.text or "", row.quality
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert q.kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_junk_is_less_likely_than_prose(spark):
    prose = [" ".join(f"{a} {b}" for b in ("river", "mill", "winter", "valley", "fields", "children", "old", "quiet", "long", "green")) for a in ("the", "a", "some", "that")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(prose * 5 + [t.upper().replace(" ", "!! ") for t in prose])], "doc_id int, text string")
    kept = {r.doc_id for r in quality_rules.keep_quality(docs).collect()}
    assert kept == set(range(20)) and quality_rules.keep_quality(docs.limit(0)).count() == 0


def test_prose_in_a_script_without_case_is_kept(spark):
    # The texts are made up for the test: lists of common words, and the same in capitals as junk.
    lists = {"latin": "river mill winter valley fields children old quiet long green", "hebrew": "נהר טחנה חורף עמק שדות ילדים ישן שקט ארוך ירוק",
             "hindi": "नदी चक्की सर्दी घाटी खेत बच्चे पुराना शांत लंबा हरा", "korean": "강은 방앗간 겨울 골짜기 들판 아이들 오래된 조용한 기나긴 푸른"}
    texts = {name: " ".join(f"{a} {b}" for a in found.split()[:3] for b in found.split()) for name, found in lists.items()}
    rows = [(name, text) for name, text in texts.items() for _ in range(20 if name == "latin" else 3)]
    rows += [("junk", texts["latin"].upper().replace(" ", "!! "))] * 4
    kept = quality_rules.keep_quality(spark.createDataFrame(rows, "doc_id string, text string")).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in kept} == {"latin": 20, "hebrew": 3, "hindi": 3, "korean": 3}


def test_packing_is_an_exact_round_trip(odd_docs):
    from tokenizers import Tokenizer

    marks = [(20, "one <|endoftext|> two"), (21, "<|endoftext|><|endoftext|>"), (22, "end  <|endoftext|>\n <|endoftext| >")]
    odd_docs = odd_docs.select("doc_id", "text").union(odd_docs.sparkSession.createDataFrame(marks, "doc_id long, text string"))

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(odd_docs).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
        assert crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
    for row in odd_docs.where("doc_id <> 7").collect():
        want = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        assert b"".join(p.ids for p in sorted(pieces[row.doc_id], key=lambda p: p.start)) == want
    for spans in sequences.values():
        ends = [0, *(o + n for o, n in sorted(spans))]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 1024 and ends[-1].bit_count() == 1
