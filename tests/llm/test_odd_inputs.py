"""Rows under one id, few labels, clashing columns, and long texts that once took quadratic time."""

import random
import time

import pytest
from pyspark.sql import functions as F

from turnstile.llm import licenses, main_text, secrets, simhash, toxicity

LENGTH = 1_000_000


def test_different_texts_under_one_id_both_stay(spark):
    first, second = "the old mill stood by the river for years", "prices rose again while wages stayed as they were"
    rows = [(1, first), (1, second), (2, first), (3, second), (3, second), (None, first), (None, "nobody knows where this one came from")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, first), (1, second), rows[-1]], key=str)


def test_three_toxic_texts_are_enough_to_tell_others_apart(spark):
    draw = random.Random(2)
    plain = lambda: " ".join(draw.choice("river mill field winter market price street garden letter summer".split()) for _ in range(40))
    rows = [(n, plain() + (" you stupid idiot you are a pathetic loser!!!" if n < 3 else "."), int(n < 3)) for n in range(203)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    # Columns that the model's own steps use pass through unharmed.
    clashing = table.select("doc_id", "text", "toxic", F.lit("mine").alias("prediction"), F.lit(7).alias("probability"), F.lit(0).alias("features"), F.lit(9).alias("score"))
    scored = score(clashing).collect()
    assert {(r.prediction, r.probability, r.features) for r in scored} == {("mine", 7, 0)}
    assert min(r.score for r in scored if r.toxic) > max(r.score for r in scored if not r.toxic)


def random_keys(count):
    # Made-up keys.
    draw = random.Random(1)
    return " ".join("".join(draw.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(40)) for _ in range(count))


@pytest.mark.parametrize("name", ["letters", "equals signs", "keys", "licences", "open tags", "open quotes"])
def test_long_odd_texts_take_seconds(name):
    run = {"letters": lambda: toxicity.Features({})("ACGT" * (LENGTH // 4)),
           "equals signs": lambda: secrets.find_secrets("=" * LENGTH),
           "keys": lambda: secrets.find_secrets(random_keys(LENGTH // 41)),
           "licences": lambda: licenses.find_licenses("gnu general public license version 2. " * (LENGTH // 38), licenses.rules()),
           "open tags": lambda: main_text.blocks("<a " * (LENGTH // 3)),
           "open quotes": lambda: main_text.blocks('<p title="x>First</p> ' * (LENGTH // 22))}[name]
    began = time.process_time()
    run()
    assert time.process_time() - began < 20


def test_a_tag_with_an_unmatched_quote_is_no_text():
    assert [b[1] for b in main_text.blocks('<p title="x>First</p><p>Second</p>')] == ["First", "Second"]
    assert [b[1] for b in main_text.blocks("<p>a</p><!-- b > c")] == ["a"]
    assert [b[1] for b in main_text.blocks("<p>a</p>t<!-- b")] == ["a", "t"]


def test_detections_inside_others_go_unless_they_rank_higher():
    draw = random.Random(4)
    for _ in range(200):
        found = [(s := draw.randrange(20), s + draw.randrange(1, 9), rank, "x") for rank in range(12)]
        want = [f for f in found if not any(o[0] <= f[0] and f[1] <= o[1] and o[2] < f[2] for o in found)]
        assert sorted(licenses.outermost(found)) == sorted(want)
    bsd = "neither the name of the GNU GPL project nor the names of its contributors may be used to endorse"
    assert licenses.find_licenses(bsd, licenses.rules())["labels"] == ["bsd-3-clause", "gpl"]
