"""Learned scores on small made-up texts: exact sums, all segmentations, and accuracy on texts not learned from."""

import os
from collections import Counter
from itertools import product
from math import exp, isclose, log, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnstile.llm import language_model, main_text, quality_model, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts of random syllables; toxic ones hold insults, bad ones shout."""
    rng, rows = np.random.default_rng(1), []
    for i in range(400):
        words = ["".join(rng.choice(["la", "mo", "ti", "ne", "ru", "sa"], rng.integers(1, 4))) for _ in range(rng.integers(15, 50))]
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        words = words + ["you", "idiot", "pathetic"] * toxic
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_word_model_sums_are_exact(odd_docs, no_docs):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = language_model.score_documents(odd_docs, F.col("doc_id") != 3, model_file).collect()
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    docs = odd_docs.collect()
    seen = Counter(w for d in docs if d.doc_id not in (3, None) for w in tokens(d.text))
    want = Counter((d.doc_id, len(tokens(d.text)), sum(seen[w] > 0 for w in tokens(d.text)), seen.total(),
                    f"{sum(log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in tokens(d.text)):.4f}") for d in docs)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, f"{r.base_score:.4f}") for r in rows) == want
    assert all(r.score < 0 for r in rows)
    assert language_model.score_documents(no_docs, F.lit(True), model_file).count() == 0


def test_lattice_sums_all_segmentations():
    pieces = {p: log(w) for p, w in (("a", 0.2), ("b", 0.3), ("ab", 0.1), ("ba", 0.15), ("aba", 0.05))}
    text, total = "ababa", 0.0
    for cuts in product([0, 1], repeat=len(text) - 1):
        parts = "".join(c + "|" * cut for c, cut in zip(text, (*cuts, 0))).split("|")
        total += exp(sum(pieces.get(p, -1e9) for p in parts))
    lattice, uses = language_model.Lattice(pieces), Counter()
    assert isclose(lattice.score(text), log(total))
    lattice.add_expected(text, 2.0, uses)
    assert isclose(sum(len(p) * n for p, n in uses.items()), 2.0 * len(text))


def accuracy(scored, labels, label):
    rows = scored.join(labels, "doc_id").select("score", label).collect()
    return np.mean([(r.score >= 0.5) == r[label] for r in rows])


def test_quality_of_texts_not_learned_from(labelled, odd_docs):
    held = F.col("doc_id") % 5 == 0
    model = quality_model.fit_quality(labelled, labelled.where(~held))
    scored = labelled.where(held).select("doc_id", quality_model.quality_score(F.col("text"), model).alias("score"))
    assert accuracy(scored, labelled, "quality") > 0.95
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(quality_model.quality_score(F.col("text"), model)).collect())


def test_toxicity_of_texts_not_learned_from(labelled, odd_docs):
    held = F.col("doc_id") % 5 == 0
    score = toxicity.fit_toxicity(labelled, labelled.where(~held), trees=3)
    assert accuracy(score(labelled.where(held).select("doc_id", "text")), labelled, "toxic") > 0.95
    assert all(0 <= r.score <= 1 for r in score(odd_docs.select("doc_id", "text")).collect())


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href=/>home</a></li></ul></nav>
<article><h1>A &amp; B</h1><p>First  line<br>goes on.<p>Second line.</p><div class="ad">buy now</div></article>
<div class="comments"><p>anna says: first!</p></div><footer>&copy; us</footer></body></html>"""


def test_main_text_leaves_furniture_out():
    labeller = main_text.trained()
    assert main_text.main_texts([PAGE, None, "", "<p"], labeller)[:3] == ["A & B\nFirst line goes on.\nSecond line.", "", ""]


def test_network_gradient_equals_a_finite_difference():
    labeller = main_text.Labeller()
    labeller.w = {k: v.astype(np.float64) for k, v in labeller.w.items()}
    pages, answers = [main_text.described(main_text.blocks(PAGE)), main_text.described(main_text.blocks("<p>x y</p>"))], []
    answers = [np.arange(len(p[0])) % 2 for p in pages]

    def loss():
        odds = labeller(pages)
        return sum(np.log1p(np.exp(-o if a else o)) for k, page in enumerate(answers) for o, a in zip(odds[:, k], page)) / sum(map(len, answers))

    grads = labeller.gradients(pages, answers)
    for name, at in (("hf", (2, 5)), ("xb", (3, 40)), ("out", (4, 0)), ("bf", (7,))):
        labeller.w[name][at] += 1e-2
        up = loss()
        labeller.w[name][at] -= 2e-2
        assert isclose((up - loss()) / 2e-2, grads[name][at], rel_tol=0.05, abs_tol=2e-4)
        labeller.w[name][at] += 1e-2
