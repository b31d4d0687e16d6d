"""Text expressions: caption cleaning, tokenising, n-grams and genre normalisation.

Word characters are Unicode letters, digits and '_' (``[\\p{L}\\p{N}_]``),
which is what Python's ``\\w`` matches on this text; Java's plain ``\\w``
is ASCII only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"
TOKEN = WORD_CHAR + "{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def caption_base(c) -> Column:
    """Lower-cased caption, '' for null."""
    return F.lower(F.coalesce(_col(c), F.lit("")))


def word_text(c) -> Column:
    """Caption for word analysis: drop links, mentions, hashtags, then all punctuation.

    Deleted text is not replaced by a space, so 'sold-out' becomes 'soldout'.
    """
    s = caption_base(c)
    s = F.regexp_replace(s, r"(http|www)\S*", "")
    s = F.regexp_replace(s, "@" + WORD_CHAR + "+", "")
    s = F.regexp_replace(s, "#" + WORD_CHAR + "+", "")
    return F.regexp_replace(s, r"[^\p{L}\p{N}_\s]", "")


def phrase_text(c) -> Column:
    """Caption for phrase analysis: drop hashtags, then everything but a-z and whitespace."""
    s = F.regexp_replace(caption_base(c), "#" + WORD_CHAR + "+", "")
    return F.regexp_replace(s, r"[^a-z\s]", "")


def tokens(text) -> Column:
    """Runs of two or more word characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN), 0)


def ngrams(toks: Column, n: int) -> Column:
    """Consecutive runs of ``n`` tokens joined by one space (empty when too few tokens)."""
    count = F.size(toks) - n + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                                          lambda i: F.array_join(F.slice(toks, i, n), " "))
                  ).otherwise(F.array().cast("array<string>"))


def _ngram_fn(n: int):
    return lambda toks: ngrams(toks, n)


def boundary_ngrams(text, sizes=(2, 3)) -> Column:
    """All n-grams a phrase of space-separated words can match on word boundaries.

    The text is cut at every character that is neither a word character nor
    a space; each piece is split on single spaces, keeping empty tokens, so a
    phrase 'a b' is found exactly when 'a b' occurs with single spaces and
    non-word characters (or the ends) on both sides.
    """
    pieces = F.split(_col(text), r"[^\p{L}\p{N}_ ]+")
    per_piece = F.transform(pieces, lambda p: F.split(p, " ", -1))
    grams = [F.flatten(F.transform(per_piece, _ngram_fn(n))) for n in sizes]
    return F.array_distinct(F.concat(*grams))


def normalize_genre(c) -> Column:
    """Normalise one genre piece: trim, lower-case, unify R&B spellings, separators to
    spaces, drop everything but a-z, digits and whitespace, collapse whitespace."""
    s = F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
    s = F.regexp_replace(s, r"r&b|r & b|rhythm and blues", "rnb")
    s = F.regexp_replace(s, r"[-_/]", " ")
    s = F.regexp_replace(s, r"(?U)[^a-z0-9\s]", "")
    return F.regexp_replace(s, r"(?U)\s+", " ")
