"""Secrets in texts: assigned credentials, access keys, long hexadecimal strings and random-looking strings.

Three patterns find the plain cases. Beyond them, every long candidate string is judged by
the Shannon entropy of a sliding window, against a limit for its character class; counts
are updated as the window moves. A string with one random-looking window is a secret from end
to end. An allow-list keeps well-known harmless strings out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import table

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_HINTS = ("passw", "secret", "token", "api")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
PLAIN = re.compile(r"[A-Za-z0-9]{20,}")
#: Character classes from narrow to wide, each with the least entropy in bits of a random-looking window:
#: of windows drawn at random from the class, one in a thousand has less.
CLASSES = ((re.compile(r"[0-9]+"), 2.3), (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.7), (re.compile(r"[A-Z0-9]+|[a-z0-9]+"), 3.2),
           (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.45))
#: Words and short numbers with marks between them, as in file names and page addresses.
NAMES = r"[/_=-]*{0}(?:[/_=-]+{0})*[/_=-]*".format(r"(?:(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})[0-9]{0,4}|[0-9]{1,8})")
#: Harmless strings: no digit at all (names, paths), names with numbers, dates in file names.
ALLOWED = re.compile(r"[^0-9]+|(?:[A-Za-z]+[/_-])*[0-9]{4}[/_-][0-9]{2}[/_-][0-9]{2}(?:[/_-][A-Za-z]+)*|" + NAMES, re.S)


def _run(chars: str) -> str:
    """Pattern of the first eight or more of ``chars`` in their order."""
    return chars[:8] + "".join(f"(?:{c}" for c in chars[8:]) + ")?" * len(chars[8:])


#: Parts at which a string is cut, so that what stands beside them is judged alone: UUIDs, documentation keys, runs of the
#: alphabet, hexadecimal strings (a kind of their own), and the equals sign between a name and its value.
PARTS = re.compile("[/_=-]?(?:" + "|".join((
    "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "[A-Za-z0-9+/]{30}EXAMPLEKEY", "EXAMPLE|example",
    *map(_run, (ascii_lowercase, ascii_uppercase, digits)), HEX.pattern)) + ")[/_=-]?|(?<!=)=+(?=[A-Za-z0-9+/_-])")


def random_window(text: str, limit: float, width: int = WINDOW) -> tuple[int, int] | None:
    """From the first to the last window of ``width`` characters whose entropy reaches ``limit``."""
    counts, total, first, last = Counter(), 0.0, None, None
    weight = [0.0] + [n * log2(n) for n in range(1, width + 2)]
    for end, char in enumerate(text, 1):
        counts[char] += 1
        total += weight[counts[char]] - weight[counts[char] - 1]
        if end > width:
            old = text[end - width - 1]
            counts[old] -= 1
            total += weight[counts[old]] - weight[counts[old] + 1]
        if end >= width and log2(width) - total / width >= limit - 1e-9:
            first, last = end - width if first is None else first, end
    return None if first is None else (first, last)


def looks_random(text: str) -> bool:
    """Whether a window of ``text`` reaches the limit of the text's character class."""
    return random_window(text, next(least for chars, least in CLASSES if chars.fullmatch(text))) is not None


def random_parts(text: str) -> Iterator[tuple[int, int]]:
    """Spans of a candidate that look random once its harmless parts are cut out.

    A key may hold any of the marks, so a part between two cuts is a secret as a whole; where it
    doesn't look like one, its runs of letters and digits are judged by their own, narrower classes.
    """
    start = 0
    for end, following in [*(m.span() for m in PARTS.finditer(text)), (len(text), 0)]:
        part = text[start:end]
        if len(part) >= WINDOW and not ALLOWED.fullmatch(part):
            if looks_random(part):
                yield start, end
            else:
                yield from ((start + m.start(), start + m.end()) for m in PLAIN.finditer(part) if not ALLOWED.fullmatch(m[0]) and looks_random(m[0]))
        start = following


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, ordered by start and kind. Null and empty texts have none."""
    if not text:
        return []
    spans, lowered = [], text.lower()
    if any(hint in lowered for hint in ASSIGN_HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    long = list(CANDIDATE.finditer(text))
    if long:
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, reach, n = sorted((s, e) for _, s, e in spans), 0, 0
    for m in long:
        for start, end in random_parts(m[0]):
            start, end = m.start() + start, m.start() + end
            while n < len(known) and known[n][0] <= start:
                reach, n = max(reach, known[n][1]), n + 1
            if end > reach:
                spans.append(("entropy", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """``find_secrets`` as a column: array of (kind, start, end)."""
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in batch], kind)

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int>>")(text)


def masked(text: str | None, mask: str = "[SECRET]") -> str | None:
    """The text with every secret span, overlapping ones as one, replaced by ``mask``."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` masked and ``n_chars``, if there is one, set to the new length.

    No row is dropped; null texts stay null, and texts without secrets are unchanged.
    """
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([masked(t.as_py()) for t in batch], pa.string())

    out = docs.withColumn("text", F.arrow_udf(replace, "string")("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets of every whole document: counts by pattern, a digest of the patterns' spans, and all spans.

    A span is written kind:start:end, spans are comma-joined. Null and empty texts have none.
    """
    docs = table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint")
    return docs.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                       F.sha2(joined(F.filter("found", lambda s: s.kind != "entropy")).cast("binary"), 256).alias("base_sha256"),
                       joined(F.col("found")).alias("spans"))
