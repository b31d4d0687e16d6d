"""Licence notices in texts, found by ordered signature rules.

A rule is a label, a keyword that must be one of the text's words before the rule's pattern is
tried, and the pattern. Patterns run over the text's words, so that punctuation and line breaks don't
matter. Where detections overlap, one that lies inside another of equal or higher priority goes;
earlier rules have priority. Four plain phrases are always reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import table, words_of

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Licence, keyword, and the patterns of its name and of sentences that only its text has. Every match of a pattern holds the keyword.
SIGNATURES = [
    ("agpl-3.0", "affero", ["gnu affero general public license(?: as published| v| version)? ?3?", "affero gpl"]),
    ("agpl-3.0", "interaction", ["remote network interaction use with the gnu general"]),
    ("lgpl-2.1", "lesser", ["gnu lesser general public license v(?:ersion)? ?2 1", "lesser general public license as published by the free software foundation either version 2 1"]),
    ("lgpl-3.0", "lesser", ["gnu lesser general public license v(?:ersion)? ?3", "this version of the gnu lesser general public license incorporates"]),
    ("lgpl", "lesser", ["gnu lesser general public licen[cs]e"]),
    ("lgpl", "library", ["gnu library general public licen[cs]e"]),
    ("gpl-2.0", "gnu", ["gnu general public licen[cs]e v(?:ersion)? ?2"]),
    ("gpl-2.0", "option", ["either version 2 of the license or at your option any later"]),
    ("gpl-2.0", "gplv2", ["gplv2"]),
    ("gpl-3.0", "gnu", ["gnu general public licen[cs]e v(?:ersion)? ?3"]),
    ("gpl-3.0", "option", ["either version 3 of the license or at your option any later"]),
    ("gpl-3.0", "gplv3", ["gplv3"]),
    ("gpl", "gnu", ["gnu general public licen[cs]e", "gnu gpl"]),
    ("gpl", "gpl", ["licensed under the gpl"]),
    ("gfdl", "documentation", ["gnu free documentation licen[cs]e"]),
    ("gfdl", "invariant", ["invariant sections no front cover texts"]),
    ("apache-2.0", "apache", ["apache licen[cs]e v(?:ersion)? ?2(?: 0)?", "www apache org licenses license 2 0"]),
    ("apache-1.1", "apache", ["apache software licen[cs]e v(?:ersion)? ?1 1", "products derived from this software may not be called apache"]),
    ("apache", "apache", ["apache licen[cs]e", "apache software licen[cs]e"]),
    ("mit", "mit", ["mit licen[cs]e", "released under (?:the )?mit", "licensed under (?:the )?mit"]),
    ("mit", "permission", ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"]),
    ("isc", "permission", ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"]),
    ("isc", "isc", ["isc licen[cs]e", "licensed under (?:the )?isc"]),
    ("bsd-3-clause", "contributors", ["neither the name of (?:\\S+ ){1,12}nor the names of its contributors may be used to endorse"]),
    ("bsd-2-clause", "redistribution", ["redistribution and use in source and binary forms with or without modification are permitted"]),
    ("bsd-4-clause", "advertising", ["all advertising materials mentioning features or use of this software must display"]),
    ("bsd-3-clause", "bsd", ["bsd 3 clause", "3 clause bsd", "new bsd licen[cs]e", "modified bsd licen[cs]e", "revised bsd licen[cs]e"]),
    ("bsd-2-clause", "bsd", ["bsd 2 clause", "2 clause bsd", "simplified bsd licen[cs]e"]),
    ("bsd-2-clause", "freebsd", ["freebsd licen[cs]e"]),
    ("bsd", "bsd", ["bsd licen[cs]e", "bsd style licen[cs]e", "licensed under (?:the )?bsd"]),
    ("mpl-2.0", "mozilla", ["mozilla public licen[cs]e v(?:ersion)? ?2(?: 0)?", "subject to the terms of the mozilla public license v 2 0"]),
    ("mpl-1.1", "mozilla", ["mozilla public licen[cs]e v(?:ersion)? ?1 1"]),
    ("mpl", "mozilla", ["mozilla public licen[cs]e"]),
    ("epl-2.0", "eclipse", ["eclipse public licen[cs]e v(?:ersion)? ?2(?: 0)?"]),
    ("epl-1.0", "eclipse", ["eclipse public licen[cs]e v(?:ersion)? ?1(?: 0)?"]),
    ("epl", "eclipse", ["eclipse public licen[cs]e"]),
    ("cddl", "distribution", ["common development and distribution licen[cs]e"]),
    ("cpl", "common", ["common public licen[cs]e"]),
    ("eupl", "european", ["european union public licen[cs]e"]),
    ("osl-3.0", "open", ["open software licen[cs]e v(?:ersion)? ?3(?: 0)?"]),
    ("afl-3.0", "academic", ["academic free licen[cs]e"]),
    ("artistic-2.0", "artistic", ["artistic licen[cs]e 2(?: 0)?", "artistic licen[cs]e v(?:ersion)? ?2"]),
    ("artistic-1.0", "artistic", ["artistic licen[cs]e", "clarified artistic licen[cs]e"]),
    ("zlib", "zlib", ["zlib licen[cs]e", "zlib libpng licen[cs]e"]),
    ("zlib", "misrepresented", ["the origin of this software must not be misrepresented"]),
    ("boost-1.0", "boost", ["boost software licen[cs]e"]),
    ("unlicense", "unencumbered", ["this is free and unencumbered software released into the public domain"]),
    ("unlicense", "unlicense", ["the unlicense", "licensed under (?:the )?unlicense"]),
    ("wtfpl", "public", ["do what the fuck you want to public licen[cs]e"]),
    ("beerware", "beer", ["beer ware licen[cs]e", "buy me a beer in return"]),
    ("python-2.0", "python", ["python software foundation licen[cs]e"]),
    ("python-2.0", "psf", ["psf licen[cs]e agreement"]),
    ("php-3.01", "php", ["php licen[cs]e(?: v(?:ersion)? ?3(?: 01)?)?"]),
    ("ruby", "ruby", ["ruby licen[cs]e", "distributed under the ruby license"]),
    ("openssl", "openssl", ["openssl licen[cs]e", "this product includes software developed by the openssl project"]),
    ("postgresql", "postgresql", ["postgresql licen[cs]e"]),
    ("ncsa", "ncsa", ["university of illinois ncsa open source licen[cs]e", "ncsa open source licen[cs]e"]),
    ("ms-pl", "microsoft", ["microsoft public licen[cs]e"]),
    ("ms-rl", "microsoft", ["microsoft reciprocal licen[cs]e"]),
    ("ofl-1.1", "font", ["sil open font licen[cs]e", "open font licen[cs]e v(?:ersion)? ?1 1"]),
    ("odbl-1.0", "database", ["open database licen[cs]e"]),
    ("odc-by", "data", ["open data commons attribution licen[cs]e"]),
    ("pddl", "public", ["public domain dedication and licen[cs]e"]),
    ("ogl-uk", "government", ["open government licen[cs]e"]),
    ("cecill", "cecill", ["cecill(?: free software)? licen[cs]e", "licence cecill"]),
    ("elastic-2.0", "elastic", ["elastic licen[cs]e"]),
    ("sspl-1.0", "server", ["server side public licen[cs]e"]),
    ("busl-1.1", "business", ["business source licen[cs]e"]),
    ("polyform", "polyform", ["polyform (?:noncommercial|strict|shield|small business|free trial) licen[cs]e"]),
    ("openrail", "responsible", ["responsible ai licen[cs]e"]),
    ("openrail", "openrail", ["openrail(?: m)? licen[cs]e"]),
    ("cc0-1.0", "cc0", ["cc0(?: 1 0)?(?: universal)?"]),
    ("cc0-1.0", "commons", ["creative commons (?:zero|public domain dedication|cc0)"]),
    ("cc-by-nc-nd", "cc", ["cc by nc nd(?: [1-4] 0)?"]),
    ("cc-by-nc-sa", "cc", ["cc by nc sa(?: [1-4] 0)?"]),
    ("cc-by-nc", "cc", ["cc by nc(?: [1-4] 0)?"]),
    ("cc-by-nd", "cc", ["cc by nd(?: [1-4] 0)?"]),
    ("cc-by-sa", "cc", ["cc by sa(?: [1-4] 0)?"]),
    ("cc-by", "cc", ["cc by(?: [1-4] 0)?"]),
    ("cc-by-nc-nd", "commons", ["creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"]),
    ("cc-by-nc-sa", "commons", ["creative commons attribution non ?commercial share ?alike"]),
    ("cc-by-nc", "commons", ["creative commons attribution non ?commercial"]),
    ("cc-by-nd", "commons", ["creative commons attribution no ?deriv(?:ative)?s?(?: works)?"]),
    ("cc-by-sa", "commons", ["creative commons attribution share ?alike"]),
    ("cc-by", "commons", ["creative commons attribution", "licensed under a creative commons"]),
    ("public-domain", "domain", ["(?:released|placed|dedicated) (?:in|into|to) the public domain"]),
    ("proprietary", "reserved", ["all rights reserved"]),
]


#: Words of which a text must have one before anything else is tried.
KEYWORDS = {w.encode() for w in ("spdx", "opensource", *(p.split()[0] for p in PHRASES), *(keyword for _, keyword, _ in SIGNATURES))}


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern


def rules() -> list[Rule]:
    """All rules in order of priority: each licence's own patterns, then its SPDX tag and its page address."""
    own = [Rule(label, word, re.compile(rf"(?<!\S){p}(?!\S)")) for label, word, patterns in SIGNATURES for p in patterns]
    names = {label: re.escape(re.sub(r"\W", " ", label)).replace(r"\ ", " ") for label, _, _ in SIGNATURES}
    tags = [Rule(label, "spdx", re.compile(rf"(?<!\S)spdx license identifier {name}(?: only| or later)?(?!\S)")) for label, name in names.items()]
    pages = [Rule(label, "opensource", re.compile(rf"(?<!\S)opensource org licenses? {name}(?!\S)")) for label, name in names.items()]
    return tags + pages + own


def outermost(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Detections (start, end, rank, label) that don't lie inside another of the same or a lower rank."""
    kept, starts, ends = [], [], []
    for start, end, rank, label in sorted(found, key=lambda f: (f[2], f[0] - f[1])):
        # ``starts`` and ``ends`` rise together, so the last span that starts in time reaches furthest.
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append((start, end, rank, label))
        first, last = bisect_left(starts, start), bisect_right(ends, end)
        starts[first:max(first, last)], ends[first:max(first, last)] = [start], [end]
    return kept


def find_licenses(text: str | None, ordered: list[Rule]) -> dict:
    """Places of the plain phrases, and labels and share of the text of all detections that stay.

    Null, empty and wordless texts have no places, no labels and score 0.
    """
    words = words_of(text)
    if not words:
        return {"n_words": 0, "places": [], "base": [], "labels": [], "score": 0.0}
    present = {w.decode() for w in KEYWORDS & set(words)}
    if not present:
        return {"n_words": len(words), "places": [], "base": [], "labels": [], "score": 0.0}
    joined = b" ".join(words).decode()
    padded, places, base = f" {joined} ", [], set()
    for phrase, label in PHRASES.items():
        at, before, number = padded.find(f" {phrase} "), 0, 0
        while at >= 0:
            number, before = number + padded.count(" ", before, at), at
            places.append(number)
            base.add(label)
            at = padded.find(f" {phrase} ", at + 1)
    found = [(*m.span(), rank, rule.label) for rank, rule in enumerate(ordered) if rule.keyword in present for m in rule.pattern.finditer(joined)]
    kept = outermost(found)
    covered = reach = 0
    for start, end, *_ in sorted(kept):
        covered, reach = covered + max(0, end - max(start, reach)), max(reach, end)
    score = min(1.0, 0.5 + covered / (2 * len(joined))) if kept else 0.5 * bool(base)
    return {"n_words": len(words), "places": sorted(places), "base": sorted(base), "labels": sorted(base | {label for *_, label in kept}), "score": score}


FOUND = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int64())), ("base", pa.list_(pa.string())),
                   ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def license_notices(text: Column) -> Column:
    """``find_licenses`` as a column."""
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ordered = rules()
        for batch in batches:
            yield pa.array([find_licenses(t.as_py(), ordered) for t in batch], FOUND)

    return F.arrow_udf(scan, "struct<n_words: bigint, places: array<bigint>, base: array<string>, labels: array<string>, score: double>")(text)


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence notices of every whole document: phrase places by word number, labels, and a score from 0 to 1."""
    docs = table(spark, folder, "documents").select("doc_id", license_notices(F.col("text")).alias("found"))
    return docs.select("doc_id", "found.n_words", F.size("found.places").cast("bigint").alias("n_base"),
                       F.array_min("found.places").alias("first_word"), F.array_max("found.places").alias("last_word"),
                       F.array_join("found.base", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"), "found.score")
