"""Ordered keyword rules as data, compiled into one ``CASE WHEN`` expression.

The first rule with a keyword contained in the lower-cased value wins. Rules
are plain lists so that callers can pass their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticket types: (label, keywords), first match wins, anything else is "Other".
TICKET_TYPE_RULES: list[tuple[str, list[str]]] = [
    ("Ambassador", ["ambassador"]),
    ("Camping", ["camping"]),
    ("Early Bird", ["early bird", "earlybird"]),
    ("Single Day", ["thursday", "friday", "saturday", "sunday", "single day"]),
    ("Full Weekend", ["3-day", "3 day", "combi", "weekend", "pass"]),
]
TICKET_TYPE_DEFAULT = "Other"

# Ticket type label -> column name of the per-type count columns.
TICKET_TYPE_COLUMNS: list[tuple[str, str]] = [
    ("Early Bird", "early_bird"), ("Single Day", "single_day"), ("Full Weekend", "full_weekend"),
    ("Ambassador", "ambassador"), ("Camping", "camping"), ("Other", "other"),
]

# Facebook post types: (label, keywords, only in these export eras or None for all).
FB_POST_TYPE_RULES: list[tuple[str, list[str], list[str] | None]] = [
    ("FB-reel", ["reel"], ["sep2025"]),
    ("FB-photo", ["foto", "photo"], None),
    ("FB-video", ["video"], None),
    ("FB-link", ["link"], None),
    ("FB-text", ["tekst", "text"], None),
]
FB_POST_TYPE_DEFAULT = "FB-other"
FB_POST_TYPE_LABELS = ["photo", "video", "link", "text", "reel", "other"]

# Instagram post types compared exactly on the trimmed value: label -> type.
IG_POST_TYPES: list[tuple[str, str]] = [
    ("IG-reel", "reel"), ("Instagram-afbeelding", "image"),
    ("Instagram-carrousel", "carousel"), ("IG-video", "video"),
]

# Independent substring tests on the lower-cased post type; a post may match several.
MULTILABEL_TYPE_TESTS: list[tuple[str, list[str]]] = [
    ("reel", ["reel"]),
    ("image", ["foto", "photo", "image", "afbeeld"]),
    ("carousel", ["carousel", "carrousel"]),
]


def contains_any(value: Column, keywords: Sequence[str]) -> Column:
    cond = None
    for k in keywords:
        c = value.contains(k)
        cond = c if cond is None else (cond | c)
    return cond


def first_match(value: Column, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """Label of the first rule with a keyword contained in ``value``; ``default`` otherwise."""
    expr = None
    for label, keywords in rules:
        cond = contains_any(value, keywords)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr.otherwise(None), F.lit(default)) if expr is not None else F.lit(default)


def ticket_type(name_col, rules=TICKET_TYPE_RULES, default: str = TICKET_TYPE_DEFAULT) -> Column:
    """Ticket type of a product name; null names are ``default``."""
    name = F.col(name_col) if isinstance(name_col, str) else name_col
    return first_match(F.lower(name), rules, default)


def fb_post_type_label(post_type_col, era_col, rules=FB_POST_TYPE_RULES,
                       default: str = FB_POST_TYPE_DEFAULT) -> Column:
    """Standard label of a raw Facebook post type; some rules apply only in some eras."""
    pt = F.col(post_type_col) if isinstance(post_type_col, str) else post_type_col
    era = F.col(era_col) if isinstance(era_col, str) else era_col
    value = F.lower(F.regexp_replace(pt, r"^\s+|\s+$", ""))
    expr = None
    for label, keywords, eras in rules:
        cond = contains_any(value, keywords)
        if eras is not None:
            cond = cond & era.isin(*eras)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr.otherwise(None), F.lit(default))
