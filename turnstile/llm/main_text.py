"""Main text of web pages, by a recurrent network that labels every block of a page.

A page is a sequence of blocks of text. Each is described by hashes of its tag path, with
classes and ids, and of its words, and by a few numbers; a bidirectional LSTM in numpy reads
the whole sequence and judges every block with all others in view. The network is trained on
practice pages that this module composes: common layouts around made-up words, with known answers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.common import table

#: Comments and tags. A tag with an unmatched quote ends at the next ``>``.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "template", "noscript", "textarea", "svg", "iframe", "select", "button"}
#: Elements that stand within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new one of the same group closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
MARK = "\ue000"
BUCKETS, WIDTH, HIDDEN_SIZE, NUMBERS = 1024, 20, 16, 4


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, float]]:
    """Blocks of a page in order: names on the path, text with single spaces, share of its text in links."""
    html, out, parts, path = html or "", [], [], []
    at, link, linked = 0, False, 0
    tags_end = html.rfind(">") + 1

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                out.append((tuple(n for names in path for n in names), text, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    while at < len(html):
        found = TOKEN.search(html, at, tags_end) if at < tags_end else None
        text = html[at:found.start()] if found else html[at:].split("<!--", 1)[0]
        if text:
            parts.append(text)
            linked += len(text) if link else 0
        if not found:
            break
        at, (ends, tag, rest) = found.end(), (found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or "")
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            break
        if tag in HIDDEN:
            if not ends and not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag in INLINE:
            link = not ends if tag == "a" else link
            if tag in ("br", "img"):
                parts.append(" ")
        elif tag:
            close()
            link = False
            if ends:
                depth = next((i for i in reversed(range(len(path))) if path[i][0] == tag), None)
                if depth is not None:
                    del path[depth:]
            elif tag not in ("hr", "meta", "link", "base", "col", "source"):
                if path and (path[-1][0] == "p" or path[-1][0] in CLOSED_BY.get(tag, ())):
                    path.pop()
                names = [n for m in NAMES.finditer(rest) for n in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()) if n]
                path.append((tag, *names))
    close()
    return out


def described(found: list[tuple[tuple[str, ...], str, float]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash buckets and numbers of every block."""
    half = BUCKETS // 2
    hashes = [np.array([crc32(n.encode()) % half for n in path or ("",)] +
                       [half + crc32(w.encode("utf-8", "replace")) % half for w in {*text.lower().split()}]) for path, text, _ in found]
    numbers = np.array([(linked, min(1.0, len(text) / 400), text[-1:] in ".!?", len(path) / 10) for path, text, linked in found], np.float32)
    return hashes, numbers.reshape(-1, NUMBERS)


class Labeller:
    """A bidirectional LSTM over block descriptions with a logistic output for every block."""

    def __init__(self, seed: int = 3):
        rng, d, h = np.random.default_rng(seed), 2 * WIDTH + NUMBERS, HIDDEN_SIZE
        normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.w = {"names": 4 * normal(BUCKETS, WIDTH), "out": normal(2 * h, 1), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.w |= {f"x{way}": normal(d, 4 * h), f"h{way}": normal(h, 4 * h), f"b{way}": np.repeat(np.float32([0, 1, 0, 0]), h)}

    def inputs(self, pages: list) -> tuple[np.ndarray, np.ndarray, list]:
        """Padded inputs (time, page, value), the mask of real blocks, and the bags behind the inputs."""
        longest = max(len(p[0]) for p in pages)
        x, real, bags = np.zeros((longest, len(pages), 2 * WIDTH + NUMBERS), np.float32), np.zeros((longest, len(pages)), bool), []
        for k, (hashes, numbers) in enumerate(pages):
            n = len(hashes)
            real[:n, k], x[:n, k, 2 * WIDTH:] = True, numbers
            for t, bag in enumerate(hashes):
                path, words = bag[bag < BUCKETS // 2], bag[bag >= BUCKETS // 2]
                x[t, k, :WIDTH] = self.w["names"][path].mean(0)
                x[t, k, WIDTH:2 * WIDTH] = self.w["names"][words].mean(0) if len(words) else 0
                bags.append((t, k, path, words))
        return x, real, bags

    def read(self, x: np.ndarray, real: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States of one direction. Padding leaves the state as it is."""
        h, (steps, n, _) = HIDDEN_SIZE, x.shape
        state, cell, states, kept = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32), np.zeros((steps, n, h), np.float32), []
        gates_x = x @ self.w[f"x{way}"] + self.w[f"b{way}"]
        for t in range(steps) if way == "f" else reversed(range(steps)):
            g = gates_x[t] + state @ self.w[f"h{way}"]
            s = 1 / (1 + np.exp(-np.clip(g[:, :3 * h], -30, 30)))
            i, f, o, c = s[:, :h], s[:, h:2 * h], s[:, 2 * h:], np.tanh(g[:, 3 * h:])
            m = real[t][:, None]
            kept.append((t, state, cell, i, f, o, c, m))
            cell = np.where(m, f * cell + i * c, cell)
            state = np.where(m, o * np.tanh(cell), state)
            states[t] = state
        return states, kept

    def __call__(self, pages: list) -> np.ndarray:
        """Log odds (time, page) of being main text."""
        x, real, _ = self.inputs(pages)
        both = np.concatenate((self.read(x, real, "f")[0], self.read(x, real, "b")[0]), 2)
        return (both @ self.w["out"])[:, :, 0] + self.w["bias"]

    def gradients(self, pages: list, answers: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients of the log loss, by back-propagation through both directions."""
        h, (x, real, bags) = HIDDEN_SIZE, self.inputs(pages)
        grads = {k: np.zeros_like(v) for k, v in self.w.items()}
        reads = {way: self.read(x, real, way) for way in "fb"}
        both = np.concatenate((reads["f"][0], reads["b"][0]), 2)
        wanted = np.zeros(real.shape, np.float32)
        for k, a in enumerate(answers):
            wanted[:len(a), k] = a
        error = np.where(real, 1 / (1 + np.exp(-((both @ self.w["out"])[:, :, 0] + self.w["bias"]))) - wanted, 0)[:, :, None] / real.sum()
        grads["out"], grads["bias"] = np.einsum("tnh,tno->ho", both, error), error.sum((0, 1))
        to_states, dx = error @ self.w["out"].T, np.zeros_like(x)
        for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            ds, dc = np.zeros((x.shape[1], h), np.float32), np.zeros((x.shape[1], h), np.float32)
            for t, state, cell, i, f, o, c, m in reversed(reads[way][1]):
                ds = ds + to_states[t][:, part]
                tanh = np.tanh(f * cell + i * c)
                inner = dc + ds * o * (1 - tanh ** 2)
                dg = np.where(m, np.concatenate((inner * c * i * (1 - i), inner * cell * f * (1 - f),
                                                 ds * tanh * o * (1 - o), inner * i * (1 - c ** 2)), 1), 0)
                grads[f"x{way}"] += x[t].T @ dg
                grads[f"h{way}"] += state.T @ dg
                grads[f"b{way}"] += dg.sum(0)
                dx[t] += dg @ self.w[f"x{way}"].T
                ds, dc = np.where(m, dg @ self.w[f"h{way}"].T, ds), np.where(m, inner * f, dc)
        for t, k, path, words in bags:
            np.add.at(grads["names"], path, dx[t, k, :WIDTH] / len(path))
            if len(words):
                np.add.at(grads["names"], words, dx[t, k, WIDTH:2 * WIDTH] / len(words))
        return grads


MAIN = ["article", "main", "div class=content", "div id=main-content", "div class='post body'", "section class=article-body", "div class=entry-content",
        "div class=story", "td class=text", "div role=main", "div"]
#: Elements of furniture with words that are common in them.
FURNITURE = {
    "nav": "home menu about contact news", "ul class=menu": "home products services", "header": "search login sign in welcome", "footer": "copyright terms privacy © reserved",
    "div id=footer": "copyright terms privacy imprint", "div class=header": "menu search account", "aside": "popular latest archive tags", "div class=sidebar": "popular recent categories",
    "div class=ad": "", "div class=advert": "sponsored buy now", "div class=banner": "sale offer", "div class=sponsored": "promoted", "div class=cookie-notice": "we use cookies accept",
    "div class=notice": "please note subscribers only", "div class=consent": "privacy settings agree", "form": "email name submit search", "form class=newsletter": "subscribe sign up email",
    "div class=comments": "says reply posted comment", "section id=comments": "reply wrote ago", "ol class=commentlist": "reply says", "div class=comment": "reply like report",
    "div class=related": "read more also", "div class=share": "share tweet print", "div class=breadcrumb": "home", "div class=promo": "free trial", "div class=popup": "close"}


def practice_page(rng: np.random.Generator) -> str:
    """A made-up page; blocks of its main text begin with ``MARK``."""
    word = lambda n: "".join("bcdfghklmnprstvwz"[n // 8 ** k % 17] + "aeiouyéö"[n // 17 ** k % 8] for k in range(1 + n % 4))
    text = lambda most: " ".join(map(word, rng.integers(0, 100_000, rng.integers(1, most)).tolist())).capitalize() + ("." if rng.random() < 0.7 else "")
    furniture = list(FURNITURE)

    def piece() -> str:
        opening = furniture[rng.integers(len(furniture))]
        common = FURNITURE[opening].split()
        line = lambda: " ".join([*rng.permutation(common)[:rng.integers(0, 3)], text(rng.choice([4, 12, 40]))])
        inner = "".join(rng.choice(["<li><a href=/>{}</a></li>", "<p>{}</p>", "<div>{}</div>", "{}"]).format(line()) for _ in range(rng.choice([1, 1, 3, 7])))
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    opening = MAIN[rng.integers(len(MAIN))]
    inner = [f"<h1>{MARK}{text(12)}</h1>"] if rng.random() < 0.7 else []
    for _ in range(rng.choice([1, 2, 5, 12])):
        inner.append(rng.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>"]).format(MARK + text(rng.choice([3, 20, 60]))))
        if rng.random() < 0.06:
            inner.append(piece())
    around = lambda: "".join(piece() for _ in range(rng.integers(0, 4)))
    return f"<html><body>{around()}<{opening}>{''.join(inner)}</{opening.split()[0]}>{around()}</body></html>"


@cache
def trained(pages: int = 800, rounds: int = 5, seed: int = 5) -> Labeller:
    """A labeller fitted to practice pages with Adam; the same for the same arguments."""
    rng, labeller, data = np.random.default_rng(seed), Labeller(), []
    for _ in range(pages):
        found = blocks(practice_page(rng))
        if found:
            data.append((described([(p, t.replace(MARK, "") or ".", a) for p, t, a in found]), np.array([MARK in t for _, t, _ in found], np.float32)))
    data.sort(key=lambda page: len(page[1]))
    batches = [data[i:i + 32] for i in range(0, len(data), 32)]
    first, second, step = {k: 0 * v for k, v in labeller.w.items()}, {k: 0 * v for k, v in labeller.w.items()}, 0
    for _ in range(rounds):
        for b in rng.permutation(len(batches)):
            grads, step = labeller.gradients([p for p, _ in batches[b]], [a for _, a in batches[b]]), step + 1
            for k, g in grads.items():
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g * g
                labeller.w[k] = labeller.w[k] - 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
    return labeller


def main_texts(pages: list[str | None], labeller: Labeller, cells: int = 20_000) -> list[str]:
    """Main text of every page: its blocks of main text in order, one a line. Pages of like length are read together."""
    found, out = [blocks(p) for p in pages], [""] * len(pages)
    waiting = sorted((k for k in range(len(pages)) if found[k]), key=lambda k: len(found[k]))
    while waiting:
        n = max(1, min(len(waiting), cells // len(found[waiting[-1]])))
        group, waiting = waiting[-n:], waiting[:-n]
        scores = labeller([described(found[k]) for k in group])
        for column, k in enumerate(group):
            out[k] = "\n".join(text for (_, text, _), score in zip(found[k], scores[:, column]) if score > 0)
    return out


def main_text(html: Column) -> Column:
    """Main text of a page; empty for null and empty pages and for pages without any."""
    labeller = trained()

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for_pages = [main_texts([p.as_py() for p in batch[i:i + 500]], labeller) for i in range(0, len(batch), 500)]
            yield pa.array([t for texts in for_pages for t in texts], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark, folder: str) -> DataFrame:
    """Main text of every row of the ``pages`` table, with its number of code points."""
    pages = table(spark, folder, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
