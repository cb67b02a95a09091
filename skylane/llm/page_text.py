"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block is described by the tags, classes and ids
above it and by its hashed words; a bidirectional LSTM reads the whole sequence and tells article blocks from the
rest. It is trained on pages that `training_pages` makes up from common layouts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm import page_layouts

UNSEEN = {"head", "title", "script", "style", "template", "noscript", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# An element that ends an open one of the same name, unless one of these lies between.
ITEMS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _name_parts(names: str) -> set[str]:
    return {"." + part.lower() for part in _NAME_PART.findall(names)}


# Tags and parts of names that the training pages have own places of their own; others are hashed.
TAGS = "html body div section article main header footer nav aside ul ol li dl dt dd p h1 h2 h3 h4 h5 h6 blockquote pre table tr td th form button legend label figure figcaption a".split()
KNOWN = {token: i for i, token in enumerate([*TAGS, *("leaf " + tag for tag in TAGS), *sorted(_name_parts(" ".join(page_layouts.NAMES)))])}
OTHER_SIZE, WORD_SIZE, NUMBERS = 48, 64, 4
PATH_SIZE = len(KNOWN) + OTHER_SIZE
SIZE = PATH_SIZE + WORD_SIZE + NUMBERS
HIDDEN = 24
# Blocks whose features are held at once; a longer page is read in parts of this size.
PART = 8_192


# A comment, a tag with its attributes, or any other declaration. A quote opens a value only after an equals sign, and a tag that isn't closed
# ends where the next begins. No part gives back what it took, so time grows with the page's length.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|(?=<)|\Z)|<[!?/][^<>]*+(?:>|(?=<)|\Z)""",
    re.I | re.S,
)
# Elements whose content is no markup, with their ends.
_RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+(?:>|\Z)", re.I) for tag in ("script", "style", "textarea", "title")}
# Elements inside this many others count as siblings, as in browsers.
MAX_DEPTH = 512
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _place(token: str, size: int) -> tuple[int, float]:
    value = zlib.crc32(token.encode("utf-8", "replace"))
    return value % size, 1.0 if value >> 31 else -1.0


def _path_place(token: str) -> tuple[int, float]:
    if token in KNOWN:
        return KNOWN[token], 1.0
    at, sign = _place(token, OTHER_SIZE)
    return len(KNOWN) + at, sign


class Element:
    """An open element and, through ``above``, the path to it; pages of a batch share equal paths."""

    __slots__ = ("tag", "depth", "above", "below", "path", "leaf", "unseen", "link", "paragraph")

    def __init__(self, tag: str, above: Element | None, attributes: str = ""):
        self.tag, self.above, self.below = tag, above, {}
        self.depth = above.depth + 1 if above else 0
        self.path = np.zeros(PATH_SIZE, np.float32) if above is None else above.path.copy()
        names = " ".join("".join(found) for found in _NAMES.findall(attributes))
        for token in {tag} | _name_parts(names):
            at, sign = _path_place(token)
            self.path[at] = min(max(self.path[at] + sign, -1), 1)
        self.leaf = above.leaf if above and tag in INLINE else tag
        self.unseen = tag in UNSEEN or above is not None and above.unseen
        self.link = tag == "a" or above is not None and above.link
        self.paragraph = self if tag == "p" else above and above.paragraph

    def opened(self, tag: str, attributes: str) -> Element:
        if self.depth >= MAX_DEPTH:
            return self.above.opened(tag, attributes)
        found = self.below.get((tag, attributes))
        if found is None:
            found = self.below[tag, attributes] = Element(tag, self, attributes)
        return found

    def closed(self, tag: str, within: set[str] = frozenset()) -> Element:
        """The element around the innermost open ``tag``; itself if none is open this side of ``within``."""
        at = self
        while at.above is not None and at.tag not in within:
            if at.tag == tag:
                return at.above
            at = at.above
        return self


class Block:
    """A run of text between block-level tags, and the element that it starts in."""

    __slots__ = ("text", "element", "linked")

    def __init__(self, text: str, element: Element, linked: int):
        self.text, self.element, self.linked = text, element, linked


def page_blocks(html: str | None, root: Element | None = None) -> list[Block]:
    """The text blocks of a page; ``root`` lets pages share paths."""
    html, at = html or "", root or Element("", None)
    blocks: list[Block] = []
    parts: list[str] = []
    start, linked, done = None, 0, 0

    def flush() -> None:
        nonlocal start, linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, start, linked))
        parts.clear()
        start, linked = None, 0

    def read(text: str) -> None:
        nonlocal start, linked
        if text and not at.unseen:
            text = unescape(text) if "&" in text else text
            if start is None and not text.isspace():
                start = at
            parts.append(text)
            if at.link:
                linked += len(text)

    while found := _TAG.search(html, done):
        if found.start() > done:
            read(html[done : found.start()])
        done = found.end()
        tag = found[2]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _RAW and not found[1]:
            end = _RAW[tag].search(html, done)
            done = end.end() if end else len(html)
            if tag == "textarea":
                flush()
            continue
        if tag not in INLINE:
            if tag == "br":
                parts.append(" ")
                continue
            if parts:
                flush()
        if found[1]:
            at = at.closed(tag)
        elif tag not in VOID:
            if tag not in INLINE:
                if tag == "body":
                    at = at.closed("head")
                elif at.paragraph is not None:
                    at = at.paragraph.above
                if tag in ITEMS:
                    at = at.closed(tag, ITEMS[tag])
            if found[3][-1:] != "/":
                at = at.opened(tag, found[3])
    read(html[done:])
    flush()
    return blocks


def _features(blocks: list[Block], words: dict[str, tuple[int, float]]) -> np.ndarray:
    out = np.zeros((len(blocks), SIZE), np.float32)
    for i, block in enumerate(blocks):
        row = out[i]
        row[:PATH_SIZE] = block.element.path
        at, sign = _path_place("leaf " + block.element.leaf)
        row[at] += sign
        found = block.text.lower().split(" ")
        for word in set(found):
            if word not in words:
                if len(words) > 200_000:
                    words.clear()
                words[word] = _place(word.strip(".,:;!?()"), WORD_SIZE)
            at, sign = words[word]
            row[PATH_SIZE + at] += sign
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] /= math.sqrt(len(found))
        n = len(block.text)
        row[PATH_SIZE + WORD_SIZE :] = (
            math.log1p(n) / 6, math.log1p(len(found)) / 4, min(block.linked / n, 1), block.text[-1] in ".!?…\"»”",
        )
    return out


class BlockLabeller:
    """A bidirectional LSTM with one output per block, which also sees the block itself."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / math.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": scale(2 * HIDDEN), "skip": np.zeros(SIZE, np.float32), "bias": np.zeros(1, np.float32)}
        for way in ("on", "back"):
            start = np.zeros(4 * HIDDEN, np.float32)
            start[HIDDEN : 2 * HIDDEN] = 1  # remember at first
            self.weights |= {f"{way}_x": scale(SIZE, 4 * HIDDEN) * 0.5, f"{way}_h": scale(HIDDEN, 4 * HIDDEN), f"{way}_b": start}

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, keep: bool, state: tuple | None = None) -> tuple[np.ndarray, list, tuple]:
        w = self.weights
        gates = x @ w[f"{way}_x"] + w[f"{way}_b"]
        n, steps = mask.shape
        h, c = state or (np.zeros((n, HIDDEN), np.float32),) * 2
        out, tape = np.zeros((n, steps, HIDDEN), np.float32), []
        for t in range(steps) if way == "on" else range(steps - 1, -1, -1):
            g = gates[:, t] + h @ w[f"{way}_h"]
            s = 1 / (1 + np.exp(-g[:, : 3 * HIDDEN]))
            i, f, o, u = s[:, :HIDDEN], s[:, HIDDEN : 2 * HIDDEN], s[:, 2 * HIDDEN :], np.tanh(g[:, 3 * HIDDEN :])
            new = f * c + i * u
            squashed = np.tanh(new)
            m = mask[:, t, None]
            if keep:
                tape.append((t, h, c, i, f, o, u, squashed, m))
            h, c = m * o * squashed + (1 - m) * h, m * new + (1 - m) * c
            out[:, t] = h
        return out, tape, (h, c)

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(way, x, mask, False)[0] for way in ("on", "back")], axis=2)
        return both @ self.weights["out"] + x @ self.weights["skip"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over blocks, by backpropagation through time."""
        w, grads = self.weights, {}
        read = {way: self._read(way, x, mask, True) for way in ("on", "back")}
        both = np.concatenate([read["on"][0], read["back"][0]], axis=2)
        error = (1 / (1 + np.exp(-(both @ w["out"] + x @ w["skip"] + w["bias"]))) - labels) * mask / mask.sum()
        grads["out"], grads["bias"] = np.einsum("nt,nth->h", error, both), error.sum(keepdims=True)[0]
        grads["skip"] = np.einsum("nt,ntd->d", error, x)
        for k, way in enumerate(("on", "back")):
            above = error[:, :, None] * w["out"][k * HIDDEN : (k + 1) * HIDDEN]
            dgates = np.zeros((*mask.shape, 4 * HIDDEN), np.float32)
            grads[f"{way}_h"] = np.zeros_like(w[f"{way}_h"])
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            for t, h, c, i, f, o, u, squashed, m in reversed(read[way][1]):
                dh = dh + above[:, t]
                new = m * dh
                dnew = m * dc + new * o * (1 - squashed**2)
                dg = np.concatenate([dnew * u * i * (1 - i), dnew * c * f * (1 - f), new * squashed * o * (1 - o), dnew * i * (1 - u**2)], axis=1)
                dgates[:, t] = dg
                grads[f"{way}_h"] += h.T @ dg
                dh, dc = (1 - m) * dh + dg @ w[f"{way}_h"].T, (1 - m) * dc + dnew * f
            flat = dgates.reshape(-1, 4 * HIDDEN)
            grads[f"{way}_x"], grads[f"{way}_b"] = x.reshape(-1, SIZE).T @ flat, flat.sum(axis=0)
        return grads

    def label_long(self, blocks: list[Block], words: dict[str, tuple[int, float]]) -> np.ndarray:
        """Which blocks of one page belong to the article; both directions are read part by part, so only one part's features are held."""
        total = np.full(len(blocks), self.weights["bias"][0], np.float32)
        starts, mask = range(0, len(blocks), PART), np.ones((1, PART), np.float32)
        for k, way in enumerate(("on", "back")):
            state, weights = None, self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            for start in starts if way == "on" else reversed(starts):
                x = _features(blocks[start : start + PART], words)[None]
                out, _, state = self._read(way, x, mask[:, : x.shape[1]], False, state)
                total[start : start + PART] += out[0] @ weights + (x[0] @ self.weights["skip"] if way == "on" else 0)
        return total > 0

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Per page, which blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        while order:
            size = max(1, min(256, 16_384 // len(pages[order[0]])))
            part, order = order[:size], order[size:]
            x, mask = _padded([pages[i] for i in part])
            for i, row in zip(part, self.logits(x, mask)):
                out[i] = row[: len(pages[i])] > 0
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((len(pages), longest, SIZE), np.float32), np.zeros((len(pages), longest), np.float32)
    for i, page in enumerate(pages):
        x[i, : len(page)], mask[i, : len(page)] = page, 1
    return x, mask


def train(n_pages: int = 1_500, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 3) -> BlockLabeller:
    """Fit the labeller on made-up pages with Adam; the same arguments give the same weights."""
    model, words = BlockLabeller(seed), {}
    pages = []
    for html, labels in page_layouts.training_pages(n_pages, seed):
        blocks = page_blocks(html)
        if len(blocks) == len(labels):
            pages.append((_features(blocks, words), np.array(labels, np.float32)))
    pages.sort(key=lambda p: len(p[1]))
    rng = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    mean, step = {k: np.zeros_like(v) for k, v in model.weights.items()}, 0
    starts = np.arange(0, len(pages), batch)
    for epoch in range(epochs):
        for start in rng.permutation(starts):
            part = pages[start : start + batch]
            x, mask = _padded([p[0] for p in part])
            # Words alone must not decide: half of the blocks are read without them.
            x[rng.random(mask.shape) < 0.5, PATH_SIZE : PATH_SIZE + WORD_SIZE] = 0
            labels = np.zeros(mask.shape, np.float32)
            for i, (_, y) in enumerate(part):
                labels[i, : len(y)] = y
            step += 1
            for k, g in model.gradients(x, mask, labels).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                model.weights[k] = model.weights[k] - np.float32(rate * (1 - epoch / epochs)) * change
                mean[k] += model.weights[k] * (epoch >= epochs // 2) / (len(starts) * (epochs - epochs // 2))
    model.weights = {k: v.astype(np.float32) for k, v in mean.items()}
    return model


def main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    ``text`` joins the article's blocks in page order by one space, with character references decoded and white space
    inside a block turned into one space; it is empty for a null or empty html and for pages without an article.
    ``n_chars`` counts its code points. Repeated rows stay.
    """
    model = model or train()

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words: dict[str, tuple[int, float]] = {}
        join = lambda blocks, labels: " ".join(b.text for b, main in zip(blocks, labels) if main)
        for batch in batches:
            out: list[str] = [""] * len(batch)
            root, waiting, size = Element("", None), [], 0

            def label() -> None:
                for (i, blocks), labels in zip(waiting, model.predict([_features(blocks, words) for _, blocks in waiting])):
                    out[i] = join(blocks, labels)
                waiting.clear()

            for i, html in enumerate(batch):
                blocks = page_blocks(html, root)
                if len(blocks) > PART:
                    out[i] = join(blocks, model.label_long(blocks, words))
                    root = Element("", None)
                    continue
                if waiting and size + len(blocks) > PART:
                    label()
                    root, size = Element("", None), 0
                waiting.append((i, blocks))
                size += len(blocks)
            label()
            yield pd.Series(out, dtype=object)

    text = F.pandas_udf(extract, "string")
    return pages.select("page_id", "url", text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
