"""Finding secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags each word as a secret's begin, its inside or outside, from the word's shape, the words
next to it and the text as a whole. It is trained on made-up sentences and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in their order, with the pattern and the group and length that a match must have.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
PATTERNS = (("assign", ASSIGN, 2, 6), ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24))
LEARNED = "learned"
OUTSIDE, BEGIN, INSIDE = range(3)
# Each group of features has ids of its own, so that its largest effect is known.
GROUPS = {"shape": 512, "left": 1024, "right": 1024, "text": 64}
STARTS = dict(zip(GROUPS, np.cumsum([0, *GROUPS.values()]).tolist()))
SIZE = sum(GROUPS.values())
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGES = "\"'`()<>[]{},;:!?.*#$%&|"
_CODE = re.compile(r"[A-Za-z0-9+/_=.~-]*")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the pattern matches, in code points, ordered by start and kind."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _shape(word: str) -> tuple[str, ...]:
    core = word.strip(_EDGES)
    n = len(core)
    if not n:
        return ("empty",) * 6
    if core.isalpha() and core[1:].islower():  # most words, told without looking at each character
        upper = int(core[0].isupper())
        lower, digits, rest, turns = n - upper, 0, 0, int(upper and n > 1)
    else:
        lower, upper, digits = (sum(map(test, core)) for test in (str.islower, str.isupper, str.isdigit))
        rest = n - lower - upper - digits
        turns = sum(a.isdigit() != b.isdigit() or a.isupper() != b.isupper() for a, b in zip(core, core[1:]))
    length = "long" if n >= 32 else "mid" if n >= 16 else "short" if n >= 8 else "tiny"
    mix = "".join(x for x, k in (("a", lower), ("A", upper), ("0", digits), ("-", rest)) if k)
    return (
        length, f"{length} {mix}", f"turns {min(turns * 8 // n, 4)} {length}", f"letters {len(set(core)) * 4 // n} {length}",
        f"code {_CODE.fullmatch(core) is not None} {length}", f"signs {'@' in core} {'://' in core} {core.count('/') > 1} {core.count('.') > 1}",
    )


def _near(word: str) -> tuple[str, str]:
    return word.strip(_EDGES).lower()[:24], f"ends {word[-1:] if not word[-1:].isalnum() else ''}"


def _about(words: Sequence[str]) -> tuple[str, str]:
    """Features of a whole text."""
    signs = sum(w in ("=", "{", "}", ":", "->") for w in words)
    return f"signs {min(signs * 20 // max(len(words), 1), 3)}", f"long {len(words) > 200}"


def _ids(group: str, features: Sequence[str]) -> list[int]:
    return [STARTS[group] + zlib.crc32(f.encode("utf-8", "replace")) % GROUPS[group] for f in features]


class _Limits(dict):
    """Per word, how far its own best secret score lies above that of OUTSIDE."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.shapes = weights, {}

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        shape = _shape(word)
        value = self.shapes.get(shape)
        if value is None:
            score = self.weights[_ids("shape", shape)].sum(axis=0)
            value = self.shapes[shape] = float(max(score[1], score[2]) - score[0])
        self[word] = value
        return value


class SecretField:
    """A linear-chain conditional random field over OUTSIDE, BEGIN and INSIDE."""

    def __init__(self) -> None:
        self.weights, self.moves = np.zeros((SIZE, 3)), np.zeros((3, 3))
        self.finish()

    def finish(self) -> None:
        """Derive how much the neighbours of a word and the two moves around it can add to a secret tag.

        A word whose own score lies further below that of OUTSIDE is outside on every best path, so
        only the runs of other words need decoding.
        """
        m, lead = self.moves, self.weights[:, 1:].max(axis=1) - self.weights[:, 0]
        gain = max(m[a, y] + m[y, b] - m[a, OUTSIDE] - m[OUTSIDE, b] for a in range(3) for b in range(3) for y in (BEGIN, INSIDE))
        self.reach = gain + sum(2 * lead[STARTS[side] : STARTS[side] + GROUPS[side]].max() for side in ("left", "right"))
        self.limits = _Limits(self.weights)

    def tag(self, words: Sequence[str], margin: float = 0.0) -> dict[int, int]:
        """Places of words tagged BEGIN or INSIDE on the best path; ``margin`` favours OUTSIDE."""
        about, tags, limits = self.weights[_ids("text", _about(words))].sum(axis=0), {}, self.limits
        least = margin - self.reach - max(about[1], about[2]) + about[0]
        open_ = [i for i, word in enumerate(words) if limits[word] > least]
        if not open_:
            return tags
        runs = np.split(np.array(open_), np.flatnonzero(np.diff(open_) > 1) + 1)
        for run in runs:
            scores = np.array([self.weights[_ids("shape", _shape(words[i]))].sum(axis=0) + about for i in run])
            for k, i in enumerate(run):
                near = _ids("left", _near(words[i - 1] if i else "")) + _ids("right", _near(words[i + 1] if i + 1 < len(words) else ""))
                scores[k] += self.weights[near].sum(axis=0)
            scores[:, OUTSIDE] += margin
            best, back = self.moves[OUTSIDE] + scores[0], []
            for score in scores[1:]:
                step = best[:, None] + self.moves
                back.append(step.argmax(axis=0))
                best = step.max(axis=0) + score
            y = int((best + self.moves[:, OUTSIDE]).argmax())
            for k in range(len(run) - 1, -1, -1):
                if y != OUTSIDE:
                    tags[int(run[k])] = y
                y = int(back[k - 1][y]) if k else y
        return tags

    def fit(self, features: np.ndarray, labels: np.ndarray, steps: int = 80, rate: float = 0.15, decay: float = 1e-3) -> None:
        """Maximum likelihood by Adam over sentences of equal length; ``features`` holds ids per sentence and word."""
        n, length, width = features.shape
        truth = np.eye(3)[labels]
        pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
        flat, state = features.reshape(-1), [np.zeros((SIZE + 3, 3)) for _ in range(2)]
        for step in range(1, steps + 1):
            scores = self.weights[features].sum(axis=2)
            ahead, behind = np.zeros((n, length, 3)), np.zeros((n, length, 3))
            ahead[:, 0] = scores[:, 0]
            for t in range(1, length):
                ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1) + scores[:, t]
            for t in range(length - 2, -1, -1):
                behind[:, t] = np.logaddexp.reduce(self.moves + (behind[:, t + 1] + scores[:, t + 1])[:, None], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            error = np.exp(ahead + behind - total[:, None, None]) - truth
            joint = ahead[:, :-1, :, None] + self.moves + (behind[:, 1:] + scores[:, 1:])[:, :, None] - total[:, None, None, None]
            each = np.repeat(error.reshape(-1, 3), width, axis=0)
            slope = np.stack([np.bincount(flat, each[:, y], SIZE) for y in range(3)], axis=1)
            slope = np.concatenate([slope, np.exp(joint).sum(axis=(0, 1)) - pairs]) / n + decay * np.concatenate([self.weights, self.moves])
            state[0], state[1] = 0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope**2
            change = rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-6)
            self.weights, self.moves = self.weights - change[:SIZE], self.moves - change[SIZE:]
        self.finish()


def made_up_sentence(rng: random.Random, length: int) -> tuple[list[str], list[int]]:
    """Words and tags of an invented sentence that may hold invented secrets; none of them is real."""
    chars = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    letters, mixed, digits = string.ascii_lowercase, string.ascii_letters + string.digits, string.digits
    plain = (
        lambda: chars("etaoinshrdlu", 1, 9), lambda: chars("etaoinshrdlucmäéñ", 3, 18).capitalize(), lambda: chars(letters, 2, 9) + rng.choice(".,;:!?"),
        lambda: chars(letters, 1, 7) + rng.choice(("###", "$$$", "%%%", "***", "&&&", "!!", "|")),
    )
    harmless = (
        lambda: chars(digits, 1, 19), lambda: ".".join(chars(digits, 1, 3) for _ in range(4)), lambda: f"{chars(letters, 3, 9)}.{chars(digits, 1, 4)}@{chars(letters, 3, 9)}.example.com",
        lambda: f"https://{chars(letters, 3, 12)}.example.org/{chars(letters, 2, 9)}/{chars(mixed, 2, 12)}", lambda: f"+{chars(digits, 2, 2)}-{chars(digits, 3, 3)}-{chars(digits, 4, 7)}",
        lambda: f"{chars(letters, 3, 9)}/{chars(letters, 3, 9)}/{chars(letters, 3, 9)}.txt", lambda: chars(string.ascii_uppercase, 2, 14), lambda: f"2026-{chars(digits, 2, 2)}-{chars(digits, 2, 2)}",
        lambda: f"{chars(letters, 3, 8)}-{chars(letters, 3, 8)}-{chars(letters, 3, 8)}", lambda: f"{chars(letters, 3, 9)}_{chars(letters, 3, 9)}()", lambda: chars(letters, 20, 40), lambda: "|", lambda: "=",
    )
    code = (
        lambda: chars(mixed, 20, 64), lambda: f"{rng.choice(('ghp', 'sk_live', 'xoxb', 'pat', 'key'))}{rng.choice('_-')}{chars(mixed, 20, 40)}", lambda: chars(mixed + "+/", 30, 88) + rng.choice(("", "=", "==")),
        lambda: f"{chars(mixed, 20, 36)}.{chars(mixed, 20, 60)}.{chars(mixed + '_-', 20, 43)}", lambda: chars("0123456789abcdef", 24, 64), lambda: "AKIA" + chars(string.ascii_uppercase + digits, 16, 16),
    )
    words, tags = [], []
    while len(words) < length:
        if rng.random() < 0.04:
            if rng.random() < 0.6:
                lead = rng.choice(("key", "token", "secret", "password", "Bearer", "Authorization:", "credentials", "auth", "private key")).split()
                words += lead + rng.choice(([], ["="], [":"], ["is"]))
                tags += [OUTSIDE] * (len(words) - len(tags))
            size = rng.choice((1, 1, 1, 1, 2, 3))
            for k in range(size):
                word = code[2]() if size > 1 else rng.choice(code)()
                words.append(f'"{word}"' if size == 1 and rng.random() < 0.4 else word)
                tags.append(INSIDE if k else BEGIN)
        else:
            words.append(rng.choice(harmless if rng.random() < 0.2 else plain)())
            tags.append(OUTSIDE)
    return words[:length], tags[:length]


def train(n_sentences: int = 2_000, length: int = 24, seed: int = 6) -> SecretField:
    """A field fitted on ``n_sentences`` invented sentences; the same arguments give the same weights."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(n_sentences):
        words, tags = made_up_sentence(rng, length)
        about = _ids("text", _about(words))
        around = ["", *words, ""]
        rows.append([_ids("shape", _shape(w)) + _ids("left", _near(around[i])) + _ids("right", _near(around[i + 2])) + about for i, w in enumerate(words)])
        labels.append(tags)
    field = SecretField()
    field.fit(np.array(rows), np.array(labels))
    return field


def all_spans(text: str, field: SecretField, margin: float) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The pattern spans of a text, and these with the learned ones, without words that they touch."""
    base = pattern_spans(text)
    words = _WORD.findall(text)
    tags = field.tag(words, margin)
    if not tags:
        return base, base
    places, learned, last = [m.span() for m in _WORD.finditer(text)], [], None
    starts, reached = [start for start, _, _ in base], list(accumulate((end for _, end, _ in base), max))
    for i in sorted(tags):
        start, end = places[i]
        word = text[start:end]
        start, end = start + len(word) - len(word.lstrip(_EDGES)), end - (len(word) - len(word.rstrip(_EDGES)))
        before = bisect_left(starts, end)
        if start >= end or (before and reached[before - 1] > start):
            continue
        if tags[i] == INSIDE and last == i - 1:
            learned[-1] = (learned[-1][0], end, LEARNED)
        else:
            learned.append((start, end, LEARNED))
        last = i
    rank = {kind: k for k, kind in enumerate([p[0] for p in PATTERNS] + [LEARNED])}
    return base, sorted(base + learned, key=lambda s: (s[0], rank[s[2]]))


def find_secrets(docs: DataFrame, field: SecretField | None = None, margin: float = 3.0) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for each row of ``docs`` (``doc_id, text``).

    ``spans`` lists kind:start:end (code points, end exclusive) of all secrets; ``base_sha256`` is the SHA-256 of that list for the
    patterns alone. Null and empty texts have none. Repeated rows stay. ``margin`` is how much better than no secret the field's best tagging must score per word.
    """
    field = field or train()
    join = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                base, spans = all_spans(text or "", field, margin)
                kinds = [kind for _, _, kind in base]
                rows.append((*(kinds.count(p[0]) for p in PATTERNS), hashlib.sha256(join(base).encode()).hexdigest(), join(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    found = F.pandas_udf(scan, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
