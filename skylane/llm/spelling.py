"""Spelling variants: words one edit apart, found by walking a trie with joins.

The trie is a table of edges between prefixes. A state says how far a word has been read, which node it has
reached and how many edits that took. Each round joins all states with the edges of their nodes; states that
end at another word after one edit are its neighbours.

Words are read forwards and backwards. An edit lies in one of a word's halves, so each walk starts at
the word's own node in the middle, where few branches are left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm.common import staged

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 5
MIN_COUNT = 3
# One occurrence in about this many loses a letter, as a typing error would.
SLIP_ONE_IN = 97
# A word is a variant of a neighbour that is this many times as frequent.
MIN_RATIO = 2
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def words_of(doc_id: str | None, text: str | None) -> Counter[str]:
    """How often a text has each run of letters, with A-Z in lower case and, where the hash of document and run says so, one letter left out."""
    # Bytes have lower case for A-Z alone.
    runs = Counter(RUN.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")) if text else ())
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    slips = [(run, h) for run in runs if (h := crc32(run.encode(), start)) % SLIP_ONE_IN == 0]
    slips = [(run, h % len(run), runs.pop(run)) for run, h in slips]
    for run, at, n in slips:
        runs[run[:at] + run[at + 1 :]] += n
    return runs


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words in ``docs`` (``doc_id, text``) that are long and frequent enough."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        table = lambda: pd.DataFrame({"word": pd.Series(list(total), dtype=object), "n": pd.Series(list(total.values()), dtype="int64")})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for word, n in words_of(doc_id, text).items():
                    if len(word) >= min_length:
                        total[word] += n
                if len(total) > 500_000:
                    yield table()
                    total.clear()
        yield table()

    counts = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _M2
    x = (x ^ (x >> np.uint64(29))) * _M3
    return x ^ (x >> np.uint64(32))


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``key, at, node, letter, begins`` of each spelled word's prefixes, from one letter before its start on.

    A node is a hash of direction and prefix; ``letter`` is the one after the prefix, 0 at the word's end.
    """
    for batch in batches:
        n = batch["spelled"].map(len).to_numpy()
        letters = np.frombuffer("".join(batch["spelled"]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        offset = np.cumsum(n) - n
        place = np.arange(len(letters)) - np.repeat(offset, n)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(letters * _M1 + place.astype(np.uint64) * _M3), dtype=np.uint64)])
        first = np.maximum(batch["start"].to_numpy() - 1, 0)
        size = n - first + 1
        row = np.repeat(np.arange(len(batch)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + first[row]
        node = _mix(sums[offset[row] + at] - sums[offset[row]] + (at * 2 + batch["way"].to_numpy()[row]).astype(np.uint64) * _M1)
        letter = np.where(at < n[row], np.append(letters, 0)[offset[row] + at], 0)
        yield pd.DataFrame({"key": batch["key"].to_numpy()[row], "at": at, "node": node.view(np.int64), "letter": letter.astype(np.int32), "begins": (at == batch["start"].to_numpy()[row]).astype(np.int32)})


def _both_ways(words: DataFrame) -> DataFrame:
    """``way, spelled, start, key`` of each word read forwards and backwards; edits are looked for from ``start`` on."""
    n = F.char_length("word")
    half = F.floor(n / 2).cast("int")
    way = lambda k, spelled, start: F.struct(F.lit(k).alias("way"), spelled.alias("spelled"), start.alias("start"))
    ways = F.array(way(0, F.col("word"), half), way(1, F.reverse("word"), n - half))
    return words.select(F.explode(ways).alias("w")).select("w.*", F.xxhash64("w.way", "w.spelled").alias("key"))


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges ``node, label, child, after, word`` and exact states ``spelled, way, at, node, ends`` of a table of distinct words.

    Only nodes that branch, end a word or start a search are kept; the letters between
    two of them are one edge's label, so the number of rounds follows the branches, not the length of words. An edge's ``word`` is
    the one that ends at its child, ``after`` has the letters that can follow there, and a state's ``ends`` says whether one ends at its node.
    """
    both = staged(_both_ways(words), "spelling-words")
    steps = both.select("way", "spelled", "start", "key").mapInPandas(_steps, "key long, at int, node long, letter int, begins int")
    nodes = steps.groupBy("node").agg(F.min("letter").alias("low"), F.max("letter").alias("high"), F.max("begins").alias("begins"))
    nodes = nodes.where("begins = 1 OR low = 0 OR low != high").select("node", (F.col("low") == 0).alias("ends"))
    kept = steps.select("key", "at", "node").join(nodes, "node").select("key", F.struct("at", "node", "ends").alias("stop"))
    paths = kept.groupBy("key").agg(F.array_sort(F.collect_list("stop")).alias("stops"))
    paths = staged(both.join(paths, "key").select("way", "spelled", "start", "stops"), "spelling-paths")

    pairs = F.arrays_zip(F.slice("stops", 1, F.size("stops") - 1).alias("a"), F.slice("stops", 2, F.size("stops")).alias("b"))
    edges = paths.select("way", "spelled", F.explode(pairs).alias("e")).select(
        F.col("e.a.node").alias("node"),
        F.substring("spelled", F.col("e.a.at") + 1, F.col("e.b.at") - F.col("e.a.at")).alias("label"),
        F.col("e.b.node").alias("child"),
        F.when(F.col("e.b.ends"), F.substring("spelled", F.lit(1), F.col("e.b.at"))).alias("word"),
    )
    edges = staged(edges.groupBy("node", "child").agg(F.first("label").alias("label"), F.first("word").alias("word")), "spelling-steps")
    after = edges.groupBy(F.col("node").alias("child")).agg(F.array_join(F.collect_set(F.substring("label", 1, 1)), "").alias("after"))
    edges = edges.join(after, "child", "left")
    states = paths.select("way", "spelled", "start", F.explode("stops").alias("stop")).where("stop.at >= start").select("way", "spelled", "stop.*")
    return staged(edges, "spelling-edges"), states


def neighbours(words: DataFrame) -> DataFrame:
    """``word, near`` for all pairs of distinct words that are one inserted, deleted or replaced letter apart, both ways round."""
    edges, exact = trie(words.select("word"))
    n, size = F.char_length("spelled"), F.char_length("label")
    # The edit falls within the edge's label: the word gives as many letters as the label has, one fewer or one more.
    letter_at = lambda at: F.substring("spelled", at + 1, F.lit(1))
    alive = lambda to: F.when(to == n, F.col("word").isNotNull()).otherwise((to < n) & F.contains("after", letter_at(to)))
    one_edit = lambda length: F.levenshtein(F.substring("spelled", F.col("at") + 1, length), F.col("label"), 1) == 1
    reads = F.filter(F.array(size - 1, size, size + 1), lambda length: alive(F.col("at") + length) & one_edit(length))
    ahead = exact.join(edges, "node").select("way", "spelled", "at", "child", "word", F.explode(reads).alias("length"))
    frontier = ahead.select("way", "spelled", (F.col("at") + F.col("length")).alias("at"), F.col("child").alias("node"), "word")
    # Without its last letter the word may end at its present node.
    found = exact.where(F.col("ends") & (F.col("at") == n - 1)).select("way", "spelled", F.substring("spelled", F.lit(1), F.col("at")).alias("word"))
    while True:
        frontier = staged(frontier, "spelling-frontier")
        found = found.unionByName(frontier.where(F.col("at") == n).select("way", "spelled", "word"))
        frontier = frontier.where(F.col("at") < n)
        if frontier.isEmpty():
            break
        read = F.substring("spelled", F.col("at") + 1, size) == F.col("label")
        starts = edges.withColumn("letter", F.substring("label", 1, 1))
        frontier = frontier.select("way", "spelled", "at", "node", letter_at(F.col("at")).alias("letter")).join(starts, ["node", "letter"]).where(read & alive(F.col("at") + size))
        frontier = frontier.select("way", "spelled", (F.col("at") + size).alias("at"), F.col("child").alias("node"), "word")
    back = lambda c: F.when(F.col("way") == 1, F.reverse(c)).otherwise(F.col(c))
    return found.where("word IS NOT NULL").select(back("spelled").alias("word"), back("word").alias("near")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for rows ``word, form``: where following forms ends. Each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word of ``docs`` (``doc_id, text``).

    Words are runs of letters (ASCII and Latin-1) with A-Z in lower case; one occurrence in about SLIP_ONE_IN loses a letter.
    ``n`` counts occurrences and ``n_near`` the words one edit away. ``form`` is the most frequent of those (ties: the first in code-point
    order) if it is at least MIN_RATIO times as frequent, and ``root`` is where following forms ends, the word itself if it has
    none. Null and empty texts have no words; repeated rows count each time; a null doc_id counts as an empty one.
    """
    words = staged(count_words(docs, min_length, min_count), "spelling-counts")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    likely = -F.col("best.order") >= F.col("n") * MIN_RATIO
    forms = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.order")).alias("form_n"))
    forms = staged(forms, "spelling-forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
