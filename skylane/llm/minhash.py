"""Near-duplicate documents by one-permutation hashing.

A document's set of word shingles is hashed once; the hash's first bits choose a bin and each
bin keeps its smallest value. An empty bin copies that of another one, chosen by a fixed
random order of its own (optimal densification). Bands of bins are bucket keys; in each bucket all documents
are compared with one centre, and those of buckets that stay divided once more with others that hold the same
rare shingles. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.common import broadcast_if_few, staged
from skylane.llm.components import components

WORDS_PER_SHINGLE = 5
MIN_PERCENT = 75
# At a similarity of 0.75 a pair misses all 32 bands of 4 bins with a chance of about 5 in a million.
BIN_BITS, ROWS = 7, 4
BINS = 1 << BIN_BITS
BANDS = BINS // ROWS
_ORDERS = np.argsort(np.random.default_rng(20).random((BINS, BINS)), axis=1)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's 5-word shingles; of all words if there are fewer; empty without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS_PER_SHINGLE, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * _M1 + h[k : len(h) - size + 1 + k]
    return np.unique(_mix(total))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band for a sorted, nonempty shingle set."""
    first = np.searchsorted(shingles, np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS))
    filled = np.diff(np.append(first, len(shingles))) > 0
    source = _ORDERS[np.arange(BINS), np.argmax(filled[_ORDERS], axis=1)]
    values = shingles[first[np.where(filled, np.arange(BINS), source)]].reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = _mix(key * _M1 + values[:, k])
    return key.view(np.int64)


def _sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hashes = _WordHashes()
    for batch in texts:
        rows = []
        for text in batch:  # one set at a time, so that memory doesn't grow with the batch
            found = shingle_set(text, hashes)
            rows.append((len(found), xxhash.xxh3_128_digest(found), band_keys(found) if len(found) else []))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_hash", "bands"])


def _packed_set(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    hashes = _WordHashes()
    for batch in texts:
        yield pd.Series([shingle_set(t, hashes).tobytes() for t in batch], dtype=object)


def _shared(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(
        [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)) for a, b in zip(left, right)], dtype="int64"
    )


def _listed(sets: pd.Series) -> pd.Series:
    return sets.map(lambda s: np.frombuffer(s, np.int64))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    both = pairs.distinct().join(left, "a").join(right, "b")
    both = both.select("a", "b", F.pandas_udf(_shared, "long")("a_set", "b_set").alias("shared"), (F.length("a_set") / 8 + F.length("b_set") / 8).alias("sizes"))
    return both.where(F.col("shared") * 100 >= (F.col("sizes") - F.col("shared")) * MIN_PERCENT).select("a", "b")


def _centred(members: DataFrame) -> DataFrame:
    """The members of shared buckets with their bucket's ``centre``: the one that meets the most others over all buckets, then the smallest id.

    The original of many varied copies meets more of them than any copy does.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = staged(members.join(sizes, "key"), "shared-buckets")
    weighed = shared.join(shared.groupBy("id").agg(F.sum("size").alias("met")), "id")
    centres = weighed.groupBy("key").agg(F.min(F.struct(-F.col("met"), "id", "n")).alias("centre"))
    return shared.join(centres, "key").select("key", "id", "n", F.col("centre.id").alias("centre"), F.col("centre.n").alias("centre_n"))


def _rare_meetings(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of texts (``id, n, component``) in different components that share one of their rarest shingles.

    Each text lists its shingles once, the rarest among these texts first. From the first that two similar sets share, both have as many
    left as they share in all; so it lies in the first quarter of each, and shingles that only one text holds
    count there but meet nothing. However many varied copies a group has, each text thus brings few keys, and these few texts each.
    """
    held = sets.join(texts, "id").select("id", "n", "component", F.explode(F.pandas_udf(_listed, "array<long>")("shingles")).alias("shingle"))
    held = staged(held, "held-shingles")
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = held.join(common, "shingle").groupBy("id", "n", "component").agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    alone, first = F.col("n") - F.size("common"), F.col("n") - F.ceil(F.col("n") * MIN_PERCENT / 100) + 1
    ranked = ranked.withColumn("rare", F.slice("common", F.lit(1), F.greatest(first - alone, F.lit(0)).cast("int")))
    keys = ranked.select("id", "n", "component", alone.alias("alone"), F.posexplode("rare").alias("place", "key"))
    keys = staged(keys.select("id", "component", "n", (F.col("n") - F.col("alone") - F.col("place")).alias("left"), "key.shingle"), "rare-shingles")
    # Two sets are similar if they share MIN_PERCENT / (100 + MIN_PERCENT) of their summed sizes.
    enough = F.least("x.left", "y.left") * (100 + MIN_PERCENT) >= (F.col("x.n") + F.col("y.n")) * MIN_PERCENT
    met = keys.alias("x").join(keys.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") > F.col("y.id")) & (F.col("x.component") != F.col("y.component")) & enough)
    return met.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _groups(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``id, component`` of distinct texts linked to others that they meet in buckets.

    ``members`` has ``key, id, n``. All members of a bucket are compared with its centre. The texts of buckets that still hold
    several components are then compared where they share a rare shingle.
    """
    met = staged(_centred(members), "centred")
    ids = broadcast_if_few(staged(met.select(F.col("id").alias("doc_id")).distinct(), "compared"))
    texts = docs.join(ids, "doc_id", "left_semi")
    sets = staged(texts.select(F.col("doc_id").alias("id"), F.pandas_udf(_packed_set, "binary")("text").alias("shingles")), "shingles")
    possible = F.least("n", "centre_n") * 100 >= F.greatest("n", "centre_n") * MIN_PERCENT
    star = met.where((F.col("id") != F.col("centre")) & possible).select(F.col("id").alias("a"), F.col("centre").alias("b"))
    groups = staged(components(_confirmed(star, sets)), "groups")

    named = met.join(groups, "id", "left").select("key", "id", "n", F.coalesce("component", "id").alias("component"))
    divided = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    texts = staged(named.join(divided, "key", "left_semi").select("id", "n", "component").distinct(), "divided")
    if texts.isEmpty():
        return groups
    more = staged(_confirmed(_rare_meetings(texts, sets), sets), "similar")
    if more.isEmpty():
        return groups
    return components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked if their sets of lower-cased (A-Z) 5-word shingles have a similarity of 0.75 or more.
    ``component_id`` is the smallest doc_id reachable over links. Texts that are null or have no words are linked
    with nothing. Equal sets are one member of every bucket, however many copies there are. Rows with a null doc_id stay, unlinked; rows
    with the same doc_id should be equal.
    """
    docs = docs.select("doc_id", "text")
    sketch = F.pandas_udf(_sketch, "n_shingles long, set_hash binary, bands array<long>")
    sketches = staged(docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    linked = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = linked.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    first = staged(first, "distinct-sets")
    bands = linked.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = staged(bands.select(F.explode("bands").alias("key"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n")), "bands")
    groups = _groups(members, docs).withColumnRenamed("id", "first")
    named = first.join(groups, "first", "left").select("set_hash", F.coalesce("component", "first").alias("component"))
    out = sketches.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("set_hash")).alias("set_hash")).join(named, "set_hash", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
