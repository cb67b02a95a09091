"""Extendible hashing: shards that follow a directory of hash prefixes.

A row's 64-bit key hash is read from its first bit on. All rows start in one
bucket; a bucket over the byte limit splits on its next hash bit, others stay as
they are, until every bucket fits. Only counts and byte sums per hash prefix are
shuffled; rows find their shard through the directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.common import free_name, staged

BITS_PER_ROUND = 8
MAX_BITS = 56
# Directory rows are under 100 bytes plus about 40 per shard, so this bounds the broadcast to about 10 MB.
BROADCAST_SHARDS = 100_000


def row_bytes(df: DataFrame) -> Column:
    """UTF-8 bytes of the text columns plus 8 for each other column."""
    parts = [F.coalesce(F.octet_length(F.col(f"`{n}`")), F.lit(0)) if t == "string" else F.lit(8) for n, t in df.dtypes]
    return sum(parts[1:], parts[0]).cast("long")


def _shift(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def _prefix(key_hash: Column, bits: Column | int) -> Column:
    """The first ``bits`` bits of a hash of MAX_BITS bits."""
    return _shift(key_hash, F.lit(MAX_BITS) - bits)


def directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Leaf buckets ``depth, prefix, shard_rows, shard_bytes`` for rows of ``key_hash, n_rows, n_bytes``.

    Each round reads the next eight bits of those rows whose buckets are still too
    large; a bucket with one row is a leaf whatever its size.
    """
    leaves, first, rest = None, 0, sizes
    while True:
        last = min(first + BITS_PER_ROUND, MAX_BITS)
        levels = (
            rest.select("key_hash", "n_rows", "n_bytes", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth"))
            .groupBy("depth", _prefix(F.col("key_hash"), F.col("depth")).alias("prefix"))
            .agg(F.sum("n_rows").alias("shard_rows"), F.sum("n_bytes").alias("shard_bytes"))
            .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("depth") == MAX_BITS))
        )
        levels = staged(levels, "shard-levels")
        # A leaf fits while its parent doesn't.
        parents = levels.where(~F.col("fits")).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        found = levels.where("fits").withColumn("parent", _shift(F.col("prefix"), F.lit(1))).join(parents, ["depth", "parent"], "left_semi")
        if first == 0:
            found = found.unionByName(levels.where("fits AND depth = 0").withColumn("parent", F.lit(0).cast("long")))
        found = found.select("depth", "prefix", "shard_rows", "shard_bytes")
        leaves = found if leaves is None else leaves.unionByName(found)
        large = levels.where((F.col("depth") == last) & ~F.col("fits")).select(F.col("prefix").alias("large"))
        if last == MAX_BITS or large.isEmpty():
            return leaves
        rest = rest.join(large, _prefix(F.col("key_hash"), last) == F.col("large"), "left_semi")
        # The next round's first level is this round's last, kept so that its children know their parent.
        first = last


def shard(df: DataFrame, max_bytes: int, keys: Sequence[str] = ("doc_id",), n_bytes: Column | None = None) -> DataFrame:
    """``df`` with ``shard_id`` (the bucket's hash prefix in binary digits), ``shard_bytes`` and ``shard_rows``.

    ``n_bytes`` is each row's size, by default that of all its columns. Rows with equal keys share a shard. If they alone exceed ``max_bytes``, each of
    them gets a hash of its own, so that a key with a large part of all rows is
    spread too. A single row over the limit is a shard by itself. Null keys count as
    a key; null texts have no bytes; an empty table gives an empty result. Columns of
    ``df`` named like an added column keep their name, and the added one gets an underscore.
    """
    h, size = free_name(df, "key_hash"), free_name(df, "row_bytes")
    heavy_hash, cell, buckets = (free_name(df, c) for c in ("heavy_hash", "cell", "buckets"))
    mask = (1 << MAX_BITS) - 1
    rows = df.withColumn(size, row_bytes(df) if n_bytes is None else n_bytes).withColumn(h, F.xxhash64(*[F.col(f"`{k}`") for k in keys]).bitwiseAND(F.lit(mask)))
    narrow = rows.groupBy(F.col(h).alias("key_hash")).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(size).alias("n_bytes"))
    narrow = staged(narrow, "shard-sizes")
    heavy = narrow.where((F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)).select(F.col("key_hash").alias(heavy_hash))
    if not heavy.isEmpty():
        own = F.xxhash64(F.col(h), F.monotonically_increasing_id()).bitwiseAND(F.lit(mask))
        spread = staged(rows.join(heavy, F.col(h) == F.col(heavy_hash), "left_semi").withColumn(h, own), "shard-heavy")
        rows = rows.join(heavy, F.col(h) == F.col(heavy_hash), "left_anti").unionByName(spread)
        narrow = narrow.join(heavy, F.col("key_hash") == F.col(heavy_hash), "left_anti").unionByName(
            spread.select(F.col(h).alias("key_hash"), F.lit(1).cast("long").alias("n_rows"), F.col(size).alias("n_bytes"))
        )
    leaves = staged(directory(narrow, max_bytes), "shard-directory")
    found = leaves.agg(F.min("depth").alias("least"), F.count(F.lit(1)).alias("n")).first()
    least = found["least"] or 0
    # Directory cells are indexed by the bits that all shards have; a cell lists the shards below it.
    bucket = F.struct("depth", "prefix", "shard_rows", "shard_bytes")
    cells = leaves.groupBy(_shift(F.col("prefix"), F.col("depth") - least).alias(cell)).agg(
        F.collect_list(bucket).alias(buckets)
    )
    if found["n"] <= BROADCAST_SHARDS:
        cells = F.broadcast(cells)
    at = F.filter(buckets, lambda b: _prefix(F.col(h), b["depth"]) == b["prefix"])[0]
    hit = free_name(df, "bucket")
    out = rows.join(cells, _prefix(F.col(h), least) == F.col(cell)).withColumn(hit, at)
    digits = F.when(F.col(hit)["depth"] == 0, F.lit("")).otherwise(
        F.lpad(F.bin(F.col(hit)["prefix"]), F.col(hit)["depth"].cast("int"), F.lit("0"))
    )
    return out.select(
        *[F.col(f"`{c}`") for c in df.columns],
        digits.alias(free_name(df, "shard_id")),
        F.col(hit)["shard_rows"].alias(free_name(df, "shard_rows")),
        F.col(hit)["shard_bytes"].alias(free_name(df, "shard_bytes")),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """One Parquet folder per shard; a shard's rows meet in one task, which the byte limit bounds."""
    sharded.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
