"""Length buckets that minimise padding, and token-budget batches inside them.

The bucket boundaries come from dynamic programming over the histogram of all
document lengths. A batch holds as many documents as fit the token budget once each is
padded to its bucket's boundary.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.llm.common import free_name, staged, word_count

# Rows numbered together when batches are formed; more rows of a bucket form further groups.
GROUP_ROWS = 100_000


def optimal_boundaries(histogram: Sequence[tuple[int, int]], n_buckets: int) -> list[int]:
    """At most ``n_buckets`` padded lengths with the least total padding for (length, count) pairs.

    Padding lengths i+1..j to length j costs ``len_j * (C_j - C_i) - (S_j - S_i)`` with
    running counts C and running tokens S. For a fixed j that is a set of lines in
    len_j, so each bucket's layer takes one pass over a lower hull.
    """
    pairs = sorted(histogram)
    if not pairs:
        return []
    lengths = [0] + [n for n, _ in pairs]
    counts, sums = [0], [0]
    for n, c in pairs:
        counts.append(counts[-1] + c)
        sums.append(sums[-1] + n * c)
    size = len(lengths)
    cost = [lengths[j] * counts[j] - sums[j] for j in range(size)]
    cuts: list[list[int]] = [[0] * size]
    for _ in range(1, min(n_buckets, size - 1)):
        hull: deque[tuple[int, int, int]] = deque()  # slope, intercept, index
        new, cut = [0] * size, [0] * size
        for j in range(1, size):
            slope, intercept = -counts[j - 1], cost[j - 1] + sums[j - 1]
            while len(hull) > 1:
                (m1, b1, _), (m2, b2, _) = hull[-2], hull[-1]
                if (intercept - b1) * (m1 - m2) > (b2 - b1) * (m1 - slope):
                    break
                hull.pop()
            hull.append((slope, intercept, j - 1))
            x = lengths[j]
            while len(hull) > 1 and hull[1][0] * x + hull[1][1] <= hull[0][0] * x + hull[0][1]:
                hull.popleft()
            new[j] = hull[0][0] * x + hull[0][1] + x * counts[j] - sums[j]
            cut[j] = hull[0][2]
        cost = new
        cuts.append(cut)
    boundaries, j = [], size - 1
    for cut in reversed(cuts):
        if j <= 0:
            break
        boundaries.append(lengths[j])
        j = cut[j]
    return sorted(boundaries)


def pack(df: DataFrame, token_budget: int = 65_536, n_buckets: int = 16, n_tokens: Column | None = None, key: str = "doc_id") -> DataFrame:
    """``df`` with ``n_tokens``, ``padded_tokens`` and ``batch_id``; every row lands in exactly one batch.

    ``n_tokens`` defaults to the number of words of ``text``. A document over the budget
    is a batch by itself, unpadded. Null and empty texts have length 0 and take part.
    Repeated rows are packed each on its own. Batches of a bucket fill up within groups
    of about ``GROUP_ROWS`` rows, so each group can leave one batch partly filled. A
    column of ``df`` named like an added column keeps its name, and the added one gets an underscore.
    """
    length, padded, batch = (free_name(df, c) for c in ("n_tokens", "padded_tokens", "batch_id"))
    rows = df.withColumn(length, F.coalesce(word_count(F.col("text")) if n_tokens is None else n_tokens, F.lit(0)).cast("long"))
    # At most token_budget + 1 rows reach the driver: longer documents count as one group.
    sizes = rows.groupBy(F.when(F.col(length) <= token_budget, F.col(length)).alias("n")).count().collect()
    histogram = [(r["n"], r["count"]) for r in sizes if r["n"] is not None]
    boundaries = optimal_boundaries(histogram, n_buckets)
    over = sum(r["count"] for r in sizes if r["n"] is None)
    bucket, groups, capacity = F.lit(-1), F.lit(over // GROUP_ROWS + 1), F.lit(1)
    low = -1
    for boundary in boundaries:
        count = sum(c for n, c in histogram if low < n <= boundary)
        inside = F.col(length).between(low + 1, boundary)
        bucket = F.when(inside, boundary).otherwise(bucket)
        groups = F.when(inside, count // GROUP_ROWS + 1).otherwise(groups)
        capacity = F.when(inside, token_budget // max(boundary, 1)).otherwise(capacity)
        low = boundary
    b, g, k, order = (free_name(df, c) for c in ("bucket", "group", "capacity", "order"))
    rows = rows.withColumn(order, F.xxhash64(F.col(key), F.col(length))).withColumns({b: bucket, k: capacity, g: F.pmod(F.col(order), groups)})
    position = F.row_number().over(Window.partitionBy(b, g).orderBy(order, key))
    return rows.withColumns(
        {
            padded: F.when(F.col(b) < 0, F.col(length)).otherwise(F.col(b)).cast("long"),
            batch: F.concat_ws("-", F.col(b), F.col(g), F.floor((position - 1) / F.col(k))),
        }
    ).drop(b, g, k, order)
