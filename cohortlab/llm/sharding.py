"""A uniform shuffle of all documents into shards of exact sizes, by DataFrame functions alone.

Rows are hashed into blocks. How many rows each block sends to each shard is drawn from the multivariate
hypergeometric law, which is what a uniform shuffle of all rows would give; the drawn matrix has a cell per block
and shard and is all that the driver holds. Each block is permuted and cut by its row of the matrix, the pieces
are exchanged, and every shard is permuted again. All randomness comes from the seed and the rows themselves, so
a task that runs again after a lost executor gives the same rows.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4_000_000
LEAST_BLOCKS = 256


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of `draws` items, taken from good and bad ones without putting back, are good.

    Exact at any size: the law's probabilities are built outward from its mode until they vanish.
    """
    low, high = max(0, draws - bad), min(good, draws)
    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    values, weights = [mode], [1.0]
    for step in (1, -1):
        x, weight = mode, 1.0
        while low <= x + step <= high and weight > 1e-18:
            k = x if step > 0 else x - 1
            ratio = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
            weight *= ratio if step > 0 else 1 / ratio
            x += step
            values.append(x)
            weights.append(weight)
    return rng.choices(values, weights)[0]


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, with the given sums in both directions."""
    rng, left, matrix = random.Random(seed), list(shard_rows), []
    for rows in block_rows:
        total, line = sum(left), []
        for k, room in enumerate(left):
            total -= room
            sent = hypergeometric(rng, room, total, rows)
            rows -= sent
            left[k] -= sent
            line.append(sent)
        matrix.append(line)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Give every row a shard and a slot; shard sizes differ by one row at most and slots run gapless from 0.

    docs: doc_id, text; other columns are ignored. Returns doc_id, size (UTF-8 bytes of the text plus 8; a null
    text has none), text_crc32, shard and slot, one row per input row. Equal rows are dealt apart like others. An
    empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("dice"),
    )
    total = docs.count()
    blocks = max(LEAST_BLOCKS, math.ceil(total / BLOCK_ROWS))
    rows = rows.withColumn("block", F.pmod("dice", F.lit(blocks)).cast("int"))
    found = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}
    sizes = [found.get(b, 0) for b in range(blocks)]
    total = sum(sizes)
    matrix = communication_matrix(sizes, [total // shards + (k < total % shards) for k in range(shards)], seed)
    cuts = F.from_json(F.lit(json.dumps([[sum(line[: k + 1]) for k in range(shards)] for line in matrix])), "array<array<long>>")

    local = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "dice"), "doc_id")
    dealt = (
        rows.withColumn("nth", F.row_number().over(local))
        .withColumn("shard", F.size(F.filter(cuts[F.col("block")], lambda cut: cut < F.col("nth"))))
        .withColumn("order", F.xxhash64(F.lit(seed + 2), "dice", "nth"))
        .withColumn("part", F.pmod(F.shiftright("order", 20), F.lit(blocks)).cast("int"))
    )
    # The second permutation: parts of a shard follow each other, and each part is sorted by itself.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("order", "nth", "block")
    return (
        dealt.withColumn("rank", F.row_number().over(within))
        .join(offsets, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).cast("long").alias("slot"))
    )
