"""A reproducible shuffle of a corpus into shards, computable for any row.

Rows are numbered by id, and a keyed Feistel network permutes the numbers.  The
network works on a power of four at or above the row count; numbers that land
outside the count walk on along their cycle until they are inside, which leaves
a permutation of exactly the rows.  Shard and slot of a row follow from its
number alone, so a reader can find any row, and any row can find its place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.shared import numbered
from shoplens.llm.words import mix

ROUNDS = 6


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where each of the numbers 0 to ``count`` - 1 goes in the permutation of that range chosen by ``key``."""
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for r in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * ROUNDS + r) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def shard(rows: DataFrame, order: list[str], shards: int = 8, key: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row.  ``order`` names the columns that
    number the rows; equal rows take neighbouring numbers.  The same rows, order
    and key give the same places, however the input is partitioned.  Columns of
    the input named ``shard`` or ``slot`` are replaced.
    """
    table, count = numbered(rows.drop("shard", "slot"), order, "__number", "numbered-rows")

    @F.pandas_udf("long")
    def place(n: pd.Series) -> pd.Series:
        return pd.Series(permute(n.to_numpy(), count, key))

    return (table.withColumn("__place", place("__number"))
            .withColumn("shard", (F.col("__place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards)).drop("__place", "__number"))
