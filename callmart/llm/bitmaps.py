"""Bitmaps that Spark builds from a table and every task can look things up in."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the largest bitmap: 32 MB, whatever the size of the table.
MOST_WORDS = 1 << 22


def words_for(bits: int) -> int:
    """Words of 64 bits, a power of two, that hold `bits` bits or are the most allowed."""
    return min(MOST_WORDS, 1 << max(4, (max(bits, 1) // 64).bit_length()))


def bitmap(rows: DataFrame, n_words: int) -> np.ndarray:
    """A bitmap of `n_words` words with the `bits` of all `rows` set in their `word`.

    Bits of one word are united before anything reaches the driver, which so gets
    `n_words` rows at most.
    """
    found = rows.groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return words
