"""Bloom filter cascade: exact set membership over a known key universe, as a column expression.

Level 1 is a Bloom filter of the listed keys. Level 2 encodes the false positives of level 1 within
the universe, level 3 the listed keys that pass level 2, and so on until a level has no false
positives (Larisch et al., 2017). Only Spark built-in functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from fluvane.llm.common.frames import array_literal
from fluvane.llm.common.scratch import Materializer


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter: its hash parameters and its bit array, stored as 64-bit words."""

    number: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, level_index: int, bits_per_key: int
    ) -> BloomLevel:
        """Build a filter for `num_keys` values of `key`, aggregating the bits on the executors."""
        num_hashes = max(1, round(bits_per_key * math.log(2)))
        level = cls(
            level_index, num_hashes, [0] * math.ceil(num_keys * bits_per_key / 64)
        )
        words_df = (
            keys_df.select(explode(level._bits(col("key"))).alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        )
        for index, word in words_df.collect():
            level.words[index] = word
        return level

    def passes(self, key: Column) -> Column:
        words = array_literal(self.words, "long")
        return forall(
            self._bits(key),
            lambda bit: getbit(words[shiftright(bit, 6)], bit % 64) == 1,
        )

    def _bits(self, key: Column) -> Column:
        hashes = (
            xxhash64(lit(self.number), lit(seed), key) for seed in range(self.hashes)
        )
        num_bits = lit(64 * len(self.words))
        return array(*(pmod(value, num_bits).cast("int") for value in hashes))


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter cascade with no false positives or false negatives within its key universe."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def of(
        cls, universe_df: DataFrame, bits_per_key: int, checkpoint: Materializer
    ) -> BloomCascade:
        """Build a cascade from a DataFrame with one row per `key` and a boolean `listed` column.

        Level 1 uses more than `bits_per_key` when listed keys are a small share of the universe, so
        that it has fewer false positives than listed keys. Each later level is then a fraction of
        the size of the one two levels earlier, so the total size scales with the number of listed
        keys rather than with the universe.
        """
        if bits_per_key < 2:
            raise ValueError("a cascade needs at least two bits per key to end")
        included_df = universe_df.filter("listed")
        excluded_df = universe_df.filter("NOT listed")
        num_keys = included_df.count()
        excluded_ratio = max(excluded_df.count(), 1) / max(num_keys, 1)
        level_bits_per_key = max(
            bits_per_key, math.ceil(math.log2(excluded_ratio) / math.log(2))
        )
        levels: list[BloomLevel] = []
        while num_keys:
            levels.append(
                BloomLevel.of(included_df, num_keys, len(levels), level_bits_per_key)
            )
            included_df, excluded_df = (
                checkpoint(excluded_df.filter(levels[-1].passes(col("key")))),
                included_df,
            )
            num_keys = included_df.count()
            level_bits_per_key = bits_per_key
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is listed, i.e. passes an odd number of levels."""
        rejecting_levels = [
            when(~level.passes(key), level.number) for level in self.levels
        ]
        return coalesce(*rejecting_levels, lit(len(self.levels))) % 2 == 1
