"""Count distinct periods per key using bitmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftright,
)

_WORD_BITS = 6


def count_distinct_periods(
    df: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Return each key's earliest integer period (`first`) and distinct period count (`present`).

    Each period sets one bit in a 64-bit bitmap. The count is exact and shuffles up to 64 times
    fewer rows than a regular distinct count.
    """
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(period, 2**_WORD_BITS)
    )
    return (
        df.groupBy(*keys, shiftright(period, _WORD_BITS))
        .agg(F.min(period).alias("first"), bit_or(bitmask).alias("word"))
        .groupBy(*keys)
        .agg(F.min("first").alias("first"), F.sum(bit_count("word")).alias("present"))
    )
