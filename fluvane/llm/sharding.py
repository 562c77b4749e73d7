"""Stratified sharding that interleaves sources to preserve their proportions in every shard.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from fluvane.llm.common.frames import nest_columns, join_skewed, unnest_columns
from fluvane.operators.ordering import with_row_number
from fluvane.session import materialize


def interleave_sources(
    docs: DataFrame,
    num_shards: int,
    *,
    seed: int = 0,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based and contiguous.

    Rows are ranked within each source by a seeded hash of their `identity` columns. All rows are
    then sorted by rank as a fraction of source size, which spreads every source evenly over the
    global order. That order is split into shards whose sizes differ by at most one. Each source
    has its own seeded offset, so small sources do not cluster in one shard.

    Both sorts are distributed and shuffle only keys, so no source is ranked in a single task. The
    same seed gives the same shards regardless of input partitioning.

    Null sources form their own stratum. Rows with duplicate or null identities get distinct slots,
    in read order. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialize(
        nest_columns(
            docs,
            serial=monotonically_increasing_id(),
            stratum=xxhash64(lit(seed), source),
            draw=xxhash64(lit(seed), *identity),
        )
    )
    keys = rows.drop("row")
    ranked = with_row_number(keys, "rank", ["draw", "serial"], within=["stratum"])
    stratum_sizes = keys.groupBy("stratum").agg(count("*").alias("size"))
    offset = pmod("stratum", lit(1 << 32)) / (1 << 32)
    relative_ranks = join_skewed(ranked, stratum_sizes, "stratum", "size").select(
        "serial",
        "stratum",
        ((col("rank") - 1 + offset) / col("size")).alias("fraction"),
    )
    ordered = with_row_number(relative_ranks, "position", ["fraction", "stratum"])

    total_rows = max(rows.count(), 1)
    shard_sql = f"(position - 1) * {num_shards} DIV {total_rows}"
    shard_start_sql = (
        f"(({shard_sql}) * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    return unnest_columns(
        rows.join(ordered.select("serial", "position"), "serial"),
        shard=expr(shard_sql).cast("int"),
        slot=expr(f"position - 1 - {shard_start_sql}"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. File name order follows slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
