"""Pack documents into training sequences using bounded-space online best-fit bin packing."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from fluvane.llm.common.frames import nest_columns, unnest_columns
from fluvane.llm.common.words import concat_ranges
from fluvane.llm.common.workers import flat_map_texts, prepare_workers
from fluvane.llm.tokens import TokenEncoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLICE_BYTES = 2 << 20
_BYTES_PER_TOKEN = 3
_WAVES_PER_LANE = 16
_LANE_BITS = 32


class BestFitPacker:
    """Online best-fit bin packer that keeps at most `max_open_bins` bins open.

    Bit n of a bitmask is set if some open bin has exactly n free slots, so the best fit is the
    lowest set bit at or above the item's length. At the limit, the fullest bin is closed to make
    room for a new one.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._limit = max_open_bins
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(f"a length of {length} is not from 1 to {self._capacity}")
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            if self._open == self._limit:
                self._take_tightest(0)
            self._bins_by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop(), free_space


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> TokenEncoder:
    return TokenEncoder(definition)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it only if it exceeds `capacity`.

    Every piece of a split document after the first is full. Returns one row per piece: `doc_id`,
    `piece` (zero-based), `start` (token offset in the document), `length`, and `ids` as
    little-endian uint32 values. The `tokenizers` file is read on the driver and broadcast.

    A null or empty text yields one piece containing only `end_id`. Duplicate rows each produce
    their own pieces, null ids are preserved, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_texts(batch: pa.RecordBatch) -> tuple:
        ids, bounds = _get_encoder(definition.value).encode(batch["text"])
        ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
        doc_lengths = np.diff(bounds) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            doc_lengths[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        offsets = np.append(0, np.cumsum(ends - starts) * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(row_indices), buffers)
        return (
            batch["doc_id"].take(row_indices),
            piece_indices,
            starts,
            ends - starts,
            packed_ids,
        )

    text = coalesce(make_valid_utf8("text"), lit("")).alias("text")
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), text)
    return flat_map_texts(texts, tokenize_texts, _PIECE_SCHEMA, _SLICE_BYTES)


def estimate_piece_count(docs: DataFrame, capacity: int = 2048) -> int:
    """Estimate the row count of `tokenize_and_split` without tokenizing."""
    text_bytes = coalesce(octet_length("text"), lit(0))
    return (
        docs.agg(F.sum(1 + floor(text_bytes / (_BYTES_PER_TOKEN * capacity)))).first()[
            0
        ]
        or 0
    )


def pack_pieces(
    pieces: DataFrame, expected_pieces: int, capacity: int = 2048, open_bins: int = 1024
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Pieces are hash-partitioned on `doc_id`, `piece` and `length`, and each logical partition
    (`lane`) is packed independently with up to `open_bins` open bins. Within a partition, pieces
    are processed in groups (`wave`) of about `2 * open_bins`, longest first, so short pieces fill
    the bins that long ones just opened. The group count is derived from `expected_pieces`: a poor
    estimate reduces packing efficiency or parallelism, but never drops a piece. The result does
    not depend on how the input is partitioned.

    Every row is packed, including duplicates and rows with a null id. A length that is null or
    outside the range 1 to `capacity` raises an error.
    """
    num_groups = max(1, math.ceil(expected_pieces / (2 * open_bins)))
    piece_hash = xxhash64("doc_id", "piece", "length")
    group_id = pmod(piece_hash, lit(num_groups))
    partition_key = group_id % math.ceil(num_groups / _WAVES_PER_LANE)
    length = coalesce("length", lit(0))
    sorted_pieces = (
        nest_columns(
            pieces, lane=partition_key, wave=group_id, length=length, draw=piece_hash
        )
        .repartition("lane")
        .sortWithinPartitions("lane", "wave", desc("length"), "draw")
    )

    def fill_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_packer = lru_cache(maxsize=1)(lambda _: BestFitPacker(capacity, open_bins))
        for batch in batches:
            keys = batch["lane"].to_numpy()
            items = zip(keys.tolist(), batch["length"].to_pylist())
            bin_ids, offsets = np.array(
                [get_packer(key).place(size) for key, size in items]
            ).T
            packed = batch.select(["row"]).append_column("offset", pa.array(offsets))
            yield packed.append_column(
                "sequence_id", pa.array((keys << _LANE_BITS) + bin_ids)
            )

    prepare_workers(pieces.sparkSession)
    schema = StructType([sorted_pieces.schema["row"]])
    packed = sorted_pieces.mapInArrow(
        fill_bins, schema.add("offset", LongType()).add("sequence_id", LongType())
    )
    return unnest_columns(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's unpadded `ids`, with the `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
