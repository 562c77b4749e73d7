"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

The corpus is matched against itself. It is split into shards, a suffix automaton is built for each
shard, documents are streamed through the automata to compute matching statistics, and the maximal
matches that reach the length threshold are removed.

Matching every document against every shard would be quadratic, so text is partitioned by *anchor*:
the minimum-hash shingle of each window of `min_words` words. Identical windows have the same
anchor, and all windows with that anchor go to one shard, so a shard sees every occurrence of its
windows. Hashes are only used for partitioning: the automata compare the actual words.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    length,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from fluvane.llm.common.frames import (
    HEAVIEST_KEYS,
    ROW_KEY,
    nest_columns,
    join_skewed,
    alias_columns,
    row_key,
    unnest_columns,
)
from fluvane.llm.common.scratch import Materializer, scratch_tables
from fluvane.llm.common.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    find_run_starts,
    mix_bits,
    shingle_hashes,
)
from fluvane.llm.common.workers import get_result_fields, flat_map_texts, apply_text_udf
from fluvane.llm.suffix_automaton import RepeatAutomaton
from fluvane.session import materialize

# A passage is a contiguous range of words (`text`), keyed by its document and starting word offset.
_PASSAGE_KEY = [*ROW_KEY, "start"]
_PASSAGE_KEY_SCHEMA = "id long, body long, start int"
_SPANS_SCHEMA = "spans array<struct<first: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

# An anchor with more occurrences than this is a hot key: its windows are partitioned individually.
_HOT_ANCHOR_THRESHOLD = 32
# Windows whose anchors first occur in the same block of a document form a group and share a shard.
_BLOCK_WORDS = 64
_BLOCK_BITS = np.uint64(16)
# Approximate cap on windows per passage, even for a text consisting of a single repeated word.
_PASSAGE_WINDOWS = 512

_WORD_PATTERN = re.compile(rb"\S+")


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 35,
    *,
    shard_bytes: int = 400_000,
    broadcast_bytes: int = 1_000_000,
) -> DataFrame:
    """Remove from `text` every sequence of at least `min_words` words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within one document. The remaining text keeps its whitespace. Adds
    `n_words` (input word count), `n_removed`, and `removed_spans` (the removed `(first, end)` word
    ranges, sorted).

    Each reference shard holds about `shard_bytes` of distinct passages. The most duplicated
    passages, up to `broadcast_bytes` in total, form shards whose automata are broadcast, to avoid
    shuffling their duplicates to a single partition. An automaton can use up to 100 times the
    memory of its text. All other shards are matched in the task that builds their automaton.
    Neither size limit affects the results.

    Every input row is returned. A null text stays null and has zero words, and a text shorter than
    `min_words` is unchanged. Duplicate rows count as repeated occurrences, so all their windows
    are removed. Null and duplicate ids do not affect the results.
    """
    passage_columns = {"start": lit(0), "text": col("text").cast("binary")}
    full_texts = docs.select(*alias_columns(row_key() | passage_columns))
    with scratch_tables(docs.sparkSession) as persist:
        coarse_passages = _group_by_anchor(
            full_texts, min_words, math.ceil(min_words / 3), persist
        )
        hot_passages = coarse_passages.filter(col("group").isNull()).drop("group")
        fine_passages = _group_by_anchor(hot_passages, min_words, min_words, persist)
        passages = coarse_passages.filter(col("group").isNotNull()).unionByName(
            fine_passages
        )
        matches = _find_repeated_spans(
            passages, min_words, shard_bytes, broadcast_bytes, persist
        )
        span = struct(
            *((col("start") + col(name)).alias(name) for name in ("first", "end"))
        )
        spans = materialize(
            matches.select(*_PASSAGE_KEY, inline("spans"))
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_set(span)).alias("spans"))
        )

    schema = f"text binary, n_words long, n_removed long, removed_{_SPANS_SCHEMA}"
    with_spans = nest_columns(docs, **row_key()).join(spans, ROW_KEY, "left")
    with_spans = with_spans.withColumn("text", col("row.text").cast("binary"))
    return unnest_columns(
        apply_text_udf(with_spans, _without_spans, schema, "spans"),
        text=coalesce("found.text", "text").cast("string"),
        **get_result_fields("n_words", "n_removed", "removed_spans"),
    )


def _group_by_anchor(
    passages: DataFrame, window_size: int, anchor_words: int, persist: Materializer
) -> DataFrame:
    """Extract the runs of windows whose anchor occurs more than once, and assign each a `group`.

    The group is null for hot anchors, unless anchors span the whole window. In both cases the
    distinct text per group is bounded: either a few occurrences or parts of a single block.
    """

    def find_anchors(batch: pa.RecordBatch) -> tuple:
        return _find_anchors(batch, window_size, anchor_words)

    def extract_passages(batch: pa.RecordBatch) -> tuple:
        return _extract_passages(batch, window_size)

    schema = f"{_PASSAGE_KEY_SCHEMA}, first int, windows int, anchor long, block long"
    anchors = persist(flat_map_texts(passages, find_anchors, schema))
    group = when(
        (count("*") <= _HOT_ANCHOR_THRESHOLD) | lit(anchor_words == window_size),
        F.min("block"),
    )
    repeated_anchors = persist(
        anchors.groupBy("anchor")
        .agg(count("*").alias("occurrences"), group.alias("group"))
        .filter("occurrences > 1")
    )
    runs = (
        join_skewed(anchors, repeated_anchors, "anchor", "occurrences")
        .groupBy(*_PASSAGE_KEY)
        .agg(sort_array(collect_set(struct("first", "windows", "group"))).alias("runs"))
    )
    with_runs = passages.join(runs, _PASSAGE_KEY)
    return persist(
        flat_map_texts(
            with_runs,
            extract_passages,
            f"{_PASSAGE_KEY_SCHEMA}, text binary, group long",
        )
    )


def _find_anchors(batch: pa.RecordBatch, window_size: int, anchor_words: int) -> tuple:
    """Return one row per run of windows whose minimum-hash shingle is at the same position."""
    words = TokenizedTexts.of(batch["text"], PRESERVE_CASE)
    shingles = shingle_hashes(words.hashes, anchor_words)
    position_mask = np.uint64(0xFFFFFFFF)
    min_hashes = shingles & ~position_mask | np.arange(len(shingles), dtype=np.uint64)
    covered = 1
    shingles_per_window = window_size - anchor_words + 1
    while covered < shingles_per_window:
        step = min(covered, shingles_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    window_starts = np.flatnonzero(words.remaining >= window_size)
    anchor_positions = (min_hashes[window_starts] & position_mask).astype(np.int64)
    run_starts = find_run_starts(anchor_positions)
    rows = words.owners[window_starts[run_starts]]
    ids, bodies, starts = (batch[name].to_numpy()[rows] for name in _PASSAGE_KEY)
    offsets = window_starts[run_starts] - words.bounds[rows]
    doc_hashes = mix_bits(ids.view(np.uint64)) + bodies.view(np.uint64)
    blocks = (doc_hashes << _BLOCK_BITS).view(np.int64) + (
        starts + offsets
    ) // _BLOCK_WORDS
    anchors = shingles[anchor_positions[run_starts]].view(np.int64)
    return (
        ids,
        bodies,
        starts,
        offsets,
        np.diff(run_starts, append=len(window_starts)),
        anchors,
        blocks,
    )


def _extract_passages(batch: pa.RecordBatch, window_size: int) -> tuple:
    """Return one passage per sequence of adjacent runs in the same group."""
    runs = batch["runs"].flatten()
    rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths().to_numpy())
    offsets, counts = (runs.field(name).to_numpy() for name in ("first", "windows"))
    groups = runs.field("group")
    skipped = offsets - (np.cumsum(counts) - counts)
    splits = find_run_starts(
        rows, skipped, groups.fill_null(0).to_numpy(), offsets // _PASSAGE_WINDOWS
    )
    rows, offsets = rows[splits], offsets[splits]
    ends = offsets + np.add.reduceat(counts, splits) + window_size - 1

    words = [text.split() for text in batch["text"].to_pylist()]
    texts = [
        b" ".join(words[row][offset:end])
        for row, offset, end in zip(rows, offsets, ends)
    ]
    ids, bodies, starts = (batch[name].to_numpy()[rows] for name in _PASSAGE_KEY)
    return ids, bodies, starts + offsets, texts, groups.take(splits)


def _find_repeated_spans(
    passages: DataFrame,
    min_words: int,
    shard_bytes: int,
    broadcast_bytes: int,
    persist: Materializer,
) -> DataFrame:
    """Find the `spans` of each passage that repeat within its shard."""
    reference = persist(
        passages.groupBy("group", "text").agg(count("*").alias("copies"))
    )
    hot_groups = _select_hot_groups(reference, broadcast_bytes)
    is_hot = (
        expr(f"group IN ({', '.join(map(str, hot_groups))})")
        if hot_groups
        else lit(False)
    )
    hot_bytes = sum(hot_groups.values())
    cold_bytes = (reference.agg(F.sum(length("text"))).first()[0] or 0) - hot_bytes

    def assign_shards(condition: Column, total_bytes: int) -> Iterator[DataFrame]:
        shard = pmod(xxhash64("group"), lit(total_bytes // shard_bytes + 1))
        return (
            df.filter(condition).withColumn("shard", shard)
            for df in (passages, reference)
        )

    matches = _match_broadcast(*assign_shards(is_hot, hot_bytes), min_words)
    if cold_bytes:
        return matches.union(
            _match_sharded(*assign_shards(~is_hot, cold_bytes), min_words, persist)
        )
    return matches


def _select_hot_groups(reference: DataFrame, max_bytes: int) -> dict[int, int]:
    """Return the byte size of each of the most duplicated groups, up to `max_bytes` in total."""
    size = length("text")
    group_stats = reference.groupBy("group").agg(
        F.sum(size).alias("bytes"),
        (F.sum(size * col("copies")) / F.sum(size)).alias("copies"),
    )
    hot_groups = {}
    for row in group_stats.orderBy(desc("copies"), "group").take(HEAVIEST_KEYS):
        if row.bytes <= max_bytes:
            hot_groups[row.group] = row.bytes
            max_bytes -= row.bytes
    return hot_groups


def _build_automaton(shard: pa.Table) -> RepeatAutomaton:
    return RepeatAutomaton.of(
        zip(shard["text"].to_pylist(), shard["copies"].to_pylist())
    )


def _match_broadcast(
    passages: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Build automata on executors and broadcast them to match passages without a shuffle."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        serialized = pickle.dumps(_build_automaton(shard))
        return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})

    automata_df = reference.groupBy("shard").applyInArrow(
        build_automaton, "shard long, automaton binary"
    )
    automata = passages.sparkSession.sparkContext.broadcast(
        {row.shard: pickle.loads(row.automaton) for row in automata_df.collect()}
    )

    def match_passages(batch: pa.RecordBatch) -> tuple:
        sharded_texts = zip(batch["shard"].to_pylist(), batch["text"].to_pylist())
        spans = [
            automata.value[shard].spans(text, min_words)
            for shard, text in sharded_texts
        ]
        return *(batch[name] for name in _PASSAGE_KEY), spans

    return flat_map_texts(
        passages, match_passages, f"{_PASSAGE_KEY_SCHEMA}, {_SPANS_SCHEMA}"
    )


def _match_sharded(
    passages: DataFrame, reference: DataFrame, min_words: int, persist: Materializer
) -> DataFrame:
    """Match each distinct passage within its shard, then join the spans to all its occurrences."""

    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        spans = [automaton.spans(text, min_words) for text in shard["text"].to_pylist()]
        digest_counts = shard.select(["digest", "copies"])
        return digest_counts.append_column("spans", pa.array(spans, _SPANS_ARROW_TYPE))

    matches = persist(
        reference.withColumn("digest", _digest())
        .groupBy("shard")
        .applyInArrow(match_shard, f"digest binary, copies long, {_SPANS_SCHEMA}")
        .filter(F.size("spans") > 0)
    )
    passage_digests = passages.select(*_PASSAGE_KEY, _digest().alias("digest"))
    return join_skewed(passage_digests, matches, "digest", "copies").select(
        *_PASSAGE_KEY, "spans"
    )


def _digest() -> Column:
    return unhex(sha2("text", 256))


def _without_spans(texts: pa.Array, span_lists: pa.Array) -> tuple:
    """Return cleaned texts (null if unchanged), total and removed word counts, and merged spans."""
    texts = texts.to_pylist()
    merged = [list(_merge_spans(spans or ())) for spans in span_lists.to_pylist()]
    return (
        [
            _remove_word_spans(text, spans) if spans else None
            for text, spans in zip(texts, merged)
        ],
        [len(text.split()) if text else 0 for text in texts],
        [sum(end - start for start, end in spans) for spans in merged],
        merged,
    )


def _merge_spans(spans: list[dict]) -> Iterator[tuple[int, int]]:
    """Merge sorted word ranges that are adjacent or overlapping."""
    start = end = None
    for span in spans:
        if end is None or span["first"] > end:
            if end is not None:
                yield start, end
            start, end = span["first"], span["end"]
        end = max(end, span["end"])
    if end is not None:
        yield start, end


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove word ranges and their trailing whitespace (also leading, at the end of the text)."""
    starts = [*(match.start() for match in _WORD_PATTERN.finditer(text)), len(text)]
    offsets = [
        0,
        *(starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    cleaned = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return cleaned.rstrip() if offsets[-2] == len(text) else cleaned
