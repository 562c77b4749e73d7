"""Detect benchmark passages in documents using a set similarity join with prefix filtering.

Benchmark windows and document passages of the same length are represented as sets of (shingle,
position) pairs. A passage that contains `needed` of a window's `size` shingles must contain at
least one of any `size - needed + 1` of them. The join therefore probes only that many, the
*prefix*, choosing those that are rarest in the corpus. Candidates that pass the length and
positional filters are verified word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    unhex,
    when,
)

from fluvane.llm.common.frames import nest_columns, join_skewed, unnest_columns
from fluvane.llm.common.scratch import scratch_tables
from fluvane.llm.common.words import (
    LOWER_CASE_WITHOUT_PUNCTUATION,
    TokenizedTexts,
    concat_ranges,
    shingle_hashes,
)
from fluvane.llm.common.workers import flat_map_texts, apply_text_udf
from fluvane.session import materialize

_NORMALIZATION_TABLE = LOWER_CASE_WITHOUT_PUNCTUATION
_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 100_000
_SHINGLE_FILTER_SIZE = 1 << 21


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    *,
    containment: float = 1.0,
    min_share: float = 0.05,
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of `(item_id, text)` rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    is split into sliding windows of `window_words` words; a shorter item is a single window. A
    window matches a passage of equal length that has at least the fraction `containment` of its
    shingles at the same positions; 1 requires an exact match. Adds the columns `n_words`,
    `hit_words` (zero-based positions of words within matches), `item_ids` (IDs of matched items, as
    sorted strings) and `contaminated` (there is a hit, and hits cover at least `min_share` of words).

    A benchmark of at most `block_bytes` is indexed in memory and broadcast, so the corpus is not
    shuffled. A larger one stays distributed, and its prefixes are joined with the documents'
    shingles. Either way the corpus is shingled twice, once to count and once to join.

    All rows are returned, and duplicate rows get identical results. A null or empty text has no
    words, in either table. Items sharing an ID count as one; an item with a null ID contributes to
    `hit_words` but not to `item_ids`.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    df = nest_columns(docs, text=col("text").cast("binary"))
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        col("text").cast("binary").alias("text"),
    ).filter(F.length("text") > 0)
    item_bytes = F.length("text") + coalesce(octet_length("item_id"), lit(0))
    threshold = Fraction(str(containment))
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        windows = _BenchmarkWindows.of(items.collect(), window_words)
        df = _with_broadcast_hits(
            df,
            _PrefixIndex.of(windows, _count_corpus_shingles(docs, windows), threshold),
        )
    else:
        df = _with_joined_hits(df, items, window_words, threshold)

    numerator, denominator = Fraction(str(min_share)).as_integer_ratio()
    hit_count = size("hit_words").cast("long")
    return unnest_columns(
        df,
        n_words=col("n_words"),
        hit_words=sort_array("hit_words"),
        item_ids=sort_array("item_ids"),
        contaminated=(hit_count > 0)
        & (hit_count * denominator >= col("n_words") * numerator),
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The distinct windows of a set of benchmark items, with words encoded as 1-based IDs."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    item_ids: list[tuple[str, ...]]
    shingles: np.ndarray
    # Index into `shingles` for each window and position; -1 past the window's last shingle.
    sets: np.ndarray

    @classmethod
    def of(
        cls, items: Iterable[tuple[str | None, bytes]], window_words: int
    ) -> _BenchmarkWindows:
        vocab: dict[bytes, int] = {}
        items_by_window = defaultdict(set)
        for item_id, text in items:
            tokens = text.translate(_NORMALIZATION_TABLE).split()
            words = tuple(vocab.setdefault(word, len(vocab) + 1) for word in tokens)
            for start in range(max(len(words) - window_words + 1, min(len(words), 1))):
                items_by_window[words[start : start + window_words]].add(item_id)

        lengths = np.array([len(window) for window in items_by_window], np.int64)
        positions = np.arange(window_words)
        words = np.zeros((len(items_by_window), window_words), np.uint32)
        words[positions < lengths[:, None]] = [
            word for window in items_by_window for word in window
        ]
        spans = np.minimum(lengths, _SHINGLE_WORDS)
        hashes = np.zeros(words.shape, np.uint64)
        for span in np.unique(spans):
            word_ids = words[spans == span].ravel()
            hashes[spans == span] = _hash_shingles(word_ids, span).reshape(
                -1, window_words
            )
        in_bounds = positions <= (lengths - spans)[:, None]
        sets = np.full(words.shape, -1, np.int32)
        shingles, sets[in_bounds] = np.unique(hashes[in_bounds], return_inverse=True)
        item_ids = [tuple(ids - {None}) for ids in items_by_window.values()]
        return cls(
            pa.array(vocab, pa.large_binary()), words, lengths, item_ids, shingles, sets
        )

    @property
    def spans(self) -> np.ndarray:
        """The shingle size of each window, in words."""
        return np.minimum(self.lengths, _SHINGLE_WORDS)

    def numbered(self, words: TokenizedTexts) -> np.ndarray:
        """Map each document word to its benchmark vocabulary ID, or 0 if out of vocabulary."""
        vocab_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        return vocab_ids.astype(np.uint32)[words.codes]

    def occurrences(
        self, words: TokenizedTexts, word_ids: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of document shingles found in `targets`, and their indices in it."""
        positions = [np.zeros(0, np.int64)]
        matches = [np.zeros(0, np.int64)]
        for span in np.unique(self.spans):
            indices = (
                pc.index_in(_hash_shingles(word_ids, span), pa.array(targets))
                .fill_null(-1)
                .to_numpy()
            )
            positions.append(np.flatnonzero((indices >= 0) & (words.remaining >= span)))
            matches.append(indices[positions[-1]])
        return np.concatenate(positions), np.concatenate(matches)


def _hash_shingles(word_ids: np.ndarray, span: int) -> np.ndarray:
    """Hash shingles of `span` words, mixing in the span to distinguish different lengths."""
    return shingle_hashes(word_ids + (np.uint64(span) << np.uint64(32)), int(span))


def _count_corpus_shingles(docs: DataFrame, windows: _BenchmarkWindows) -> np.ndarray:
    """Return the corpus frequency of each benchmark shingle."""
    windows_bc = docs.sparkSession.sparkContext.broadcast(windows)

    def count_shingles(batch: pa.RecordBatch) -> tuple:
        benchmark = windows_bc.value
        words = TokenizedTexts.of(batch["text"], _NORMALIZATION_TABLE)
        _, shingle_ids = benchmark.occurrences(
            words, benchmark.numbered(words), benchmark.shingles
        )
        return np.unique(shingle_ids, return_counts=True)

    texts = docs.select(col("text").cast("binary").alias("text"))
    counts = flat_map_texts(texts, count_shingles, "shingle long, occurrences long")
    totals = (
        counts.groupBy("shingle")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    windows_bc.destroy()
    frequencies = np.zeros(len(windows.shingles), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["occurrences"].to_numpy()
    return frequencies


@dataclass(frozen=True)
class _PrefixIndex:
    """An inverted index of the windows' prefixes.

    The postings for `shingles[i]` are `bounds[i]:bounds[i + 1]`. Each holds a window and the
    shingle's position within it.
    """

    windows: _BenchmarkWindows
    needed: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray
    window: np.ndarray
    place: np.ndarray

    @classmethod
    def of(
        cls, windows: _BenchmarkWindows, frequencies: np.ndarray, containment: Fraction
    ) -> _PrefixIndex:
        sizes = (windows.sets >= 0).sum(1)
        min_overlap = _min_overlap(sizes, containment)
        frequency = np.where(
            windows.sets >= 0, frequencies[windows.sets], np.iinfo(np.int64).max
        )
        rank = frequency.argsort(1, kind="stable").argsort(1)
        window_ids, positions = np.nonzero(
            (rank <= (sizes - min_overlap)[:, None]) & (frequency > 0)
        )
        prefix_shingles = windows.shingles[windows.sets[window_ids, positions]]
        order = prefix_shingles.argsort()
        shingles, starts = np.unique(prefix_shingles[order], return_index=True)
        bounds = np.append(starts, len(prefix_shingles))
        return cls(
            windows, min_overlap, shingles, bounds, window_ids[order], positions[order]
        )

    def hits(self, texts: pa.Array) -> tuple:
        """Return each text's word count, matched word positions and matched item IDs."""
        words = TokenizedTexts.of(texts, _NORMALIZATION_TABLE)
        word_ids = self.windows.numbered(words)
        is_hit = np.zeros(len(word_ids), bool)
        item_ids = [set() for _ in range(len(texts))]
        for starts, window_ids in self._candidates(words, word_ids):
            is_match = (
                self._overlap(word_ids, starts, window_ids) >= self.needed[window_ids]
            )
            starts = starts[is_match]
            window_ids = window_ids[is_match]
            is_hit[concat_ranges(starts, self.windows.lengths[window_ids])] = True
            for text_idx, window_id in set(
                zip(words.owners[starts].tolist(), window_ids.tolist())
            ):
                item_ids[text_idx].update(self.windows.item_ids[window_id])
        hit_words = [
            np.flatnonzero(mask) for mask in np.split(is_hit, words.bounds[1:-1])
        ]
        return words.counts, hit_words, [list(ids) for ids in item_ids]

    def _candidates(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of start positions and window IDs of passages aligned on a prefix shingle."""
        positions, shingle_ids = self.windows.occurrences(
            words, word_ids, self.shingles
        )
        posting_counts = np.diff(self.bounds)[shingle_ids]
        chunk_size = max(1, _CANDIDATE_BATCH_SIZE // int(posting_counts.max(initial=1)))
        for offset in range(0, len(positions), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            shingle_starts = np.repeat(positions[chunk], posting_counts[chunk])
            postings = concat_ranges(
                self.bounds[shingle_ids[chunk]], posting_counts[chunk]
            )
            window_ids = self.window[postings]
            text_idx = words.owners[shingle_starts]
            starts = shingle_starts - self.place[postings]
            lengths = self.windows.lengths[window_ids]
            long_enough = words.counts[text_idx] >= lengths
            in_bounds = (starts >= words.bounds[text_idx]) & (
                starts + lengths <= words.bounds[text_idx + 1]
            )
            yield starts[long_enough & in_bounds], window_ids[long_enough & in_bounds]

    def _overlap(
        self, word_ids: np.ndarray, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Count the shingles of each window that match its candidate passage word for word."""
        expected = self.windows.words[window_ids]
        positions = starts[:, None] + np.arange(expected.shape[1])
        word_matches = word_ids.take(positions, mode="clip") == expected
        shingle_matches = word_matches & (self.windows.sets[window_ids] >= 0)
        for offset in range(1, _SHINGLE_WORDS):
            shingle_matches[:, :-offset] &= word_matches[:, offset:] | (
                expected[:, offset:] == 0
            )
        return shingle_matches.sum(1)


def _with_broadcast_hits(df: DataFrame, index: _PrefixIndex) -> DataFrame:
    """Add word counts and hits to the nested rows using a broadcast prefix index."""
    index_bc = df.sparkSession.sparkContext.broadcast(index)

    def join_prefixes(texts: pa.Array) -> tuple:
        return index_bc.value.hits(texts)

    schema = "n_words long, hit_words array<int>, item_ids array<string>"
    return apply_text_udf(df, join_prefixes, schema).select("row", "found.*")


def _with_joined_hits(
    df: DataFrame, items: DataFrame, window_words: int, containment: Fraction
) -> DataFrame:
    """Add word counts and hits to the nested rows using a join that scales to any benchmark size."""

    def count_words(texts: pa.Array) -> tuple:
        return (TokenizedTexts.of(texts, _NORMALIZATION_TABLE).counts,)

    df = df.withColumn("digest", _digest(col("text")))
    texts = df.select("digest", "text")
    with scratch_tables(df.sparkSession) as checkpoint:
        item_windows = checkpoint(_build_window_rows(items, window_words, containment))
        windows = checkpoint(item_windows.drop("item_id").distinct())
        spans = [row.span for row in windows.select("span").distinct().collect()]
        prefixes = checkpoint(_build_prefix_rows(texts, windows, spans))
        hits = checkpoint(_find_window_hits(texts, prefixes, spans, window_words))
        positions = explode(sequence("start", col("start") + col("length") - 1))
        hit_words = (
            hits.select("digest", positions.alias("word"))
            .groupBy("digest")
            .agg(collect_set("word").alias("hit_words"))
        )
        item_ids = (
            hits.join(item_windows.select("window", "item_id").distinct(), "window")
            .groupBy("digest")
            .agg(collect_set("item_id").alias("item_ids"))
        )
        # Count every digest, since a text without hits can also be a hot key.
        row_counts = texts.groupBy("digest").agg(count("*").alias("copies"))
        text_hits = materialize(
            row_counts.join(hit_words.join(item_ids, "digest"), "digest", "left")
        )
    joined = join_skewed(df, text_hits, "digest", "copies", "left")
    hit_cols = (
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    )
    return apply_text_udf(joined, count_words, "n_words long").select(
        "row", "found.n_words", *hit_cols
    )


def _build_window_rows(
    items: DataFrame, window_words: int, containment: Fraction
) -> DataFrame:
    """Return one row per item window with its digest, words, shingles and minimum overlap."""

    def extract_windows(batch: pa.RecordBatch) -> tuple:
        words = TokenizedTexts.of(batch["text"], _NORMALIZATION_TABLE)
        lengths = np.minimum(words.counts, window_words)[words.owners]
        spans = np.minimum(lengths, _SHINGLE_WORDS)
        hashes = np.zeros(len(spans), np.uint64)
        for span in np.unique(spans):
            hashes[spans == span] = _hash_shingles(words.hashes, span)[spans == span]
        starts = np.flatnonzero(words.remaining >= lengths)
        sizes = (lengths - spans + 1)[starts]
        return (
            batch["item_id"].take(words.owners[starts]),
            _slice_words(words, starts, lengths[starts]),
            _to_list_array(hashes.view(np.int64)[concat_ranges(starts, sizes)], sizes),
            spans[starts],
            _min_overlap(sizes, containment),
        )

    schema = "item_id string, words array<binary>, shingles array<long>, span int, needed int"
    repartitioned = items.repartition(
        items.sparkSession.sparkContext.defaultParallelism
    )
    digest = _digest(array_join(col("words").cast("array<string>"), " ").cast("binary"))
    return flat_map_texts(repartitioned, extract_windows, schema).withColumn(
        "window", digest
    )


def _build_prefix_rows(
    texts: DataFrame, windows: DataFrame, spans: list[int]
) -> DataFrame:
    """Return one row per window and prefix `shingle` in the corpus, with its position (`place`)."""
    max_misses = (size("shingles") - col("needed")).alias("spare")
    postings = windows.select(
        "window", max_misses, posexplode("shingles").alias("place", "shingle")
    )
    filter_bc = texts.sparkSession.sparkContext.broadcast(
        _ShingleFilter.of(postings, spans)
    )

    def count_shingles(batch: pa.RecordBatch) -> tuple:
        _, shingles = filter_bc.value.passing(
            TokenizedTexts.of(batch["text"], _NORMALIZATION_TABLE)
        )
        return np.unique(shingles, return_counts=True)

    counts = flat_map_texts(
        texts.select("text"), count_shingles, "shingle long, occurrences long"
    )
    totals = counts.groupBy("shingle").agg(F.sum("occurrences").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "place"
    )
    return (
        postings.join(totals, "shingle", "left")
        .withColumn("rarity", row_number().over(rarest_first) - 1)
        .filter("rarity <= spare AND frequency > 0")
        .select("window", "shingle", "place")
        .join(windows.drop("shingles"), "window")
    )


def _find_window_hits(
    texts: DataFrame, prefixes: DataFrame, spans: list[int], window_words: int
) -> DataFrame:
    """Return the text `digest`, `window`, `start` and `length` of every window match."""
    filter_bc = texts.sparkSession.sparkContext.broadcast(
        _ShingleFilter.of(prefixes, spans)
    )

    def find_shingles(batch: pa.RecordBatch) -> tuple:
        words = TokenizedTexts.of(batch["text"], _NORMALIZATION_TABLE)
        positions, shingles = filter_bc.value.passing(words)
        text_idx = words.owners[positions]
        offsets = positions - words.bounds[text_idx]
        num_preceding = np.minimum(offsets, window_words - 1)
        context_lengths = num_preceding + np.minimum(
            words.remaining[positions], window_words
        )
        context = _slice_words(words, positions - num_preceding, context_lengths)
        return batch["digest"].take(text_idx), shingles, offsets, num_preceding, context

    def shingle_matches_at(position: Column) -> Column:
        return F.slice("stretch", position, "span") == F.slice(
            "words", position, "span"
        )

    schema = "digest binary, shingle long, at int, before int, around array<binary>"
    slice_start = col("before") - col("place") + 1
    length = size("words")
    overlap = size(
        F.filter(sequence(lit(1), length - col("span") + 1), shingle_matches_at)
    )
    start = col("at") - col("place")
    return (
        flat_map_texts(texts, find_shingles, schema)
        .join(prefixes, "shingle")
        .withColumn(
            "stretch", when(slice_start > 0, F.slice("around", slice_start, length))
        )
        .filter((size("stretch") == length) & (overlap >= col("needed")))
        .select("digest", "window", start.alias("start"), length.alias("length"))
        .distinct()
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A fixed-size, single-hash Bloom filter that drops most unmatched shingles before a join.

    It has no false negatives. The false positive rate rises as the bitmap fills up.
    """

    cells: np.ndarray
    spans: list[int]

    @classmethod
    def of(cls, postings: DataFrame, spans: list[int]) -> _ShingleFilter:
        bitmap = np.zeros(_SHINGLE_FILTER_SIZE, np.int64)
        cell_idx = shiftright("shingle", 6).bitwiseAND(len(bitmap) - 1).alias("cell")
        bits = expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits")
        cell_masks = postings.groupBy(cell_idx).agg(bits).toArrow()
        bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(bitmap, spans)

    def passing(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the document shingles that pass the filter."""
        positions = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.int64)]
        for span in self.spans:
            shingles = _hash_shingles(words.hashes, span).view(np.int64)
            bits = self.cells[(shingles >> 6) & (len(self.cells) - 1)] >> (
                shingles & 63
            )
            positions.append(np.flatnonzero(bits & (words.remaining >= span)))
            hashes.append(shingles[positions[-1]])
        return np.concatenate(positions), np.concatenate(hashes)


def _min_overlap(sizes: np.ndarray, containment: Fraction) -> np.ndarray:
    return -(-sizes * containment.numerator // containment.denominator)


def _digest(content: Column) -> Column:
    return unhex(sha2(coalesce(content, lit(b"")), 256))


def _slice_words(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the list of words in each range `start : start + length`."""
    vocab = words.vocabulary.cast(pa.binary())
    return _to_list_array(
        vocab.take(words.codes[concat_ranges(starts, lengths)]), lengths
    )


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )
