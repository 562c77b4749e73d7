"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Documents whose signatures match in a band share a *bucket*. A bucket can hold millions of
documents, so all-pairs comparison within a bucket is avoided:

1. Identical texts are deduplicated into a single node.
2. Each member is compared with the bucket's pivot, which connects most groups.
3. If a bucket still spans several components, the shingles a member shares with other components
   give an upper bound on its similarity to any of them. This prunes most members in linear time.
4. The few remaining members outside the largest component are checked against the rest of their
   bucket using short bitmaps, which give a lower bound on the symmetric difference of two sets.
   Only pairs that pass this filter are compared exactly.

Every pair in a bucket is therefore compared, already connected, or provably below the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from fluvane.llm.common.components import connected_components
from fluvane.llm.common.frames import (
    ROW_KEY,
    nest_columns,
    join_salted,
    join_skewed,
    alias_columns,
    row_key,
    unnest_columns,
)
from fluvane.llm.common.scratch import Materializer, scratch_tables
from fluvane.llm.common.words import (
    LOWER_CASE,
    TokenizedTexts,
    mix_bits,
    shingle_hashes,
)
from fluvane.llm.common.workers import apply_text_udf
from fluvane.session import materialize

_SHINGLE_BATCH_SIZE = 256
_BUCKET_MEMBERS_PER_TASK = 256
_BITMAP_WORDS = 32


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures from two permutations of `2 ** universe_bits` values (Li and Li, 2022).

    The first permutation is applied to the set once. Coordinate k is the set's minimum under the
    second, circularly shifted by k. Two sets with similarity J share no band with probability about
    `(1 - J ** rows) ** bands`: by default one in eight million at 0.8, and lower for higher J.
    """

    bands: int = 40
    rows: int = 5
    universe_bits: int = 20
    seed: int = 0

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the signature, of length `bands * rows`, for a set of 64-bit shingle hashes."""
        initial_perm, shifted_perms = _build_permutations(self)
        values = initial_perm[shingles >> np.uint64(64 - self.universe_bits)]
        minima = np.full(self.bands * self.rows, 1 << self.universe_bits, np.uint32)
        for i in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                shifted_perms[values[i : i + _SHINGLE_BATCH_SIZE]].min(0),
                out=minima,
            )
        return minima

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one LSH bucket per set and band, hashed from the band's index and coordinates."""
        signatures = np.stack([self.signature(shingles) for shingles in shingle_sets])
        hashes = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            hashes = mix_bits(mix_bits(hashes) + signatures[:, row :: self.rows])
        return hashes.view(np.int64)


@lru_cache(maxsize=2)
def _build_permutations(scheme: CirculantMinHash) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view of the second whose column k is shifted by k."""
    rng = np.random.default_rng(scheme.seed)
    size = 1 << scheme.universe_bits
    num_hashes = scheme.bands * scheme.rows
    initial, circulant = (rng.permutation(size).astype(np.uint32) for _ in range(2))
    return initial, sliding_window_view(
        np.resize(circulant, size + num_hashes - 1), num_hashes
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to every document.

    Each document is represented by its set of shingles of `shingle_words` words, or by its whole
    word sequence if that is shorter. Text is split on ASCII whitespace and A-Z is lowercased.
    Documents are linked if the Jaccard similarity of their sets is at least `threshold`.
    `component_id` is the smallest `doc_id` in the connected component, and `kept` marks the rows
    with that id.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows get
    identical results, and sharing an id alone does not link rows. Null ids sort last, so
    `component_id` is null only if every id in the component is null.
    """
    groups = _compute_duplicate_groups(docs, shingle_words, threshold, minhash)
    return unnest_columns(
        nest_columns(docs, **row_key()).join(groups, ROW_KEY, "left"),
        n_shingles=coalesce("size", lit(0)),
        component_id=_component_id(),
        kept=_component_id().eqNullSafe(col("row.doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Keep one row per `group_near_duplicates` component, even if several rows share its id.

    Texts without words are all retained, except for duplicate rows.
    """
    groups = _compute_duplicate_groups(docs, shingle_words, threshold, minhash)
    rows = nest_columns(docs, **row_key()).join(groups, ROW_KEY, "left")
    is_canonical_text = coalesce("is_first", lit(True))
    canonical_rows = rows.filter(
        is_canonical_text & _component_id().eqNullSafe(col("row.doc_id"))
    )
    return unnest_columns(canonical_rows.dropDuplicates(ROW_KEY))


def _component_id() -> Column:
    return coalesce("component_id", col("row.doc_id"))


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, threshold: float, minhash: CirculantMinHash
) -> DataFrame:
    """Return the `_label_components` labels by row key, for rows with at least one word."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def sketch_texts(texts: pa.Array) -> tuple:
        shingle_sets = _hash_shingle_sets(texts, shingle_words)
        return [len(shingles) for shingles in shingle_sets], list(
            minhash.buckets(shingle_sets)
        )

    text = col("text").cast("binary")
    rows = docs.select("doc_id", *alias_columns(row_key()), text.alias("text"))
    sketched = apply_text_udf(rows, sketch_texts, "size long, buckets array<long>")
    digest = unhex(sha2("text", 256)).alias("digest")
    with scratch_tables(docs.sparkSession) as persist:
        sketches = persist(
            sketched.select("doc_id", *ROW_KEY, digest, "found.*")
        ).filter("size > 0")
        nodes = persist(
            sketches.groupBy("digest")
            .agg(
                count("*").alias("copies"),
                *(F.min(name).alias(name) for name in ("doc_id", *ROW_KEY, "size")),
                first("buckets").alias("buckets"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        members = _find_bucket_members(nodes, persist)
        candidates = nodes.join(members.select("node").distinct(), "node", "left_semi")
        texts = persist(
            rows.join(candidates, ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .select("node", "text")
        )
        matcher = _BucketMatcher(
            texts, shingle_words, Fraction(str(threshold)), persist
        )
        labels = persist(_label_components(nodes, matcher.components(members)))
        row_labels = join_skewed(
            sketches.select(*ROW_KEY, "digest"), labels, "digest", "copies"
        )
        return materialize(row_labels.drop("digest", "copies").distinct())


def _hash_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text."""
    words = TokenizedTexts.of(texts, LOWER_CASE)
    shingles = shingle_hashes(words.hashes, shingle_words)
    shingle_sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                shingle_hashes(words.hashes[start:end], max(end - start, 1))[:1]
            )
        else:
            ordered = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(
                ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
            )
    return shingle_sets


def _build_xor_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a set's XOR bitmap. Hamming distance is a lower bound on symmetric difference size."""
    num_bits = 64 * _BITMAP_WORDS
    parities = (
        np.bincount(
            (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
        )
        % 2
    )
    return np.packbits(parities).view(np.int64)


def _exact_shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.translate(LOWER_CASE).split()
    return set(zip(*(words[offset:] for offset in range(shingle_words)))) or {
        tuple(words)
    }


def _find_bucket_members(nodes: DataFrame, persist: Materializer) -> DataFrame:
    """Return `(bucket, node, members)` for buckets with more than one member."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    sizes = persist(
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return persist(join_skewed(entries, sizes, "bucket", "members"))


def _label_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each distinct text with its `component_id`; `is_first` marks the canonical text."""
    rooted = _with_root(
        nodes.select("node", "doc_id", "body", "digest", "copies", "size"), roots
    )
    min_key = F.min(struct(isnull("doc_id"), "doc_id", "body"))
    components = rooted.groupBy("root").agg(
        min_key.alias("first"), count("*").alias("nodes")
    )
    return join_skewed(rooted, components, "root", "nodes").selectExpr(
        "digest",
        "copies",
        "size",
        "first.doc_id AS component_id",
        "first.body = body AS is_first",
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


@dataclass(frozen=True)
class _BucketMatcher:
    """Finds near-duplicate pairs within LSH buckets, given the `(node, text)` of their members."""

    texts: DataFrame
    shingle_words: int
    threshold: Fraction
    keep: Materializer

    def components(self, members: DataFrame) -> DataFrame:
        """Return `(node, root)` for nodes connected, directly or transitively, to a smaller one."""
        roots = connected_components(
            self._confirmed(self._pivot_pairs(members)), self.keep
        )
        unresolved = self._in_mixed_buckets(self.keep(_with_root(members, roots)))
        if unresolved.isEmpty():
            return roots
        edges = self._confirmed(self._possible_pairs(unresolved))
        return connected_components(edges.union(roots), self.keep)

    def _pivot_pairs(self, members: DataFrame) -> DataFrame:
        """Pair each member with its bucket's pivot, the member with the largest total bucket size.

        This is the most representative text of a group, so it is the pivot in most bands and the
        most likely to match the other members.
        """
        weights = members.groupBy("node").agg(F.sum("members").alias("weight"))
        pivot = F.max(struct("weight", "node"))["node"]
        pivots = self.keep(
            members.join(weights, "node")
            .groupBy("bucket", "members")
            .agg(pivot.alias("other"))
        )
        pairs = join_skewed(members.drop("members"), pivots, "bucket", "members")
        return pairs.filter("node != other")

    def _in_mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span more than one component."""
        mixed_buckets = (
            members.groupBy("bucket", "members")
            .agg((F.min("root") != F.max("root")).alias("mixed"))
            .filter("mixed")
        )
        mixed_members = join_skewed(
            members.drop("members"), mixed_buckets, "bucket", "members"
        )
        return self.keep(mixed_members.select("bucket", "node", "root"))

    def _reaches(self, unresolved: DataFrame) -> DataFrame:
        """Compute each node's `size`, `bitmap` and `reach` (max size of a cross-component match).

        At threshold t, a match needs an overlap of at least t / (1 + t) of the two set sizes
        combined. A node's overlap with any one node in another component is at most its overlap
        with all of them. Hash collisions can only loosen the bound.
        """
        shingle_words = self.shingle_words

        def hash_shingles(texts: pa.Array) -> tuple:
            sets = _hash_shingle_sets(texts, shingle_words)
            return [hashes.view(np.int64) for hashes in sets], list(
                map(_build_xor_bitmap, sets)
            )

        nodes = unresolved.select("node", "root").distinct().join(self.texts, "node")
        hashed = apply_text_udf(
            nodes, hash_shingles, "shingles array<long>, bitmap array<long>"
        )
        shingle_sets = self.keep(hashed.select("node", "root", "found.*"))
        shingles = shingle_sets.select(
            "node",
            "root",
            F.size("shingles").alias("size"),
            explode("shingles").alias("shingle"),
        )
        cross_component_shingles = self.keep(
            shingles.groupBy("shingle")
            .agg(
                count("*").alias("nodes"),
                (F.min("root") != F.max("root")).alias("crosses"),
            )
            .filter("crosses")
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_size = expr(
            f"count(*) * {numerator + denominator} DIV {numerator} - size"
        )
        return (
            join_skewed(shingles, cross_component_shingles, "shingle", "nodes")
            .groupBy("node", "size")
            .agg(max_match_size.alias("reach"))
            .filter(col("reach") * denominator >= col("size").cast("long") * numerator)
            .join(shingle_sets.select("node", "bitmap"), "node")
        )

    def _possible_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Return each bucket's cross-component pairs that pass the size and bitmap filters.

        Members of the bucket's largest component are paired only with members of other components.
        Large buckets are salted across tasks, and only members outside the largest component are
        replicated to every salt.
        """
        candidates = self.keep(unresolved.join(self._reaches(unresolved), "node"))
        bucket_stats = candidates.groupBy("bucket", "root").agg(
            count("*").alias("members"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        bucket_stats = bucket_stats.groupBy("bucket").agg(
            F.max(struct("members", "root"))["root"].alias("largest"),
            ceil(F.sum("members") / _BUCKET_MEMBERS_PER_TASK).alias("parts"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
        )
        eligible = join_skewed(candidates, bucket_stats, "bucket", "parts")
        eligible = self.keep(
            eligible.filter("reach >= least_size AND size <= most_reach")
        )
        all_salts = explode(sequence(lit(0).cast("long"), col("parts") - 1))
        replicated = (
            eligible.filter("root != largest").withColumn("part", all_salts).alias("a")
        )
        salted = eligible.withColumn("part", pmod(xxhash64("node"), "parts")).alias("b")
        numerator, denominator = self.threshold.as_integer_ratio()
        bit_counts = (
            f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_WORDS)
        )
        hamming_distance = expr(" + ".join(bit_counts)).cast("long")
        size_sum = expr("a.size + b.size").cast("long")
        return (
            replicated.join(salted, ["bucket", "part"])
            .filter("a.root < b.root OR b.root = b.largest")
            .filter("a.size <= b.reach AND b.size <= a.reach")
            .filter(
                hamming_distance * (denominator + numerator)
                <= size_sum * (denominator - numerator)
            )
            .selectExpr("a.node", "b.node AS other")
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the `(node, other)` pairs whose exact Jaccard similarity meets the threshold."""
        shingle_words = self.shingle_words
        threshold = self.threshold

        def verify_pairs(texts: pa.Array, others: pa.Array) -> tuple:
            to_set = lru_cache(maxsize=8)(
                lambda text: _exact_shingle_set(text, shingle_words)
            )
            matches = []
            for left, right in zip(
                map(to_set, texts.to_pylist()), map(to_set, others.to_pylist())
            ):
                overlap = len(left & right)
                matches.append(
                    overlap >= threshold * (len(left) + len(right) - overlap)
                )
            return (matches,)

        pairs = self.keep(pairs.select("node", "other").distinct())
        other_texts = self.texts.toDF("other", "other_text")
        text_pairs = join_salted(pairs, other_texts, "other", "node").join(
            self.texts, "node"
        )
        compared = apply_text_udf(
            text_pairs, verify_pairs, "linked boolean", "other_text"
        )
        return compared.filter("found.linked").select("node", "other")
