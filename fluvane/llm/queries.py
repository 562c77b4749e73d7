"""Queries that run each corpus operator on a full table and return a compact report.

The operators return texts, spans and token ids. The reports replace these with digests so that
two runs can be compared without keeping a copy of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from fluvane.llm.common.frames import sample_labelled_texts
from fluvane.llm.common.scratch import shuffle_cleanup_enabled
from fluvane.llm.corpus import default_tokenizer, read_corpus_table, read_repartitioned
from fluvane.llm.decontamination import mark_contamination
from fluvane.llm.extraction import extract_main_text
from fluvane.llm.languages import fit_language_identifier, identify_languages
from fluvane.llm.near_duplicates import group_near_duplicates
from fluvane.llm.packing import tokenize_and_split, estimate_piece_count, pack_pieces
from fluvane.llm.quality import fit_quality, score_quality
from fluvane.llm.sharding import interleave_sources
from fluvane.llm.substrings import remove_repeated_spans
from fluvane.llm.toxicity import fit_toxicity, score_toxicity
from fluvane.llm.urls import build_keyword_blocklist, classify_urls

# Static allow and block rules that override the blocklist.
URL_RULES = """
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    AS rules (verdict, host, path)
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 35+ words and report word counts and a digest of what remains."""
    docs = remove_repeated_spans(
        read_repartitioned(spark, data_dir, "documents"), min_words=35
    )
    # Match only whitespace that is not already a single space.
    normalized = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    kept_sha256 = sha2(trim(normalized), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_words", "n_removed", kept_sha256)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_repartitioned(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    identifier = fit_language_identifier(docs.filter(~col("held_out")))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "by_consensus")


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight equally sized shards, stratified by source."""
    content = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return interleave_sources(docs, 8, identity=["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the number of items matched."""
    docs = read_repartitioned(spark, data_dir, "documents")
    marked = mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), 13
    )
    return marked.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_repartitioned(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = (
        read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic").dropna()
    )
    model = fit_toxicity(sample_labelled_texts(docs, labels.filter(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("toxic_clauses").alias("n_clauses"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and flags, using all documents labelled good as the trusted set."""
    docs = read_repartitioned(spark, data_dir, "documents")
    trusted_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    # Labels grow with the corpus, so they are not broadcast. A hash join avoids sorting the texts.
    trusted = docs.join(trusted_ids.hint("shuffle_hash"), "doc_id", "left_semi")
    with shuffle_cleanup_enabled(spark):
        model = fit_quality(docs, trusted)
    scored = score_quality(docs, model)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.8 over four-word shingles."""
    grouped = group_near_duplicates(
        read_repartitioned(spark, data_dir, "documents"), shingle_words=4
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by `URL_RULES`, falling back to a hostname keyword blocklist."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, spark.sql(URL_RULES), build_keyword_blocklist(pages)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and report each piece's position."""
    docs = read_repartitioned(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, default_tokenizer())
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed, estimate_piece_count(docs))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
