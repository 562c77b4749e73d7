"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function `(spark, docs, sf_dir) -> DataFrame`, where `sf_dir` is the data directory
containing `documents`, `labels` and `benchmark`. All but the last preserve their input columns.

Null and empty texts pass every filter and are packed as a single EOS token. Duplicate rows are
reduced to one. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from fluvane.llm.common.frames import (
    nest_columns,
    sample_labelled_texts,
    unnest_columns,
)
from fluvane.llm.common.scratch import scratch_tables
from fluvane.llm.corpus import default_tokenizer, read_corpus_table, read_repartitioned
from fluvane.llm.decontamination import mark_contamination
from fluvane.llm.near_duplicates import drop_near_duplicates
from fluvane.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    estimate_piece_count,
    pack_pieces,
)
from fluvane.llm.substrings import remove_repeated_spans
from fluvane.llm.toxicity import fit_toxicity, score_toxicity
from fluvane.session import build_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in `sf_dir` and drop rows predicted toxic."""
    labels = (
        read_corpus_table(spark, sf_dir, "labels").select("doc_id", "toxic").dropna()
    )
    model = fit_toxicity(
        sample_labelled_texts(read_corpus_table(spark, sf_dir, "documents"), labels)
    )
    return unnest_columns(
        score_toxicity(_nest_input_columns(docs), model).filter("predicted = 0")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep each lowest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 35 or more words, dropping documents that this leaves empty."""
    # The text is replaced later, so blank the nested copy to avoid shuffling it twice.
    nested_df = _nest_input_columns(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduped_df = remove_repeated_spans(nested_df, min_words=35)
    overrides = {"text": col("text")}
    if "n_chars" in docs.columns:
        char_count = length("text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = when(col("n_removed") > 0, char_count).otherwise(
            deduped_df["row.n_chars"]
        )
    return unnest_columns(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"), **overrides
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    flagged_df = mark_contamination(
        _nest_input_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unnest_columns(flagged_df.filter(~col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece: its token ids and position in a 2,048-token sequence."""
    return pack_pieces(
        tokenize_and_split(docs, default_tokenizer()), estimate_piece_count(docs)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, checkpointing to Parquet between stages."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a data folder, and write one row for each training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    options = parser.parse_args()
    pieces_df = run(build_session("corpus pipeline"), options.data)
    assemble_sequences(pieces_df).write.parquet(options.output)


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Expose `doc_id` and `text`, nesting all input columns so operators cannot overwrite them."""
    return nest_columns(docs, doc_id=col("doc_id"), text=col("text"))


if __name__ == "__main__":
    main()
