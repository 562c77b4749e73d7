"""Tests for token encoding, best-fit bin packing and the sequence packing round trip."""

import math
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fluvane.llm import queries
from fluvane.llm.corpus import default_tokenizer
from fluvane.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from fluvane.llm.tokens import TokenEncoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts, read_table_rows, values

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x85\x1c\x00",
    "  ",
    "'s",
    "'",
    "word",
    "É",
    "12",
    "?!",
    "’",
    "😀",
]


@cache
def encoders(name):
    path = Path(default_tokenizer()).with_name(name)
    return TokenEncoder(path.read_text("utf-8")), Tokenizer.from_file(str(path))


def encode_token_ids(text):
    return [
        *encoders("byte_bpe_50k.json")[1]
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


def assert_contiguous(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    ids, bounds = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 4))
def test_bin_selection_and_eviction_match_reference_best_fit(lengths, max_open_bins):
    packer = BestFitPacker(12, max_open_bins)
    open_bin_fills = []
    fill_by_bin = Counter()
    for length in lengths:
        best_fill = max(
            (fill for fill in open_bin_fills if fill + length <= 12), default=0
        )
        if best_fill:
            open_bin_fills.remove(best_fill)
        if best_fill + length < 12:
            if len(open_bin_fills) == max_open_bins:
                open_bin_fills.remove(max(open_bin_fills))
            open_bin_fills.append(best_fill + length)
        bin_id, offset = packer.place(length)
        assert offset == best_fill == fill_by_bin[bin_id]
        fill_by_bin[bin_id] += length


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_out_of_range_lengths(length):
    with pytest.raises(ValueError):
        BestFitPacker(12, 2).place(length)


def test_packing_round_trips_documents_regardless_of_partitioning(spark):
    rows = [(i, " ".join(prose(i, i % 50))) for i in range(300)]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "length")
    pieces_df = tokenize_and_split(
        docs_df, default_tokenizer(), capacity=64
    ).withColumnRenamed("start", "first")
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), 600, capacity=64, open_bins=4
    )
    packed_rows = collect_dicts(packed_df)
    assert_contiguous(packed_rows, 64)
    assert_conflicting_columns_preserved(packed_rows)

    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    restored = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda row: row["first"]):
        ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")
        restored[piece["doc_id"]] += ids[piece["offset"] :][: piece["length"]].tolist()
    assert restored == {doc_id: encode_token_ids(text) for doc_id, text in rows}

    repacked_df = pack_pieces(pieces_df.repartition(5), 600, capacity=64, open_bins=4)
    assert values(repacked_df) == values(packed_df, *repacked_df.columns)


def test_packing_is_near_optimal_on_sample_and_edge_case_documents(
    spark, medium_dir, tmp_path
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(medium_dir, "documents")
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        (-1, " a" * 2047),
        (-2, " a" * 2048),
        (-3, "long " * 100_000),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(encode_token_ids(text), "<u4")
        starts = [0, *reversed(range(len(ids) - 2048, 0, -2048))]
        for piece_index, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected[
                doc_id,
                piece_index,
                start,
                len(piece_tokens),
                crc32(piece_tokens.tobytes()),
            ] += 1

    actual = collect_dicts(
        queries.packed_pieces(spark, write_corpus(tmp_path, documents=rows))
    )
    assert Counter(tuple(row.values())[:5] for row in actual) == expected
    min_sequences = math.ceil(sum(row["length"] for row in actual) / 2048)
    assert assert_contiguous(actual, 2048) <= 1.01 * min_sequences
