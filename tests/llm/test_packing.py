"""Tests for tokenization against the tokenizers library, and packing correctness and efficiency."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hourloom.llm.packing import (
    pack_chunks,
    assemble_sequences,
    pack_sum_of_squares,
    tokenize_and_chunk,
)
from hourloom.llm.queries import packed_documents, read_corpus_table
from hourloom.llm.tokens import Encoder
from hourloom.llm.vocabularies import TOKEN_DTYPE, get_tokenizer_path
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import make_df, get_physical_plan, collect_tuples

WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def expected_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_DTYPE,
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def count_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_each_bin_assignment_minimizes_sum_of_squares():
    lengths = np.random.default_rng(0).integers(1, 21, 200)
    gaps = {}

    def compute_placement_cost(bin_id: int, length: int) -> int:
        updated_gaps = gaps | {bin_id: gaps.get(bin_id, 20) - length}
        return sum(n**2 for gap, n in Counter(updated_gaps.values()).items() if gap)

    for length, assigned_bin in zip(lengths, pack_sum_of_squares(lengths, 20)):
        candidate_bins = [
            len(gaps),
            *(bin_id for bin_id, gap in gaps.items() if gap >= length),
        ]
        best = min(
            (compute_placement_cost(bin_id, length), gaps.get(bin_id, 20))
            for bin_id in candidate_bins
        )
        assert (
            compute_placement_cost(assigned_bin, length),
            gaps.get(assigned_bin, 20),
        ) == best
        gaps[assigned_bin] = gaps.get(assigned_bin, 20) - length


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunks_match_reference_tokenization(spark, name):
    edge_case_text = "It's  ΟΔΟΣ İx \u0301e\u0301 a\x1cb\xa0c <|endoftext|>42 !'s\r\n🙂"
    rows = [
        (None, edge_case_text),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a " * 63),
        (5, "a " * 64),
    ]
    rows += [(6, "twice"), (6, "twice"), (7, generate_text(50_000, 1, "cc"))]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), get_tokenizer_path(name), end_id=1, capacity=64
    )
    assert collect_tuples(chunks_df) == expected_pieces(rows, name, 64)


def test_per_word_encoding_matches_full_text_encoding_on_random_input():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER_FILE))
    rng = Random(0)
    alphabet = [
        *map(chr, range(256)),
        *"     ''ssaeİΣ\u0301\u030c\u2003",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(30_000)]
    encoded = Encoder(tokenizer.to_str())(pa.array(texts)).to_pylist()
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded] == expected


def test_tokenizer_udf_is_evaluated_once(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, [(1, "a")]), get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=1
    )
    assert get_physical_plan(chunks_df).count(") ArrowEvalPython") == 1


def test_sharded_packing_preserves_rows_and_is_near_optimal(spark):
    lengths = np.random.default_rng(0).integers(1, 101, 2000).tolist() + [25] * 1000
    chunks_df = with_clashing_columns(make_df(spark, "length int", zip(lengths)))
    packed_df = pack_chunks(chunks_df, capacity=100, shard_rows=1000)
    assert collect_tuples(packed_df, "length", "row") == [
        (length, "own") for length in sorted(lengths)
    ]
    assert count_sequences(packed_df, 100) <= 1.02 * sum(lengths) / 100


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 rows"):
        pack_chunks(make_df(spark, "length int", [(5,), (length,)]), capacity=100)


def test_sequences_contain_chunks_at_assigned_offsets(spark):
    docs_df = documents(
        spark, [(seed, generate_text(seed, seed)) for seed in range(1, 30)]
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, get_tokenizer_path(WORD_TOKENIZER_FILE), 1, 32), 32
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_tuples(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_input(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), get_tokenizer_path(WORD_TOKENIZER_FILE), 1
    )
    assert collect_tuples(assemble_sequences(pack_chunks(chunks_df))) == []


def test_packed_documents_query_matches_reference_and_is_near_optimal(
    spark, sample_dir
):
    docs = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(docs, WORD_TOKENIZER_FILE, 4096)
    ]
    packed_df = packed_documents(spark, sample_dir)
    assert (
        collect_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        count_sequences(packed_df, 4096)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )
