"""Tests for the SentencePiece transducer: round trips and parity with the sentencepiece library."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from hourloom.errors import MissingInputError
from hourloom.llm.piece_model import read_sentencepiece_model
from hourloom.llm.queries import document_pieces, read_corpus_table
from hourloom.llm.transducer import Transducer, decode, encode
from hourloom.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import documents, generate_text
from tests.support import make_df, collect_tuples

# Serialized protobuf fields appended to a model file override its existing settings.
UNIGRAM_SPEC = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_SPEC = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX_SPEC = b"\x1a\x02\x18\x00"
CHARACTER_MAP_SPEC = b"\x1a\x03\x12\x01\x00"
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a  b ",
    " " * 77 + "x",
    "\t\r\n\x00",
    "<s> <0x41>",
    "𓀀é漢🙂",
    "-" * 333,
    "e\u0301",
]


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("piece_bpe_32k.model")


def variant(path: str, output_dir: Path, overrides: bytes) -> str:
    (output_dir / "variant.model").write_bytes(Path(path).read_bytes() + overrides)
    return str(output_dir / "variant.model")


@pytest.mark.parametrize(
    "change", [b"", REMOVE_EXTRA_WHITESPACE_SPEC, NO_DUMMY_PREFIX_SPEC]
)
def test_shortest_path_encoding_matches_sentencepiece_bpe(path, tmp_path, change):
    path = variant(path, tmp_path, change)
    model = read_sentencepiece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    transducer, rng = Transducer(model), Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(model.pieces, k=6)) for _ in range(3000)
    ]
    assert [ids.tolist() for ids in transducer(pa.array(texts))] == reference.encode(
        texts
    )

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(strategies.text() | strategies.text(" ▁aeinrst.\n"))
    def assert_matches_reference(text):
        assert transducer(pa.array([text]))[0].tolist() == reference.encode(text)

    assert_matches_reference()


def test_unigram_model_selects_highest_scoring_segmentation(path, tmp_path):
    path = variant(path, tmp_path, UNIGRAM_SPEC + NO_DUMMY_PREFIX_SPEC)
    words = generate_text(2000, 1, "bb").split() + ["a𓀀b"]
    encoded = [
        ids.tolist()
        for ids in Transducer(read_sentencepiece_model(path))(pa.array(words))
    ]
    assert encoded == SentencePieceProcessor(model_file=path).encode(words)


def test_rejects_missing_file_and_unsupported_model(path, tmp_path):
    with pytest.raises(MissingInputError):
        get_tokenizer_path("absent.model", str(tmp_path))
    with pytest.raises(ValueError, match="character map"):
        read_sentencepiece_model(variant(path, tmp_path, CHARACTER_MAP_SPEC))


def test_edge_case_and_long_texts_round_trip(spark, path):
    model = read_sentencepiece_model(path)
    reference = SentencePieceProcessor(model_file=path)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        None,
        generate_text(200_000, 1, "cc"),
        "ab" * 100_000,
    ]
    ids = encode("text", model)
    result_df = documents(spark, enumerate(texts)).select(
        "doc_id", ids, decode(ids, model)
    )
    assert collect_tuples(result_df) == [
        (n, reference.encode(t or ""), t or "") for n, t in enumerate(texts)
    ]
    assert collect_tuples(documents(spark, []).select(decode(ids, model))) == []


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, path):
    reference = SentencePieceProcessor(model_file=path)
    rng = Random(0)
    id_lists = [
        rng.choices([0, 1, 2, *range(3, 400)], k=rng.randint(0, 6)) for _ in range(500)
    ]
    df = make_df(
        spark,
        "n long, ids array<int>",
        enumerate([*id_lists, None, [None, -1, 32_000]]),
    )
    decoded = [
        text
        for _, text in collect_tuples(
            df.select("n", decode("ids", read_sentencepiece_model(path)))
        )
    ]
    assert decoded == [*map(reference.decode, id_lists), "", " ⁇ " * 3]


def test_document_pieces_query_matches_sentencepiece(spark, sample_dir, path):
    docs = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    reference = SentencePieceProcessor(model_file=path)
    result = collect_tuples(
        document_pieces(spark, sample_dir), "doc_id", "ids", "round_trip"
    )
    assert result == [(doc_id, reference.encode(text), True) for doc_id, text in docs]
