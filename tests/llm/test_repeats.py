"""Tests for suffix array ordering and repeated-passage detection against brute-force results."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from hourloom.llm import suffix_array as suffix_arrays
from hourloom.llm.queries import read_corpus_table, repeated_passages
from hourloom.llm.repeats import remove_repeats, with_repeats
from hourloom.session import workspace
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import make_df, collect_tuples


def brute_force_spans(
    texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(t[pos : pos + min_bytes]) for pos in range(len(t) - min_bytes + 1)]
        for t in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    all_spans = []
    for doc_windows in windows:
        all_spans.append(spans := [])
        for pos in (
            pos for pos, window in enumerate(doc_windows) if counts[window] > 1
        ):
            start = spans.pop()[0] if spans and spans[-1][1] >= pos else pos
            spans.append((start, pos + min_bytes))
    return all_spans


def brute_force_spans_with_words(
    texts: list[str | None], min_bytes: int, min_words: int
) -> list[list[tuple[int, int]]]:
    passages = []
    for text in ((text or "").encode() for text in texts):
        words = list(re.finditer(rb"\S+", text))
        bounds = [
            (first.start(), last.end())
            for first, last in zip(words, words[min_words - 1 :])
        ]
        passages.append({(start, end): hash(text[start:end]) for start, end in bounds})
    counts = Counter(
        passage for span_hashes in passages for passage in span_hashes.values()
    )
    all_spans = []
    for span_hashes, byte_spans in zip(passages, brute_force_spans(texts, min_bytes)):
        all_spans.append(spans := [])
        for start, end in sorted(
            byte_spans + [span for span in span_hashes if counts[span_hashes[span]] > 1]
        ):
            start, prev_end = (
                spans.pop() if spans and spans[-1][1] >= start else (start, end)
            )
            spans.append((start, max(prev_end, end)))
    return all_spans


def found(
    spark, texts: list[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    repeats_df = with_repeats(documents(spark, enumerate(texts)), min_bytes).select(
        "doc_id", "repeats"
    )
    return [list(map(tuple, row.repeats)) for row in sorted(repeats_df.collect())]


@pytest.mark.parametrize("depth", [3, 7, 81])
def test_suffix_array_sorts_all_suffixes_up_to_depth(spark, depth):
    rng = Random(depth)
    strings = [rng.choices([-1, 0, 2**62], [1, 6, 1], k=length) for length in range(45)]
    strings += [[7] * 70, [7] * 71, [1, 2] * 30, strings[-1]]
    df = make_df(spark, "string long, symbols array<long>", enumerate(strings))
    with workspace(spark) as store:
        suffixes = collect_tuples(
            suffix_arrays.build_suffix_array(df, depth, store), "place", "string", "at"
        )
    prefixes = [strings[string_id][pos : pos + depth] for _, string_id, pos in suffixes]
    assert [rank for rank, _, _ in suffixes] == list(range(sum(map(len, strings))))
    assert len({row[1:] for row in suffixes}) == len(suffixes) and prefixes == sorted(
        prefixes
    )


@pytest.mark.parametrize("length", [20, 57, 400])
def test_repeat_spans_match_brute_force_across_lengths_and_alignments(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_arrays, "SUFFIXES_PER_BLOCK", 5)
    rng = Random(length)
    source = generate_text(12 * length, 0, "cc")

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 3, length)]

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(0, 5))) for _ in range(150)
    ]
    texts += [
        replace_random_words(generate_text(length, 1), 3, seed) for seed in range(10)
    ]
    texts += ["a" * length, "b" * (length + 1), "xyz " * length, None]
    texts += ["".join(rng.choices("01", [length, 5], k=8 * length)) for _ in range(5)]
    expected = brute_force_spans(texts, length)
    assert (
        found(spark, texts, length) == expected and 30 < sum(map(bool, expected)) < 160
    )


def test_repeats_respect_min_length_and_document_boundaries(spark):
    at_threshold = generate_text(200, 1)[:400]
    below_threshold = generate_text(200, 2)[:399]
    split_text = generate_text(200, 3)[:500]
    texts = [
        f"<{at_threshold}>",
        f"[[{at_threshold}]]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        split_text,
        split_text[:250],
    ]
    assert found(spark, [*texts, split_text[250:]], 400) == [
        [(1, 401)],
        [(2, 402)],
        [],
        [],
        [],
        [],
        [],
    ]


def test_detects_frequent_passage_including_at_end_of_long_document(spark):
    passage = generate_text(90, 0)
    texts = [
        f"{generate_text(30, seed)}{passage}{generate_text(9, -seed)}"
        for seed in range(1, 300)
    ]
    texts.append(generate_text(200_000, 0, "bb") + passage)
    assert found(spark, texts, 400) == brute_force_spans(texts, 400)


def test_remove_repeats_preserves_rows_columns_and_utf8_boundaries(spark):
    passage = generate_text(100, 1)
    duplicate_text = generate_text(100, 2)
    # The multi-byte characters adjacent to the passage differ only in their outermost UTF-8 byte.
    rows = [
        (1, f"aé{passage}éb"),
        (None, f"cũ{passage}èd"),
        (1, None),
        (2, ""),
        *[(3, duplicate_text)] * 2,
    ]
    docs_df = documents(spark, rows)
    result_df = remove_repeats(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_tuples(result_df, "doc_id", "text", "spans") == [
        (*row, "own")
        for row in [(None, "cd"), (1, None), (1, "ab"), (2, ""), (3, ""), (3, "")]
    ]


def test_empty_input(spark):
    assert found(spark, [], 400) == []


@pytest.mark.parametrize("length, n_words", [(400, 51), (57, 9)])
def test_min_words_adds_passage_spans_alongside_repeat_spans(spark, length, n_words):
    rng = Random(length)
    source = generate_text(120 * n_words, 0).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randint(n_words - 2, 2 * n_words)])

    texts = [
        "\n".join(sample_excerpt() for _ in range(rng.randint(0, 3)))
        for _ in range(100)
    ]
    texts += [
        replace_random_words(generate_text(5 * n_words, 1, "cc"), 3, seed)
        for seed in range(10)
    ]
    texts += [
        "a " * n_words,
        "b " * (n_words + 1),
        "x y\tz " * n_words,
        None,
        *texts[:5],
    ]
    texts += [
        " ".join(rng.choices("01", [n_words, 3], k=4 * n_words)) for _ in range(5)
    ]
    expected = list(
        zip(
            brute_force_spans(texts, length),
            brute_force_spans_with_words(texts, length, n_words),
        )
    )
    repeats_df = with_repeats(
        documents(spark, enumerate(texts)), length, min_words=n_words
    )
    rows = sorted(repeats_df.select("doc_id", "repeats", "passages").collect())
    assert [row[1:] for row in rows] == expected
    assert sum(repeats != passages for repeats, passages in expected) > 10


def test_repeated_passages_query_counts_short_51_word_repeat_without_removing_it(
    spark, tmp_path
):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{i}" for i in range(n)) for letter, n in zip("ab", (51, 50))
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold}",
        f"four {below_threshold} five",
        f"six {below_threshold}",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = repeated_passages(spark, str(tmp_path))
    assert collect_tuples(result_df, "doc_id", "n_removed", "n_repeated") == [
        (doc_id, 0, len(at_threshold) if doc_id < 2 else 0) for doc_id in range(5)
    ]


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    docs = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    texts, expected = [text for _, text in docs], []
    passage_spans = brute_force_spans_with_words(texts, 400, 51)
    for (doc_id, text), spans, passages in zip(
        docs, brute_force_spans(texts, 400), passage_spans
    ):
        deduplicated = bytearray(original := text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        counts = len(original), len(original) - len(deduplicated), len(spans)
        n_repeated = sum(end - start for start, end in passages)
        expected.append((doc_id, *counts, sha256(deduplicated).hexdigest(), n_repeated))
    assert collect_tuples(repeated_passages(spark, sample_dir)) == expected
