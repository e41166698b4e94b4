"""Tests for the n-gram Jaccard similarity join against a brute-force pairwise comparison."""

import pytest

from hourloom.llm import jaccard
from hourloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_similar_documents,
)
from hourloom.llm.queries import read_corpus_table, similar_documents
from tests.llm.corpus import (
    brute_force_components,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import collect_tuples


def brute_force_clusters(
    texts: list[str], words: int = 5, threshold: float = 0.8
) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))}
        for w in tokenized
    ]

    def jaccard_similarity(a: set, b: set) -> float:
        return (n_common := len(a & b)) / (len(a) + len(b) - n_common)

    def is_similar(a: set, b: set) -> bool:
        return (
            threshold <= len(a) / len(b) <= 1 / threshold
            and jaccard_similarity(a, b) >= threshold
        )

    return brute_force_components(
        [[is_similar(a, b) for b in shingle_sets] for a in shingle_sets]
    )


def found(spark, texts, config=SimilarityConfig()):
    clusters_df = cluster_similar_documents(documents(spark, enumerate(texts)), config)
    return collect_tuples(clusters_df, "doc_id", "n_links", "class_id")


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1, 0.5)]
)
def test_banding_meets_recall_target_with_fewest_bands(threshold, recall):
    bands, rows = SimilarityConfig(threshold=threshold, recall=recall).banding()
    assert bands * rows <= 128
    assert (
        1 - (1 - threshold**rows) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows) ** bands
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(threshold=0.01, max_hashes=8).banding()


def test_links_are_counted_once_when_cluster_spans_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_SHARE", 9)
    chain = [generate_text(150, 1)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], 2, step))
    variants = [
        replace_random_words(generate_text(150, 2), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    texts = (
        chain[::-1]
        + variants
        + variants[:5] * 3
        + [generate_text(80, seed) for seed in range(3, 30)]
    )
    expected = brute_force_clusters(texts)
    assert found(spark, texts) == expected
    deduplicated_df = drop_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_tuples(deduplicated_df, "doc_id") == sorted(
        {(min_id,) for _, _, min_id in expected}
    )


def test_pruning_large_buckets_with_shared_passage_preserves_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "DOCUMENTS_PER_SHARE", 2)
    texts = [
        generate_text(104, 0),
        *(
            f"{generate_text(104, 0)} {generate_text(seed % 45, seed)}"
            for seed in range(1, 90)
        ),
    ]
    assert found(spark, texts) == brute_force_clusters(texts)


def test_jaccard_threshold_is_inclusive(spark):
    texts = [" ".join(f"w{n}" for n in range(length)) for length in (104, 84, 67)]
    assert found(spark, texts) == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]


def test_long_texts_are_compared_without_truncation(spark):
    base_text = generate_text(60_000, 1)
    texts = [
        base_text,
        replace_random_words(base_text, 40, 1),
        f"{base_text} {generate_text(30_000, 2)}",
    ]
    assert found(spark, texts) == [(0, 1, 0), (1, 1, 0), (2, 0, 2)]


EDGE_CASE_DOCS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, "Two words"),
    (6, "two\tWORDS "),
    (7, generate_text(50, 1)),
    (7, generate_text(50, 1)),
    (7, generate_text(50, 2)),
    (None, generate_text(50, 1)),
    (None, generate_text(50, 3)),
]


def test_handles_null_blank_short_and_duplicate_rows(spark):
    assert collect_tuples(
        cluster_similar_documents(documents(spark, EDGE_CASE_DOCS))
    ) == [
        (None, None, 0, True),
        (None, 7, 2, False),
        *((doc_id, doc_id, 0, True) for doc_id in range(1, 5)),
        (5, 5, 1, True),
        (6, 5, 1, False),
        (7, 7, 0, True),
        (7, 7, 2, True),
        (7, 7, 2, True),
    ]


def test_deduplication_keeps_one_document_per_cluster_and_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "key") == [
        (n, "own") for n in (None, 1, 2, 3, 4, 5, 7, 7)
    ]


def test_empty_input(spark):
    assert found(spark, []) == []


def test_similar_documents_query_matches_brute_force(spark, sample_dir):
    docs = collect_tuples(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    result = collect_tuples(
        similar_documents(spark, sample_dir), "doc_id", "n_links", "class_id"
    )
    assert result == brute_force_clusters([text for _, text in docs])
