"""Tests for each corpus pipeline stage, on synthetic data with low-quality and duplicate text."""

from string import ascii_letters

import pytest

import corpus_pipeline
from hourloom.session import materialize
from tests.llm.corpus import documents, replace_random_words, generate_text
from tests.support import make_df, collect_tuples

PASSAGE = generate_text(51, 1000)
CLEAN_DOCS = [
    (n, generate_text(120 + 3 * n, n, lang), lang)
    for n, lang in enumerate(["aa", "bb", "cc"] * 40)
]
JUNK_DOCS = [
    (200 + n, generate_text(120, 200 + n).replace(" ", " ### "), "aa")
    for n in range(40)
]
EDGE_CASE_DOCS = [
    (300, None, "aa"),
    (301, "", None),
    (302, CLEAN_DOCS[0][1], "aa"),
    (303, replace_random_words(CLEAN_DOCS[1][1], 1, 0), "bb"),
    (304, f"{generate_text(100, 304)}<{PASSAGE}", "aa"),
    (305, f"{PASSAGE}>{generate_text(100, 305)}", None),
    (306, generate_text(30_000, 306), "aa"),
    (None, generate_text(100, 307), "aa"),
    CLEAN_DOCS[2],
]


def write_corpus(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    docs_df = documents(spark, docs).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_stages_remove_junk_and_duplicates_and_preserve_clean_documents(
    spark, tmp_path
):
    labels = [(row[0], int(row in CLEAN_DOCS)) for row in CLEAN_DOCS + JUNK_DOCS]
    data_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + EDGE_CASE_DOCS, labels
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    _, high_quality_ids, known_language_ids, deduped_ids, trimmed_ids, packed_ids = (
        {doc_id for (doc_id,) in collect_tuples(df, "doc_id")} for df in results
    )
    clean_ids = {row[0] for row in CLEAN_DOCS}
    assert all(result.columns == results[0].columns for result in results[:-1])
    assert (
        high_quality_ids - {300, 301}
        == known_language_ids
        == clean_ids | {302, 303, 304, 305, 306, None}
    )
    assert deduped_ids == trimmed_ids == packed_ids == known_language_ids - {302, 303}
    expected_texts = [EDGE_CASE_DOCS[7][:2], *(row[:2] for row in CLEAN_DOCS)]
    expected_texts += [
        (304, f"{generate_text(100, 304)}<"),
        (305, f">{generate_text(100, 305)}"),
        EDGE_CASE_DOCS[6][:2],
    ]
    assert collect_tuples(results[4], "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected_texts
    ]


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    # Synthetic passages built from single letters and numbers.
    shortest_passage = " ".join(ascii_letters[:51])
    fifty_words = " ".join(map(str, range(50)))
    sixty_words = "\n".join(map(str, range(100, 160)))
    unique_passage = " ".join(map(str, range(200, 260)))
    cases = [
        (f"é {shortest_passage} one", "é  one"),
        (f"{shortest_passage} two <{PASSAGE}", " two <"),
        (f"{PASSAGE}> three", "> three"),
        (f"{sixty_words} four {sixty_words}", " four "),
        *(
            (text, text)
            for text in (
                f"five {fifty_words} six",
                f"seven {fifty_words} eight",
                unique_passage,
            )
        ),
    ]
    docs_df = documents(
        spark, enumerate([*(text for text, _ in cases), shortest_passage, None, ""])
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, "")
    assert collect_tuples(trimmed_df, "doc_id", "text") == list(
        enumerate(expected for _, expected in cases)
    )


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    docs_df = documents(spark, [(1, "word"), (2, "123"), (3, None)])
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


@pytest.mark.parametrize("docs, n_pieces", [([], 0), (CLEAN_DOCS[:1], 1)])
def test_handles_empty_or_single_document_corpus_without_labels(
    spark, tmp_path, docs, n_pieces
):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, docs, [])).count()
        == n_pieces
    )
