"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the SparkSession, the previous stage's output and the input data directory. Every
stage except the last preserves the input columns. An empty input produces an empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from hourloom.cli import as_command, main
from hourloom.llm.jaccard import drop_near_duplicates
from hourloom.llm.language import fit_languages
from hourloom.llm.packing import pack_chunks
from hourloom.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    train_quality_model,
    read_corpus_table,
)
from hourloom.llm.repeats import remove_repeats
from hourloom.session import materialize, workspace

MIN_QUALITY = 0.5
MIN_LANGUAGE_SCORE = 0.5
# A repeated passage is removed if it reaches either the byte or the word threshold.
MIN_REPEAT_BYTES = 250
MIN_REPEAT_WORDS = 51


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`.

    Null text is scored as an empty string. The threshold is inclusive, and duplicate rows are
    either all kept or all dropped.
    """
    return docs.filter(train_quality_model(spark, sf_dir).score("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that score below the threshold for every labelled corpus language.

    Text that is null or has no letters is dropped. The threshold is inclusive, and duplicate rows
    are either all kept or all dropped. If there are no `lang` labels to train on, every document
    containing a letter is kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Identical rows are reduced to one. Null and blank texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and recompute `n_chars`.

    Documents left with null or blank text are dropped, including any remaining long duplicate rows.
    """
    cleaned_docs = remove_repeats(docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)
    return cleaned_docs.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs and sequence position.

    Null text is treated as an empty string. Use `hourloom.llm.packing.assemble_sequences` to
    combine the result into one row per sequence.
    """
    return pack_chunks(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, writing intermediate results to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    sys.exit(main(commands={"run": as_command(run)}))
