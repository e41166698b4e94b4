"""Queries that apply the operators to a directory of input tables, stored as `<name>.parquet`.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, sha2, size

from hourloom.llm import transducer
from hourloom.llm.embedding_dedup import cosine_components
from hourloom.llm.jaccard import cluster_similar_documents
from hourloom.llm.language import fit_languages
from hourloom.llm.neighbours import find_nearest_neighbours
from hourloom.llm.packing import pack_chunks, tokenize_and_chunk
from hourloom.llm.piece_model import read_sentencepiece_model
from hourloom.llm.quality import RuleEnsemble, fit_quality
from hourloom.llm.repeats import to_utf8_bytes, remove_spans, with_repeats
from hourloom.llm.texts import text_or_empty
from hourloom.llm.vocabularies import get_tokenizer_path
from hourloom.llm.web.extraction import fit_extractor
from hourloom.llm.web.layouts import generate_synthetic_pages
from hourloom.sources.tables import table_path

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
PASSAGE_WORDS = 51


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out a fifth from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    prediction = fit_languages(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95 and its cluster representative."""
    return cosine_components(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = read_sentencepiece_model(
        get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    round_trip = transducer.round_trip("text", model)
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        size(round_trip["ids"]).cast("long").alias("n_tokens"),
        round_trip["ids"].alias("ids"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
        (round_trip["decoded"] == text_or_empty("text")).alias("round_trip"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using an extractor trained on the built-in layouts."""
    text = fit_extractor(generate_synthetic_pages(spark)).main_text("html")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding itself, of each vector with id divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, is_query=col("vec_id") % 100 == 0, k=10
    ).rows


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the document quality model, holding out a third of the labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    return fit_quality(read_corpus_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality and its label at a 0.5 threshold."""
    score = train_quality_model(spark, data_dir).score("text")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _total_span_bytes(spans_column: str) -> Column:
    return expr(
        f"aggregate({spans_column}, 0L, (n, span) -> n + span.end - span.start)"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal of repeated 400-byte substrings, with a hash of what remains.

    Repeated passages of over 50 words are retained if they are shorter than 400 bytes. `n_repeated`
    counts the bytes of those passages together with the removed bytes.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_repeats(docs, min_words=PASSAGE_WORDS).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        _total_span_bytes("repeats").alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(remove_spans(to_utf8_bytes("text"), col("repeats")), 256).alias(
            "kept_sha256"
        ),
        _total_span_bytes("passages").alias("n_repeated"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and cluster at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_similar_documents(read_corpus_table(spark, data_dir, "documents"))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit in a sequence, each with `ids` and their checksum."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 4096 tokens and return their positions."""
    chunks = tokenize_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)
