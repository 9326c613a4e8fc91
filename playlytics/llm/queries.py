"""Queries that run each corpus operator with production settings over a directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    trim,
)

from playlytics.llm.classify.language import fit_language_model, identify_language
from playlytics.llm.classify.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from playlytics.llm.dedup.embeddings import embedding_classes
from playlytics.llm.dedup.near_copies import SimilarityConfig, near_duplicate_classes
from playlytics.llm.dedup.passages import remove_repeated_passages
from playlytics.llm.html.extraction import extract_main_text
from playlytics.llm.mixing import MixPlan, cyclic_weights, plan_mix
from playlytics.llm.quality import evaluate_quality
from playlytics.llm.tables import read_table, read_texts
from playlytics.llm.tokens import bpe
from playlytics.llm.tokens.counting import count_tokens
from playlytics.llm.tokens.vocabularies import vocabulary_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning hashes of the token ids and decoded text."""
    tokenizer_path = vocabulary_path(WORD_VOCABULARY)
    decoded = bpe.encode_and_decode(read_texts(spark, data_dir), tokenizer_path)
    return decoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(" ", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counted = count_tokens(
        read_texts(spark, data_dir), vocabulary_path(PIECE_VOCABULARY)
    )
    return counted.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result with the underlying counts and metrics."""
    vocabularies = [
        vocabulary_path(PIECE_VOCABULARY),
        vocabulary_path(MULTILINGUAL_VOCABULARY),
    ]
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metric_cols = ["chars_per_token", "byte_fallback_share", "token_entropy"]
    reasons = array_join("rejected_for", ",").alias("rejected_for")
    evaluated = evaluate_quality(read_texts(spark, data_dir), vocabularies)
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *metric_cols, reasons
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    held_out = _in_fold(2, of=4)
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_language(read_texts(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    scored = score_toxicity(
        read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out third."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and are linked by cosine similarity of 0.93 or more."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 80% of their word bigrams."""
    return near_duplicate_classes(
        read_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of what remains."""
    cleaned = remove_repeated_passages(read_texts(spark, data_dir))
    text = coalesce("text", lit(""))
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    normalized = trim(regexp_replace(text, "  +", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    planned = training_mix(read_texts(spark, data_dir)).documents
    return planned.select("doc_id", "size", "source_size", "target", "taken", "source")


def training_mix(documents: DataFrame) -> MixPlan:
    """Plan a 1.5-epoch mix with cyclic source weights 5, 2, 1 and at most 2 epochs per source."""
    return plan_mix(documents, cyclic_weights(5, 2, 1), volume=1.5, max_epochs=2)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
