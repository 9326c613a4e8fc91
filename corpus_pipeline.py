"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from playlytics.llm.classify.toxicity import drop_toxic
from playlytics.llm.dedup.near_copies import drop_near_duplicates
from playlytics.llm.dedup.passages import remove_repeated_passages
from playlytics.llm.mixing import apply_mix
from playlytics.llm.queries import WORD_VOCABULARY, train_toxicity_model, training_mix
from playlytics.llm.tables import read_texts
from playlytics.llm.tokens import bpe
from playlytics.llm.tokens.vocabularies import vocabulary_path
from playlytics.session import scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled documents."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of 5-word shingles)."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans found in an earlier document, dropping documents that become empty."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("n_removed") == 0
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    updated_row = col("row").withField("text", col("text")).withField("n_chars", length)
    retained_docs = deduped.filter(is_unchanged | (col("n_removed") < col("n_words")))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return retained_docs.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target weight."""
    return apply_mix(docs, training_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its BPE ``token_ids``, the token count and the decoded text."""
    encoded = bpe.encode_and_decode(docs, vocabulary_path(WORD_VOCABULARY))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("source_mix", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialised in the shared scratch folder, so losing an executor does
    not recompute earlier stages. Write the result elsewhere to keep it after the application ends.
    """
    scratch_dir = scratch_folder(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs = read_texts(spark, scratch_dir, name)
    return docs
