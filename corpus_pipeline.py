"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus tables.
All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from farehouse.llm.mixing import mix_sources
from farehouse.llm.near_duplicates import drop_near_duplicates
from farehouse.llm.quality import filter_by_quality
from farehouse.llm.recipe import MIXTURE, quality_model, load_word_tokenizer
from farehouse.llm.runtime import store
from farehouse.llm.secrets import redact_secrets
from farehouse.llm.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents."""
    model = quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using 5-word shingles and a 0.8 similarity threshold."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No documents are dropped."""
    redacted = redact_secrets("text")
    n_chars = when(redacted != col("text"), length(redacted)).otherwise(col("n_chars"))
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target word count. Repeated documents keep their ID."""
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with a hash of the decoded text for round-trip verification."""
    metadata_cols = ("doc_id", "lang", "source")
    return docs.select(
        *metadata_cols, load_word_tokenizer().round_trip("text").alias("tokens")
    ).select(
        *metadata_cols,
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
