"""Predefined queries that each apply one operator to a full corpus table and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from farehouse.llm.language import train_language_model
from farehouse.llm.minhash import MinHash
from farehouse.llm.mixing import plan_mix
from farehouse.llm.near_duplicates import near_duplicate_groups
from farehouse.llm.neighbours import build_index
from farehouse.llm.recipe import MIXTURE, quality_model, load_word_tokenizer
from farehouse.llm.secrets import LITERAL, PATTERNS, find_secrets
from farehouse.llm.substrings import remove_repeated_passages
from farehouse.llm.tables import held_out, read_table
from farehouse.llm.words import normalize_whitespace


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(docs, read_table(spark, data_dir, "labels")).score("text")
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 50 == 0), count=5)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and return per-document statistics and digests."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    text_digest = sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest, "longest_repeat"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and its spans, using a model trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.filter(~held_out())).identify("text")
    identified = docs.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("found")
    )
    return identified.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for secrets and return per-pattern counts, a digest of the pattern matches, and all spans."""

    def format_spans(findings: Column | str) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("found", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", find_secrets("text").alias("found")
    )
    pattern_digest = sha2(
        format_spans(F.filter("found", lambda finding: finding.kind != LITERAL)), 256
    ).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_findings, PATTERNS),
        pattern_digest,
        format_spans("found").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and a 0.85 similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = load_word_tokenizer().round_trip("text", packed=True)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded.selectExpr(
        "doc_id",
        "octet_length(tokens.ids) DIV 4 AS n_tokens",
        "sha2(tokens.ids, 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )
