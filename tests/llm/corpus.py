"""Small test corpora. All texts are synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from farehouse.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_key",
        "band",
        "bucket",
        "component",
        "copies",
        "copy",
        "count",
        "digest",
        "end",
        "features",
        "id",
        "identity",
    ),
    *(
        "kept",
        "key",
        "label",
        "length",
        "rank",
        "rate",
        "removed",
        "row",
        "score",
        "shard",
        "size",
        "start",
        "value",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "a b c\x85d\x1ce",
    "ΟΔΟΣ İ 😀 漢字 é",
]


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(num_words)]


def make_documents_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions in the operators."""
    df = create_small_df(
        spark, rows.items() if isinstance(rows, dict) else rows, schema
    ).repartition(3)
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def evaluate_on_texts(spark: SparkSession, expression: Column, texts) -> list:
    """Evaluate ``expression`` with ``texts`` as the ``text`` column and return the results in input order."""
    result_df = (
        create_small_df(spark, enumerate(texts), "place long, text string")
        .coalesce(2)
        .select("place", expression)
    )
    return result_df.toArrow().sort_by("place").column(1).to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
