"""Configuration shared by the predefined queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame

from farehouse.llm.mixing import Mixture
from farehouse.llm.quality import QualityModel, train_quality_model
from farehouse.llm.tables import held_out
from farehouse.llm.tokenizer import Tokenizer

MIXTURE = Mixture(weights=(3, 1, 2), volume=1.5, max_copies=2)

TOKENIZER_FILE = "word_bpe_49k.json"


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding held-out labels."""
    return train_quality_model(docs, labels.filter(~held_out()))


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
