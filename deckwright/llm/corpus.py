"""Readers for the corpus tables and the tokenizer vocabulary."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deckwright.errors import ConfigurationError
from deckwright.llm.bpe import BytePairTokenizer
from deckwright.sources.database import Database, Folders

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `conversations` table."""
    return Database(spark, data_dir).read_as_stored(name)


def read_tokenizer(vocab_path: str | None = None) -> BytePairTokenizer:
    """Load a tokenizer from a rank file, defaulting to the multilingual one in `$TOKENIZER_DIR`."""
    if vocab_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("Name a vocabulary file, or set TOKENIZER_DIR")
    path = vocab_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return BytePairTokenizer.from_file(path)
