"""Five-stage pipeline that filters, cleans and tokenizes raw documents.

Each stage takes `(spark, docs, data_dir)` and processes the previous stage's output. All but the
last preserve the columns of `docs`. Every stage handles null and empty text, duplicate rows,
extra columns and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwright.llm.corpus import read_table, read_tokenizer
from deckwright.llm.decontamination import drop_contaminated
from deckwright.llm.language import train_language_model
from deckwright.llm.near_duplicates import drop_near_duplicates
from deckwright.llm.secrets import redact_secrets
from deckwright.session import build_session, new_run_folder

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identifier on `lang` and keep documents mostly in one known language.

    Drops documents whose text is null or has no letters. If no row has a language label, all
    documents are dropped.
    """
    return docs.filter(
        train_language_model(docs).identify("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group.

    Documents with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item; keep rows with null text."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` (null for null text)."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or replace `token_ids` and `n_tokens`; null or empty text yields no tokens."""
    encoded = docs.withColumn("token_ids", read_tokenizer().encode("text"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", filter_by_language),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to Parquet under `folder` and read back. `folder` should be a
    new path and defaults to a new run folder in shared storage.
    """
    folder = folder or new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder of the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    encoded = run(
        build_session("corpus-pipeline"), options.tables, folder=options.output
    )
    encoded.select(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
