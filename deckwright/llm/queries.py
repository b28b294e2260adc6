"""Queries that apply each corpus operator to a whole table and return one row per document."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deckwright.llm.columns import covered_length
from deckwright.llm.corpus import read_table, read_tokenizer
from deckwright.llm.decontamination import find_contamination
from deckwright.llm.language import train_language_model
from deckwright.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from deckwright.llm.passages import remove_repeated_passages
from deckwright.llm.quality import train_quality_model
from deckwright.llm.ragged import Ragged, to_struct_array
from deckwright.llm.secrets import BARE_TOKEN_RULE, BASE_RULES, scan_secrets
from deckwright.llm.toxicity import train_toxicity_model
from deckwright.llm.training import MAX_EXAMPLES, sample_labelled_examples
from deckwright.sources.database import Folders


def secret_scan(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Scan each document for secrets, using `source` as its owner.

    `spans` lists all findings as `kind:start:end`, and `base_sha256` is the digest of that list
    excluding bare tokens. `n_live` and `n_example` count the findings with those verdicts.
    """

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda finding: finding[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    base_findings = F.filter(
        "secrets", lambda finding: finding["kind"] != BARE_TOKEN_RULE.kind
    )
    return scan_secrets(docs).select(
        "doc_id",
        *(count_findings("kind", rule.kind) for rule in BASE_RULES),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def language_id(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Predict each document's language and spans, excluding the `held_out` 25% from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    return docs.select("doc_id", model.identify("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: Folders, *, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def repeated_passages(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report passages shared between documents and remove those seen in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        (F.size("repeated") > 0).alias("has_repeats"),
        covered_length(F.col("repeated")).alias("repeated_chars"),
        covered_length(F.col("redundant")).alias("removed_chars"),
        F.col("repeated").alias("repeated_spans"),
        F.col("redundant").alias("removed_spans"),
        "source_ids",
        "text",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: Folders, *, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokenizer = read_tokenizer(vocabulary)

    def summarize_tokens(token_lists: pa.Array) -> pa.Array:
        ids = Ragged.of_lists(token_lists)
        decoded = Ragged.of_bytes(tokenizer.decode_batch(token_lists))
        return to_struct_array(
            n_tokens=ids.lengths,
            ids_sha256=pa.array([sha256(row.astype("<u4")).hexdigest() for row in ids]),
            decoded_sha256=pa.array([sha256(row).hexdigest() for row in decoded]),
        )

    return_type = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    summary = F.arrow_udf(summarize_tokens, return_type)(
        tokenizer.encode("text")
    ).alias("summary")
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", summary).select("doc_id", "summary.*")


def quality_scores(
    spark: SparkSession, data_dir: Folders, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Predict each document's probability of being high quality.

    The `held_out` 20% is excluded from training.
    """
    return _classify(spark, data_dir, "quality", train_quality_model, 0.3, max_examples)


def toxicity_scores(
    spark: SparkSession, data_dir: Folders, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Predict each document's probability of being toxic.

    The `held_out` 20% is excluded from training.
    """
    return _classify(spark, data_dir, "toxic", train_toxicity_model, 0.5, max_examples)


def _classify(
    spark: SparkSession,
    data_dir: Folders,
    label_col: str,
    train_fn,
    threshold: float,
    max_examples: int,
) -> DataFrame:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = train_fn(
        sample_labelled_examples(
            docs, labels.filter(~held_out), label_col, max_examples
        )
    )
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `crc32(doc_id) % of` equals `fold`. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
