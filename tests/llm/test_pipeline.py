import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deckwright.llm import queries
from deckwright.llm.corpus import read_tokenizer
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 200) for _ in range(10)]
    benchmark_item = generate_text(rng, 20)
    secret_context = generate_text(rng, 100)
    texts = [
        *clean_texts,
        "12345 !!!",
        None,
        clean_texts[0],
        apply_random_edits(rng, clean_texts[1], 2),
        f"{generate_text(rng, 100)} {benchmark_item}",
        f"{secret_context} password=m4de-up-4-test",  # Fake credential for testing.
    ]
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows + rows[:3], benchmark=[(1, benchmark_item)]
    )

    result_df = corpus_pipeline.run(spark, data_dir, folder=str(tmp_path / "out"))
    actual = result_df.withColumn(
        "decoded", read_tokenizer().decode("token_ids")
    ).orderBy("doc_id")
    actual = actual.collect()
    assert [row[:2] for row in actual] == [
        *enumerate(clean_texts),
        (15, f"{secret_context} password=[SECRET]"),
    ]
    assert all(
        row.decoded.decode() == row.text and row.n_chars == len(row.text)
        for row in actual
    )
    stage_row_counts = [
        spark.read.parquet(str(tmp_path / "out" / name)).count() for name in STAGES
    ]
    assert stage_row_counts == [17, 12, 11, 11, 11]


@pytest.mark.parametrize("name", ["language_id", "secret_scan", "bpe_encoding"])
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path, name):
    rows = [
        (None, text, "xx")
        for text in (*EDGE_CASE_TEXTS, generate_text(random.Random(2), 100_000))
    ] * 2
    docs_df = add_conflicting_columns(create_df(spark, [*rows, ()])).withColumn(
        "n_tokens", F.lit("stale")
    )
    result_df = STAGES[name](spark, docs_df, write_corpus(tmp_path))
    assert [
        column for column in result_df.columns if column != "token_ids"
    ] == docs_df.columns
    assert {
        row[column] for row in result_df.collect() for column in CONFLICTING_COLUMNS
    } == {"mine"}


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_scan,
        queries.language_id,
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.repeated_passages,
        queries.bpe_round_trip,
        queries.quality_scores,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
