import random
import zlib

import pytest

from deckwright.llm.quality import train_quality_model
from deckwright.llm.queries import quality_scores, toxicity_scores
from deckwright.llm.toxicity import WINDOW_WORDS, train_toxicity_model
from deckwright.llm.training import sample_labelled_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read_rows,
    add_conflicting_columns,
    write_corpus,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


def create_examples_df(spark, examples):
    return spark.createDataFrame(examples, "text string, label int")


def evaluate_column(spark, texts, column) -> list:
    rows = create_df(spark, enumerate(texts)).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


@pytest.mark.parametrize(
    "query, column, rare, cutoff",
    [(quality_scores, 1, 0, 0.3), (toxicity_scores, 2, 1, 0.5)],
)
def test_held_out_precision_and_recall(spark, sample_root, query, column, rare, cutoff):
    data_dir = str(sample_root / "sf0.1")
    true_labels = {
        row[0]: row[column]
        for row in read_rows(data_dir, "labels")
        if is_held_out(row[0])
    }
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= cutoff) for row in rows
    )
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    predicted_ids = {
        row.doc_id
        for row in rows
        if row.predicted == rare and row.doc_id in true_labels
    }
    expected_ids = {doc_id for doc_id, label in true_labels.items() if label == rare}
    assert len(predicted_ids & expected_ids) >= 0.9 * max(
        len(predicted_ids), len(expected_ids)
    )


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, small_dir, tmp_path, query
):
    labels = [
        (doc_id, *(label ^ is_held_out(doc_id) for label in doc_labels))
        for doc_id, *doc_labels in read_rows(small_dir, "labels")
    ]
    text_only_docs = [row[:2] for row in read_rows(small_dir)]
    before, after = (
        dict(query(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (
            small_dir,
            write_corpus(tmp_path, documents=text_only_docs, labels=labels),
        )
    )
    assert after == pytest.approx(before)


def test_sampling_resolves_duplicates_and_respects_max_examples(spark):
    docs = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (3, "unlabelled"),
        (None, "no id"),
        (4, "null label"),
    ]
    labels = [(1, 0), (1, 1), (2, 0), (2, None), (4, None), (None, 1), (9, 1)]
    tables = add_conflicting_columns(create_df(spark, docs)), add_conflicting_columns(
        create_df(spark, labels, "labels")
    )
    assert sorted(sample_labelled_examples(*tables, "quality").collect()) == [
        ("", 0),
        ("a", 1),
    ]
    assert sample_labelled_examples(*tables, "quality", max_examples=1).count() == 1


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
def test_single_class_training_gives_constant_scores(spark, train):
    model = train(
        create_examples_df(spark, [(f"text number {i}", 0) for i in range(40)])
    )
    scores = evaluate_column(
        spark, [*EDGE_CASE_TEXTS, "text number 1"], model.score("text")
    )
    assert 0 < min(scores) == pytest.approx(max(scores)) and scores[0] < 0.3


@pytest.mark.parametrize("indicators_per_shard", [2000, 1 << 30])
def test_repeated_unseen_words_score_low_quality_for_any_shard_size(
    spark, indicators_per_shard
):
    rng = random.Random(1)
    examples = [(generate_text(rng, 60), 1) for _ in range(150)]
    examples += [(f"{generate_text(rng, 1)} " * 60, 0) for _ in range(50)]
    examples_df = create_examples_df(spark, examples)
    model = train_quality_model(examples_df, indicators_per_shard=indicators_per_shard)
    texts = ["zzz " * 200_000, generate_text(rng, 80, "uvwxyz"), *EDGE_CASE_TEXTS]
    repetitive_score, normal_score, *edge_case_scores = evaluate_column(
        spark, texts, model.score("text")
    )
    assert (
        repetitive_score < 0.3
        and normal_score > 0.7
        and all(0 <= score <= 1 for score in edge_case_scores)
    )


def test_detects_two_insults_at_end_of_long_text(spark):
    rng = random.Random(2)
    insults = ["zorbag", "quuxhead"]  # Synthetic test data.
    examples = [(generate_text(rng, 50), 0) for _ in range(300)]
    examples += [
        (f"{generate_text(rng, 20)} {insult} {generate_text(rng, 30)}", 1)
        for insult in insults * 30
    ]
    model = train_toxicity_model(create_examples_df(spark, examples))
    clean_text = generate_text(rng, 5000 * WINDOW_WORDS)
    texts = [f"{clean_text} ZORBAG, quuxheads!", clean_text, *EDGE_CASE_TEXTS]
    toxic_score, *other_scores = evaluate_column(spark, texts, model.score("text"))
    assert toxic_score > 0.5 > max(other_scores)
    (savings,) = evaluate_column(spark, texts[:1], model.savings("text"))
    assert savings.index(max(savings)) == 5000
