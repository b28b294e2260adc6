import random
import zlib

import pytest
from pyspark.sql import functions as F

from deckwright.llm.language import train_language_model
from deckwright.llm.queries import language_id
from tests.llm.support import create_df, generate_text, read_rows, write_corpus

# Synthetic languages, each defined by a small alphabet.
ALPHABETS = {"north": "aeklmst", "south": "aiouprv", "east": "абвгдеж"}


@pytest.fixture(scope="module")
def identify(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, 300, alphabet), lang)
        for lang, alphabet in [*ALPHABETS.items()] * 5
    ]
    model = train_language_model(
        create_df(spark, [*rows, (1, None, "north"), (2, "zzz", None)])
    )

    def predict_languages(*texts):
        predictions = (
            create_df(spark, enumerate(texts))
            .select("doc_id", model.identify("text"))
            .collect()
        )
        return [prediction for _, prediction in sorted(predictions)]

    return predict_languages


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {row[0]: row[2] for row in read_rows(medium_dir)}
    rows = language_id(spark, medium_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    relabelled_docs = [
        (doc_id, text, "leak" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang, *_ in read_rows(small_dir)
    ]
    result_df = language_id(spark, write_corpus(tmp_path, documents=relabelled_docs))
    assert sorted(result_df.collect()) == sorted(
        language_id(spark, small_dir).collect()
    )


def test_mixed_text_is_split_at_language_boundaries(identify):
    rng = random.Random(2)
    north, south, east = (
        generate_text(rng, n, ALPHABETS[lang])
        for lang, n in zip(ALPHABETS, (200, 30, 1))
    )
    text = f"😀 {north}. {south}! {east}"
    (prediction,) = identify(text)
    spans = [(text[span.start : span.end], span.lang) for span in prediction.spans]
    assert spans == [(north, "north"), (south, "south"), (east, "east")]
    assert prediction.lang == "north" and 0.7 < prediction.score < 0.95


def test_single_short_foreign_word_does_not_start_new_span(identify):
    north = generate_text(random.Random(3), 40_000, ALPHABETS["north"])
    (prediction,) = identify(f"{north} pour {north.upper()}")
    assert [span.lang for span in prediction.spans] == [
        "north"
    ] and prediction.score > 0.95


def test_texts_without_letters_or_in_unknown_scripts_score_zero(identify):
    *non_alphabetic, unknown_script = identify(None, "", "12 !? 😀", "́", "漢字")
    assert {(prediction.lang, prediction.score) for prediction in non_alphabetic} == {
        ("und", 0.0)
    }
    assert unknown_script.lang in ALPHABETS and unknown_script.score == 0


def test_model_trained_on_empty_data_predicts_undetermined(spark):
    prediction_col = train_language_model(create_df(spark, [])).identify(
        F.lit("some words")
    )
    assert spark.range(1).select(prediction_col).first()[0][:2] == ("und", 0.0)
