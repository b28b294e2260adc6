"""Synthetic text and small table helpers for the corpus tests."""

import random
import re
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t\x0b",
    "\x00",
    "a",
    "123 !!!",
    "É é 😀 漢字",
    "x" * 3000,
)

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "name",
    "root",
    "start",
    "end",
    "count",
    "owner",
    "kept",
    "a.b",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, name: str = "documents"):
    return spark.createDataFrame(table(name, rows))


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_corpus(data_dir: Path, **rows_by_table) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, rows_by_table.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def ranges(spans) -> tuple:
    return tuple((span["start"], span["end"]) for span in spans)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def tokenize_on_whitespace(text: str | None) -> list[re.Match]:
    return list(re.finditer(r"[^\x20\x09-\x0D]+", ascii_lower(text)))


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "qrstuvw")
    return " ".join(words)
