"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "né星 \u00a0x\U0001f600",
    "a\x00b \x1c c",
    "word " * 30_000,
    "x" * 200_000,
]


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_cols,
) -> DataFrame:
    """Build a documents DataFrame, numbered from 0 unless `ids` is given. Each extra column is a list or a constant."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    for name, value in {"source": "a", **extra_cols}.items():
        columns[name] = pa.array(
            value if isinstance(value, list) else [value] * len(texts), pa.string()
        )
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def rows_of(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts, sorted by `sort_cols` or, by default, the first column."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or df.columns[:1]])
        .to_pylist()
    )


def read_sample_rows(data_dir, table: str) -> list[dict]:
    """Read a sample table's rows, sorted by ID (the first column)."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random alphabetic words."""
    digits_to_letters = str.maketrans("0123456789", "aeioukmnrt")
    return " ".join(
        str(rng.randrange(100, 100 + vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, 50)
    return " ".join(words)
