"""Synthetic texts and tables for the tests."""

import math
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchline.llm.tables import CORPUS_TABLES
from touchline.operators.frames import create_small_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row document words word start end size rank lane place origin key host kind value label "
    "features probability prediction spans others names pattern hit_words is_edited new_text "
    "holder shared node tokens section system window count"
).split()

BLANK_TEXTS = [None, "", " \t\n\v\f\r"]
INVALID_VECTORS = [
    None,
    [0.5, None],
    [math.nan, 0.5],
    [0.5, math.inf],
    [-math.inf] * 40,
]


def create_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a corpus DataFrame from partial rows, filling the trailing columns with nulls."""
    schema = CORPUS_TABLES[table_name]
    return create_small_df(
        spark, ((*row, *[None] * len(schema)) for row in rows), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_corpus_df(spark, "documents", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES})


def preserves_colliding_columns(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def read_stored_rows(
    data_dir: str, table_name: str, n_columns: int | None = None
) -> list[tuple]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return [tuple(row.values())[:n_columns] for row in rows]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, even if they contain nulls or mixed types."""
    return sorted(map(tuple, rows), key=repr)


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = random_words(
            rng, rng.randrange(2)
        )
    return words


def random_vector(rng: random.Random, dim: int, max_steps: int) -> list[float]:
    """Return a random vector with components within +/- ``max_steps / 512``, exact in float32."""
    return [rng.randint(-max_steps, max_steps) / 512 for _ in range(dim)]
