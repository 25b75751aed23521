"""Helpers for building synthetic documents and the edge-case rows that every operator must handle."""

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that could be parsed as a nested field path.
CONFLICTING_COLUMNS = (
    "row",
    "version",
    "slice",
    "words",
    "spans",
    "start",
    "rank",
    "draw",
    "copy",
    "_",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random pronounceable words; texts from different seeds have no passages in common."""
    rng = Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def numbered_words(start: int, stop: int) -> str:
    """Generate distinct numbered words, so that overlapping n-grams can be counted by hand."""
    return " ".join(f"w{number}" for number in range(start, stop))


def documents(rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    return make_df("doc_id long, text string", rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add passthrough columns that an operator must preserve and ``output_columns`` that it must overwrite."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]
