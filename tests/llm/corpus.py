"""Small synthetic corpora and pure-Python reference implementations of the text rules."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_DDL = "doc_id BIGINT, text STRING, source STRING"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = "result digest keeper place key range row salt plan own source_name block count bucket".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_words(rng: random.Random, length: int, vocabulary: int = 5_000) -> list[str]:
    """Sample words from a skewed frequency distribution."""
    return [f"w{int(vocabulary * rng.random() ** 3)}" for _ in range(length)]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and long texts, duplicate rows and ids."""
    long_text = " ".join(random_words(random.Random(0), 150_000))
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "One two", "b"),
        (4, "One two", "b"),
        (5, "one\u00a0TWO É é 😀 \x00 \x1c 漢字\r\n\n  it's 12", "é"),
        (5, "ONE  two\n", ""),
        (None, "one two three four five six", "a"),
        (None, None, None),
        (-(2**63), "x" * 100_000, "b"),
        (2**63 - 1, long_text, "a"),
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential ids starting at 0."""
    return make_df(
        spark, DOCUMENTS_DDL, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )


def with_colliding_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add uppercase columns whose names collide with internal columns and ``output_cols``."""
    return docs.withColumns(
        {name.upper(): F.lit("own") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    """Assert that column names are unique and ``with_colliding_columns`` values are preserved."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert {
        value for row in result.select(INTERNAL_COLUMN_NAMES).collect() for value in row
    } == {"own"}


def sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample data table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
