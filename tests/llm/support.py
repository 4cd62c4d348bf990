"""Small test corpora and helpers. All texts are synthetic, and some are deliberately corrupted."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerlake.sources.lake import table_path
from tests.support import create_df

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    """count row doc found score size start class_id line_no lines kept n_tokens
    sketch host wrapper _salt a.b""".split()
)


def prose(n_words: int, seed: int, vocabulary: int = 50_000) -> str:
    """Generate a text of `n_words` random words, deterministic for a given seed."""
    rng = random.Random(f"prose {seed}")
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


LONG_TEXT = prose(200_000, seed=-1)
REPEATED_TEXT = prose(60, seed=-2)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\n"),
    (4, LONG_TEXT),
    (5, REPEATED_TEXT),
    (5, REPEATED_TEXT),
    (6, REPEATED_TEXT),
    (7, "an early draft"),
    (7, "the final Ünïcode 日本語 🙂"),
    (None, "a text without an id"),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]
# EDGE_CASE_ROWS after dropping null IDs and deduplicating by ID.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def documents(spark: SparkSession, rows: list[tuple] | dict) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to test for name collisions."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return with_clashing_columns(create_df(spark, rows, "doc_id bigint, text string"))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, width: int = 5) -> list[tuple[bytes, ...]]:
    words = split_words(text)
    n_shingles = max(len(words) - width + 1, bool(words))
    return [tuple(words[start : start + width]) for start in range(n_shingles)]
