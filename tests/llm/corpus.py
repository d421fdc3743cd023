"""Synthetic test data helpers and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe import specifications

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "a\x00b \u00a0 é\u2028😀\x1c",
    "\n\nOne\r\nOne\r\nOne",
    "y" * 30_000,
]


def generate_text(
    num_words: int, seed: object, syllables: str = "ka lo mi ne ru sa ti vo ze pu da fe"
) -> str:
    """Generate a deterministic line of synthetic words that differs from seed to seed."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["new"], [f"w{rng.random()}"]]
        )
    return " ".join(words)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Iterable]) -> DataFrame:
    """Create a DataFrame with three partitions from a DDL schema and rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by the key column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(
    sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def component_labels(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def run_reference_sql(name: str, input_dir: str, **tables: pa.Table) -> pa.Table:
    """Run a packaged SQL statement in DuckDB against the documents in `input_dir` and any additional tables."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{input_dir}/documents.parquet'"
        )
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return pa.table(connection.sql(specifications.load_statement(name)))
