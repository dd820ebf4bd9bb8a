"""Helpers for building and checking small test corpora. All words, sources and IDs are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import LARGE_DATA_CONF, settings

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

# Column names that collide with those the operators use, or that are hard to reference (e.g. need quoting).
CONFLICTING_COLUMNS = """
    doc text_hash digest host page cut spans words item part offset keeper tokens ends first
    Size shard slot score n_words n_tokens clean_text removed_lines depleted _0 _1 _salt _range a.b
""".split()


def generate_words(seed: int, count: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame with three partitions from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        {"source": "site", **dict(zip(("doc_id", "text", "source"), row))}
        for row in rows
    ]
    table = pa.Table.from_pylist(records, pa.schema(COLUMNS))
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array(["mine"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, and duplicate rows and IDs. Positive IDs start at 1000."""
    passage = text_of(generate_words(901, 70))
    words = generate_words(902, 30_000)
    return [
        (1000, None, "site"),
        (1001, "", None),
        (1002, " \t\r\n\x0b\x0c", "site"),
        (None, None, None),
        (None, text_of(generate_words(903, 60)), "site"),
        (None, passage, "site"),
        (1003, passage, "site"),
        (1003, passage, "site"),
        (1003, text_of(generate_words(904, 60)), None),
        (
            1004,
            "\n".join(
                text_of(words[start : start + 15]) for start in range(0, len(words), 15)
            ),
            "site",
        ),
        (1005, "Ünï CÖDE İß 日本語 🙂\x00 <|endoftext|> " + "x" * 5000, "site"),
        (1006, "same " * 300, "site"),
        (-(2**63), "one", "site"),
    ]


@contextmanager
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate a cluster run: disable broadcast joins, use many partitions and split groups across Arrow batches."""
    with settings(
        spark, LARGE_DATA_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns).collect())


def assert_columns_preserved(df: DataFrame, output_columns: list[str]) -> None:
    """Assert that output columns replace same-named input columns and other conflicting columns are unchanged."""
    preserved = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in output_columns
    ]
    assert sorted(df.columns) == sorted([*COLUMNS, *preserved, *output_columns])
    assert set(
        map(tuple, df.select(*(f"`{name}`" for name in preserved)).collect())
    ) == {("mine",) * len(preserved)}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
