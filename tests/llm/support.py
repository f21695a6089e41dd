"""Shared test data and helpers for the corpus tests. All texts in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tilewise.llm.tables import SCHEMAS
from tilewise.runtime import create_small_dataframe

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "document",
    "row_key",
    "words",
    "hash",
    "label",
    "source",
    "found",
    "verdict",
    "original",
    "a.b c",
)


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic synthetic text from random pseudo-words."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "re",
        "mon",
        "il",
        "sé",
        "ku",
        "ver",
        "an",
        "do",
        "pi",
        "lö",
        "est",
    ]
    tokens = [
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
            + rng.choice(["", "", "", "", ",", "."])
        )
        for _ in range(words)
    ]
    return " ".join(tokens).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÉTÉ Straße İstanbul ǅ ΟΔΟΣ",
    "no\xa0break spaces here\x85and\x1cthere",
    "日本語のテキスト 한국어 текст 🙂👩‍👩‍👧 𐍈",
    "nul\x00byte � ﻿",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁ ▁▁a▁",
    "it's we'll I'M 1234567890 3.14 ...!!!   \n\n\r\n  x",
    "a" * 3001,
    " " * 700 + "ab" * 900 + "=" * 333,
    "same text twice",
    "same text twice",
    prose(0, 60_000),
]


def make_docs_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame. Each ``doc_id`` defaults to the text's index unless ``ids`` is given."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*CONFLICTING_COLUMNS, *extra_cols)
            if name not in df.columns
        }
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    values = (
        df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).distinct().collect()
    )
    assert values == [("mine",) * len(CONFLICTING_COLUMNS)]


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def read_table_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def write_corpus(spark: SparkSession, folder: Path, **rows: Sequence[Sequence]) -> str:
    """Write every corpus table as Parquet. Tables missing from ``rows`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_small_dataframe(spark, rows.get(name, []), schema).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)
