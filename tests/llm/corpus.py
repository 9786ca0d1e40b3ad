"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "to", "shi", "na", "no"],
    "bb": ["sch", "ung", "keit", "ber", "ei", "ü", "ver", "st"],
    "cc": ["eau", "é", "que", "oi", "ment", "le", "ç", "ou"],
}

# Names that collide with the operators' temporary columns, plus one that needs quoting.
EDGE_CASE_COLUMNS = [
    "_work",
    "_WORK_",
    "doc",
    "variant",
    "count",
    "first",
    "hash",
    "row",
    "a.b",
]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate deterministic synthetic text in sentences of eight words."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, DOCS_SCHEMA, rows).repartition(3)


def with_edge_case_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the edge-case columns and ``extra_columns``, each with its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in [*EDGE_CASE_COLUMNS, *extra_columns]}
    )


def preserves_edge_case_columns(rows: list, *extra_columns: str) -> bool:
    return all(
        row[name] == name
        for row in rows
        for name in [*EDGE_CASE_COLUMNS, *extra_columns]
    )
