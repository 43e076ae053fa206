"""Small document tables for the tests, with the odd rows that every text job must stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, score double, component long, shingle string"

#: Invented texts; the ids leave gaps.
PLAIN = "the quick brown fox jumps over the lazy dog while seven other animals watch from the old wooden fence"
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, PLAIN),
    (4, PLAIN),
    (7, PLAIN.upper()),
    (None, PLAIN),
    (None, None),
    (8, "!!! ??? 123"),
    (9, "été 中文 \U0001f600 naïve é"),
    (10, "word " * 30_000),
    (11, "x" * 60_000),
]


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) with further columns whose names the jobs use for themselves."""
    return spark.createDataFrame([(*row, "en", 0.5, 1, "s") for row in rows], SCHEMA)


def lowered(text: str | None) -> str:
    """The text with A-Z in lower case."""
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
