"""Helpers for small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n \r",
    "a",
    "\x00\x00\x00",
    "né 漢字 🙂 x y",
    "1234 !!!",
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` tuples."""
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(partitions)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(num_words)
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return rows as tuples, sorted by ``repr`` so that the sort is null-safe."""
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_text_shuffles(df: DataFrame) -> int:
    """Run a query and count the shuffles of keyed documents in its final plan."""
    return len(
        re.findall(
            r"- Exchange .*\n.*Project .* AS tag#\w+, text#", get_executed_plan(df)
        )
    )
