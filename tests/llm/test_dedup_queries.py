"""Compare the suffix array and substring deduplication queries with their reference SQL."""

import random
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from tests.compare import assert_same_table, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

STATEMENTS = {
    "unrepeated_bytes.sql": queries.suffix_array_dedup,
    "unrepeated_words.sql": queries.substring_dedup,
}


def write_documents(data_dir: Path, texts: list[str | None]) -> str:
    ids = pa.array(range(len(texts)), pa.int64())
    documents = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    pq.write_table(documents, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture
def borderline_dir(tmp_path) -> str:
    """Write synthetic duplicates that are near the thresholds, adjacent, overlapping or full-text."""
    rng = random.Random(5)
    words = generate_text(rng, 51).split()
    hex_a = rng.randbytes(100).hex()
    hex_b = rng.randbytes(100).hex()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(" ".join(words[:count]) for count in (51, 49, 50, 51)),
    ]
    texts += [
        "\t".join(["first", *words, "last"]),
        f"<{hex_a[:199]}>",
        hex_a,
        hex_b,
        hex_a + hex_b,
    ]
    texts += [
        f"{hex_b}é{hex_a}ê",
        f"ë{hex_a}è",
        "z" * 200,
        "y" * 201,
        "ab " * 400,
        "ab " * 50,
    ]
    return write_documents(tmp_path, texts)


@pytest.fixture
def no_documents_dir(tmp_path) -> str:
    return write_documents(tmp_path, [])


@pytest.mark.parametrize("folder", ["sample_dir", "borderline_dir", "no_documents_dir"])
@pytest.mark.parametrize("statement", STATEMENTS)
def test_query_matches_reference_sql(request, spark, statement, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(
        (files("skyledger.llm") / statement).read_text(), data_dir, ["documents"]
    )
    assert_same_table(STATEMENTS[statement](spark, data_dir).toArrow(), expected)
