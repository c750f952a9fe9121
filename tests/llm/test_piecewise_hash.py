import random
from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import piecewise_hash
from skyledger.llm.piecewise_hash import (
    MAX_CHUNKS,
    add_piecewise_hashes,
    edit_distance,
    fingerprint_of,
    fingerprint_similarity,
    compare_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def alike(left: str, right: str) -> float:
    return compare_fingerprints(
        fingerprint_of(left.encode()), fingerprint_of(right.encode())
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_recursive_reference(left, right):
    @cache
    def distance(i: int, j: int) -> int:
        if not i or not j:
            return i + j
        if left[i - 1] == right[j - 1]:
            return distance(i - 1, j - 1)
        return 1 + min(distance(i - 1, j), distance(i, j - 1))

    assert edit_distance(left, right) == distance(len(left), len(right))


def test_similarity_reflects_text_overlap():
    rng = random.Random(0)
    for word_count in (150, 1_000, 40_000):
        text = generate_text(rng, word_count)
        unrelated = generate_text(rng, word_count)
        middle = len(text) // 2
        assert alike(text, text) == 1
        assert alike(text, f"New {text[:middle]} inserted {text[middle:]}") > 0.85
        assert 0.25 < alike(text, text[:middle] + unrelated[middle:]) < 0.75
        assert 0.4 < alike(text, text[middle:]) == alike(text[middle:], text) < 0.9
        assert alike(text, unrelated) == alike(text, text[: middle // 50]) == 0


def test_repetitive_texts_have_distinct_comparable_fingerprints():
    rng = random.Random(2)
    texts = [f"{generate_text(rng, 8)}\n" * 100 for _ in range(100)]
    assert len({fingerprint_of(text.encode()) for text in texts}) == len(texts)
    assert all(alike(text, f"{text}The end.") > 0.8 for text in texts)


def test_signatures_are_bounded_and_independent_of_buffer_size(monkeypatch):
    texts = [
        generate_text(random.Random(1), 30_000).encode(),
        b"\0" * 99_999,
        b"ab" * 70_000,
        b"1234567",
    ]
    fingerprints = list(map(fingerprint_of, texts))
    assert all(
        1 <= len(part) <= MAX_CHUNKS for fp in fingerprints for part in fp.split(":")
    )
    monkeypatch.setattr(piecewise_hash, "_BYTES_AT_ONCE", 1_001)
    assert list(map(fingerprint_of, texts)) == fingerprints


def test_hashes_and_similarity_handle_edge_cases(spark):
    hashed_df = add_piecewise_hashes(
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), own="text"
    )
    comparison_cols = (
        F.col("own"),
        F.lit("2:::"),
        F.lit(None).cast("string"),
        F.lit("x:y"),
    )
    rows = hashed_df.select(
        "text",
        "own",
        *(fingerprint_similarity(F.col("own"), c) for c in comparison_cols),
    ).collect()
    assert [tuple(row) for row in rows] == [
        (text, fingerprint_of((text or "").encode()), 1.0, float(not text), None, None)
        for text in EDGE_CASE_TEXTS
    ]
