import os.path
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.suffix_array import compute_lcp_array, sort_suffixes
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = [True] * length
        runs = [
            list(run)
            for key, run in groupby(range(len(text)), removed_mask.__getitem__)
            if key
        ]
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(removed_mask),
                [(r[0], r[-1] + 1) for r in runs],
                retained_bytes,
            )
        )
    return to_sorted_tuples(results)


def run_suffix_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    return to_sorted_tuples(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
            bytes(r.kept),
        )
        for r in remove_repeated_bytes(
            make_documents_df(spark, rows), **options
        ).collect()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(b"\x00ab\xff"), st.booleans()),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 70),
)
def test_suffixes_are_sorted_up_to_depth(flagged_bytes, depth):
    data, suffix_mask = np.array(flagged_bytes, np.uint8).T.copy()
    text = data.tobytes()
    suffix_array = sort_suffixes(data, suffix_mask.astype(bool), depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    padded = [prefix.ljust(depth, b"\x00") for prefix in prefixes]
    assert sorted(suffix_array) == list(np.flatnonzero(suffix_mask))
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert list(compute_lcp_array(data, suffix_array, depth)) == expected_lcp


def test_duplicate_must_reach_minimum_length_within_one_document(spark):
    rows = [
        (1, "xabcdey"),
        (2, "abcde"),
        (3, "abcd"),
        (4, "e"),
        (5, "zzzzz"),
        (6, "qqqqqq"),
    ]
    assert [row[-1] for row in run_suffix_dedup(spark, rows, length=5)] == [
        b"xy",
        b"",
        b"abcd",
        b"e",
        b"zzzzz",
        b"",
    ]


@pytest.mark.parametrize(
    ("length", "segments_per_seed"), [(1, 256), (12, 256), (12, 1), (21, 2)]
)
def test_dense_duplicates_match_brute_force(spark, length, segments_per_seed):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 150))))
        for i in range(80)
    ]
    actual = run_suffix_dedup(
        spark, rows, length=length, segments_per_seed=segments_per_seed
    )
    assert actual == brute_force_dedup(rows, length)


@pytest.mark.parametrize("segments_per_seed", [256, 3])
def test_edge_cases_and_long_texts_match_brute_force(spark, segments_per_seed):
    rng = random.Random(7)
    passage = generate_text(rng, 60)
    duplicate = generate_text(rng, 90)
    long_text = generate_text(rng, 90_000)
    rows = [
        (
            i,
            f"{generate_text(rng, i)} {passage[: 150 + 5 * i]} {generate_text(rng, 30)}",
        )
        for i in range(60)
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (200, duplicate),
        (200, duplicate),
        (200, generate_text(rng, 70)),
        (None, passage),
        (None, "x"),
    ]
    rows += [
        (300, long_text),
        (301, long_text[61_000:63_000]),
        (302, "a" * 70_000),
        (303, "né " * 900),
    ]
    rows += [(304, "b" * 200), (305, "c" * 201), (306, generate_text(rng, 50) * 2)]
    assert run_suffix_dedup(
        spark, rows, segments_per_seed=segments_per_seed
    ) == brute_force_dedup(rows, 200)
