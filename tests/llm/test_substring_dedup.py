import math
import random

import pytest

from skyledger.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    split_words,
)


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ranked = [
        (math.inf if doc is None else doc, doc, split_words(text)) for doc, text in rows
    ]
    min_ranks = {}
    for rank, _, words in ranked:
        for passage in get_windows(words):
            min_ranks[passage] = min(rank, min_ranks.get(passage, rank))
    results = []
    for rank, doc_id, words in ranked:
        duplicate_starts = [
            i
            for i, passage in enumerate(get_windows(words))
            if min_ranks[passage] < rank
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), retained_words))
    return to_sorted_tuples(results)


def run_substring_dedup(spark, rows: list[tuple], window: int) -> list[tuple]:
    result = remove_repeated_passages(make_documents_df(spark, rows), window).collect()
    return to_sorted_tuples(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.kept_text)) for r in result
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_minimum_length_duplicate_is_found_at_every_alignment(spark):
    rng, rows = random.Random(1), []
    for left_offset in range(31):
        for right_offset in range(31):
            passage = generate_text(rng, 50)
            rows += [
                (len(rows), "x " * left_offset + passage),
                (len(rows) + 1, "y " * right_offset + passage),
            ]
    removed_counts = {
        doc_id: n_removed
        for doc_id, _, n_removed, _ in run_substring_dedup(spark, rows, 50)
    }
    assert removed_counts == {doc_id: 50 * (doc_id % 2) for doc_id, _ in rows}


@pytest.mark.parametrize("window", [1, 5, 11, 20])
def test_dense_duplicates_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (
            rng.randint(-20, 40),
            " ".join(rng.choices("ab", [5, 1], k=rng.randint(0, 80))),
        )
        for _ in range(80)
    ]
    assert run_substring_dedup(spark, rows, window) == brute_force_dedup(rows, window)


def test_edge_cases_and_long_texts_match_brute_force(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 90).split()
    duplicate = generate_text(rng, 70)
    long_text = generate_text(rng, 60_000)
    rows = [
        (
            i,
            " ".join(
                [generate_text(rng, i), *passage[: 40 + i], generate_text(rng, 9)]
            ),
        )
        for i in range(50)
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    rows += [
        (200, duplicate),
        (200, duplicate),
        (201, duplicate),
        (202, duplicate.replace(" ", "\n\t")),
    ]
    rows += [
        (201, duplicate),
        (201, generate_text(rng, 60)),
        (203, duplicate.upper()),
        (None, duplicate),
    ]
    rows += [
        (300, long_text),
        (299, long_text[300_000:302_000]),
        (301, "a " * 9_000),
        (302, "a " * 50),
    ]
    assert run_substring_dedup(spark, rows, 50) == brute_force_dedup(rows, 50)


def test_retained_text_preserves_whitespace(spark):
    rows = [(1, " a  b\nc "), (2, "x\ty\n\na b c  z\n"), (3, "w a b c\n")]
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window=3
    ).orderBy("doc_id")
    assert [row.kept_text for row in result_df.collect()] == [
        " a  b\nc ",
        "x\ty\n\nz\n",
        "w ",
    ]
