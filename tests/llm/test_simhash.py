import random

import pytest
from xxhash import xxh64_intdigest

from skyledger.llm import queries
from skyledger.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    split_words,
)

UINT64_MASK = (1 << 64) - 1


def fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_distance(fingerprints: dict, distance: int) -> list[tuple]:
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((fingerprints[left] ^ fingerprints[right]) & UINT64_MASK).bit_count()
        <= distance
    ]


def test_fingerprints_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "É\x0bB\x1cc\x85d e",
        "a b c d",
        generate_text(random.Random(0), 70_000),
    ]
    rows = (
        add_fingerprints(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint & UINT64_MASK for row in rows] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 2_048), (3, 12), (1, 2), (0, 1)]
)
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, UINT64_MASK, rng.getrandbits(64)):
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))
            )
            fingerprints.add((centre ^ flip_mask) - (1 << 63))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, bucket_size).collect()
    expected = find_pairs_within_distance(
        {value: value for value in fingerprints}, distance
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    groups = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert len(groups) < len(fingerprints)
    assert to_sorted_tuples(
        queries.simhash_groups(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)


def test_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A  b c"),
        (None, "a b c"),
        (None, "x y"),
        (5, "p q"),
    ]
    rows += [(2, None), (3, " ")]
    groups_df = near_duplicate_groups(make_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    expected_groups = [
        (5, 5),
        (5, 5),
        (7, 5),
        (None, 5),
        (None, None),
        (5, 5),
        (2, 2),
        (3, 2),
    ]
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(expected_groups)
    expected_rows = [(5, "a b c"), (None, "x y"), (5, "p q"), (2, None)]
    assert to_sorted_tuples(
        drop_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == to_sorted_tuples(expected_rows)


def test_dedup_does_not_broadcast_buckets_or_representatives(
    spark, plans_of_writes, tmp_path
):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(40)]
    drop_near_duplicates(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "kept")
    )
    (buckets_plan,), (output_plan,) = plans_of_writes("/buckets-"), plans_of_writes(
        "/kept"
    )
    assert "Broadcast" not in buckets_plan
    assert "SortMergeJoin [doc#" in output_plan


def test_group_labelling_does_not_broadcast_documents(spark, capsys):
    near_duplicate_groups(
        make_documents_df(spark, [(1, "a b c"), (2, "a b c"), (3, "x y")])
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [group#" in plan and "Broadcast" not in plan
