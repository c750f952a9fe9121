import random
import re
from itertools import combinations

from skyledger.llm import queries
from skyledger.llm.decontamination import (
    _find_seed_hits,
    drop_contaminated,
    mark_contamination,
)
from skyledger.llm.keyed import to_keyed_documents
from skyledger.llm.spaced_seeds import (
    MIN_MATCHING_TOKENS,
    MASKS,
    MIN_ITEM_TOKENS,
    WINDOW_TOKENS,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(doc_tokens: list[str], item_tokens: list[str]) -> bool:
    """Check whether a document overlaps an item by brute force over all alignments and windows."""
    tokens_by_position = dict(enumerate(doc_tokens))
    for offset in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            tokens_by_position.get(position) == token
            for position, token in enumerate(item_tokens, offset)
        ]
        if any(
            sum(matches[i : i + WINDOW_TOKENS])
            >= min(MIN_MATCHING_TOKENS, len(item_tokens))
            for i in range(len(item_tokens))
        ):
            return len(item_tokens) >= MIN_ITEM_TOKENS
    return False


def test_seed_masks_tolerate_all_allowed_substitutions():
    seed_positions = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for start in range(WINDOW_TOKENS - len(mask) + 1)
    ]
    for substituted_positions in combinations(
        range(WINDOW_TOKENS), WINDOW_TOKENS - MIN_MATCHING_TOKENS
    ):
        assert any(seed.isdisjoint(substituted_positions) for seed in seed_positions)


def test_perturbed_excerpts_match_brute_force(spark):
    rng = random.Random(9)
    items = [
        (i, generate_text(rng, size))
        for i, size in enumerate([5, 7, 8, 9, 10, 12, 13, 14, 25, 40])
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()[
            rng.choice([0, 0, 2]) : rng.randint(10, 30)
        ]
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        excerpt = " ".join(
            "zz" if rng.random() < substitution_rate else word for word in words
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, doc_id % 3)} {excerpt} {generate_text(rng, doc_id % 5)}",
            )
        )
    expected = [
        (doc_id, [i for i, item in items if overlaps(tokens(text), tokens(item))])
        for doc_id, text in rows
    ]
    marked_df = mark_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    )
    assert 50 < sum(bool(item_ids) for _, item_ids in expected) < 250
    assert to_sorted_tuples(
        marked_df.select("doc_id", "item_ids").collect()
    ) == to_sorted_tuples(expected)
    extended_seeds_df = mark_contamination(
        make_documents_df(spark, rows), benchmark(spark, items), contexts_per_seed=0
    )
    assert to_sorted_tuples(extended_seeds_df.collect()) == to_sorted_tuples(
        marked_df.collect()
    )


def test_contexts_per_seed_does_not_affect_results_for_similar_items(spark):
    rng = random.Random(3)
    template = generate_text(rng, 24).split()

    def generate_variant(num_words: int, substitution_rate: float) -> str:
        words = template[rng.randrange(5) :][:num_words]
        return " ".join(
            rng.choice("xyz") if rng.random() < substitution_rate else word
            for word in words
        )

    items = [
        (i, generate_variant(rng.choice([8, 9, 10, 13, 20]), 0.2)) for i in range(40)
    ]
    rows = [(i, generate_variant(rng.randint(7, 20), 0.25)) for i in range(200)]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = benchmark(spark, items)
    baseline, *other_results = (
        mark_contamination(documents_df, benchmark_df, limit).collect()
        for limit in (99, 4, 0)
    )
    contaminated_ids = {
        i
        for i, text in rows
        if any(overlaps(text.split(), t.split()) for _, t in items)
    }
    assert 40 < len(contaminated_ids) < 160
    assert {row.doc_id for row in baseline if row.contaminated} == contaminated_ids
    for row in baseline:
        assert row.item_ids == [
            i for i, t in items if overlaps(row.text.split(), t.split())
        ]
    assert all(
        to_sorted_tuples(result) == to_sorted_tuples(baseline)
        for result in other_results
    )


def test_duplicate_and_substring_items_are_all_reported(spark):
    words = generate_text(random.Random(2), 30).split()
    full_text = " ".join(words)
    excerpt = " ".join(words[8:22])
    benchmark_df = benchmark(spark, [(1, full_text), (2, full_text), (3, excerpt)])
    marked_df = mark_contamination(
        make_documents_df(spark, [(1, full_text), (2, " ".join(words[:12]))]),
        benchmark_df,
    )
    assert to_sorted_tuples(marked_df.select("doc_id", "item_ids").collect()) == [
        (1, [1, 2, 3]),
        (2, [1, 2]),
    ]


def test_short_items_require_full_match(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices("ab", k=i % 9))) for i in range(36)]
    rows = [(i, ", ".join(rng.choices("ABabc", k=i % 40))) for i in range(120)]
    short_items = {
        i: text for i, text in items if 0 < len(tokens(text)) < MIN_ITEM_TOKENS
    }
    expected = [
        (
            doc_id,
            [
                i
                for i in short_items
                if f" {short_items[i]} " in f" {' '.join(tokens(text))} "
            ],
        )
        for doc_id, text in rows
    ]
    assert {i % 9 for _, item_ids in expected for i in item_ids} == set(
        range(1, MIN_ITEM_TOKENS)
    )
    marked_df = mark_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    )
    assert to_sorted_tuples(
        marked_df.select("doc_id", "short_item_ids").collect()
    ) == to_sorted_tuples(expected)


def test_short_item_matches_are_logged_or_dropped(spark, caplog):
    documents_df = make_documents_df(
        spark, [(1, "So, who wrote THIS play?"), (2, "who wrote that play")]
    )
    benchmark_df = benchmark(spark, [(7, "Who wrote this play"), (8, "absent")])
    assert drop_contaminated(documents_df, benchmark_df).count() == 2
    assert caplog.messages == ["short benchmark item 7 is in 1 of the documents kept"]
    clean_df = drop_contaminated(documents_df, benchmark_df, drop_short_matches=True)
    assert [row.doc_id for row in clean_df.collect()] == [2]


def test_common_phrase_produces_no_candidate_pairs(spark):
    rng = random.Random(5)
    phrase = "which of the following is the best"
    items = [
        (i, f"{phrase} " + " ".join(f"q{i}w{n}" for n in range(8))) for i in range(600)
    ]
    rows = [
        (i, f"{generate_text(rng, 9)} {phrase} {generate_text(rng, 9)}")
        for i in range(600)
    ]
    documents_df = make_documents_df(
        spark, [*rows, (-1, items[77][1].replace("q77w1", "other"))]
    )
    hits_df, _ = _find_seed_hits(
        to_keyed_documents(documents_df), benchmark(spark, items), 512
    )
    assert hits_df.filter("doc >= 0").isEmpty()
    contaminated_df = mark_contamination(documents_df, benchmark(spark, items)).filter(
        "contaminated"
    )
    assert to_sorted_tuples(contaminated_df.select("doc_id", "item_ids").collect()) == [
        (-1, [77])
    ]


def test_handles_edge_case_rows_and_text_variants(spark):
    rng = random.Random(1)
    item = generate_text(rng, 20)
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    benchmark_df = benchmark(
        spark, [(4, item), (4, item), (9, item), (1, None), (2, ""), (None, cjk_item)]
    )
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "same id, other text"),
        (None, "no id"),
    ]
    contaminated_rows = [
        (50, item.upper().replace(" ", "!!\n“")),
        (None, item),
        (51, item),
        (51, item),
    ]
    contaminated_rows += [
        (52, f"{generate_text(rng, 100_000)} {item}"),
        (53, f"寒来{cjk_item[:7]}暑{cjk_item[8:]}往"),
    ]
    marked_rows = mark_contamination(
        make_documents_df(spark, clean_rows + contaminated_rows), benchmark_df
    ).collect()
    assert to_sorted_tuples(
        (r.doc_id, r.text) for r in marked_rows if r.contaminated
    ) == to_sorted_tuples(contaminated_rows)
    assert [r[2:] for r in marked_rows if r.doc_id == 52] == [
        (True, [4, 9], WINDOW_TOKENS, 100_000, [])
    ]
    assert [r[2:] for r in marked_rows if r.doc_id == 0] == [(False, [], 0, None, [])]
    clean_df = drop_contaminated(
        make_documents_df(spark, clean_rows + contaminated_rows), benchmark_df
    )
    assert to_sorted_tuples(clean_df.collect()) == to_sorted_tuples(clean_rows)
    assert drop_contaminated(
        make_documents_df(spark, contaminated_rows), benchmark(spark, [])
    ).count() == len(contaminated_rows)


def test_detects_sample_contamination_without_false_positives(
    spark, sample_dir, sample_texts
):
    items = queries.read_corpus_table(spark, sample_dir, "benchmark").collect()
    passages = [" ".join(tokens(item.text)) for item in items]
    normalised_texts = {
        doc_id: " ".join(tokens(text)) for doc_id, text in sample_texts.items()
    }
    exact_match_ids = {
        doc_id
        for doc_id, text in normalised_texts.items()
        if any(p in text for p in passages)
    }
    contaminated_rows = (
        queries.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert exact_match_ids and exact_match_ids <= {
        row.doc_id for row in contaminated_rows
    }
    tokens_by_item_id = {item.item_id: tokens(item.text) for item in items}
    assert all(
        overlaps(normalised_texts[r.doc_id].split(), tokens_by_item_id[i])
        for r in contaminated_rows
        for i in r.item_ids
    )
