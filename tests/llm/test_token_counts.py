import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skyledger.llm import prefix_counter, queries
from skyledger.llm.prefix_counter import PrefixCounter
from skyledger.llm.token_counts import add_prefix_counts, count_tokens
from skyledger.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


def count_prefix_tokens(tokenizer, text: str | None) -> list[int]:
    text = text or ""
    return [len(tokenizer.encode(text[:size])) for size in range(len(text) + 1)]


def test_every_prefix_matches_reencoding(model, library, monkeypatch):
    monkeypatch.setattr(prefix_counter, "_MOST_REMEMBERED", 5_000)
    rng = random.Random(0)
    counter = PrefixCounter(model.read_bytes())
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(len(library))
    ]
    edge_cases = [
        " ",
        "   ",
        "▁",
        "\n",
        "\r",
        "\t",
        "\x00",
        "<s>",
        "<0x41>",
        "\U0010ffff",
        "𒀀",
        "=",
        "-",
    ]
    for choices in (
        pieces,
        edge_cases,
        edge_cases + pieces[259:300],
        [" ", "  ", " " * 15, "a"],
        ["a", "b"],
    ):
        texts = [
            "".join(rng.choices(choices, k=rng.randint(0, 25))) for _ in range(200)
        ]
        for text, prefix_counts in zip(texts, counter.tables(texts), strict=True):
            assert list(prefix_counts) == count_prefix_tokens(library, text), text


def test_prefix_counts_handle_edge_cases(spark, model, library):
    rows = add_prefix_counts(
        make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), model
    ).collect()
    assert [row.prefix_tokens for row in rows] == [
        count_prefix_tokens(library, row.text) for row in rows
    ]


def test_finds_longest_prefix_within_token_budget(spark, model, library):
    text = "Unquestionably the internationalisation of 𒀀 information"
    prefix_counts = count_prefix_tokens(library, text)
    limits = [None, -1, *range(prefix_counts[-1] + 2)]
    rows = count_tokens(
        make_documents_df(spark, [(n, text) for n in limits]), model, F.col("doc_id")
    ).collect()
    assert prefix_counts != sorted(prefix_counts) and len(rows) == len(limits)
    for row in rows:
        limit = prefix_counts[-1] + 99 if row.doc_id is None else max(row.doc_id, 0)
        max_length = max(
            size for size, count in enumerate(prefix_counts) if count <= limit
        )
        assert row[2:] == (
            prefix_counts[-1],
            prefix_counts[-1] > limit,
            max_length,
            prefix_counts[max_length],
        )


def test_long_texts_and_long_words(spark, model, library):
    texts = [
        "a" * 300_001,
        " " * 50_003 + "x",
        "漢字" * 40_000,
        generate_text(random.Random(1), 50_000),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, list(enumerate(texts))), model, 4_096
    ).orderBy("doc_id")
    assert [row.n_tokens for row in counts_df.collect()] == list(
        map(len, library.encode(texts))
    )


def test_sample_counts_match_sentencepiece(spark, sample_dir, sample_texts, library):
    counts = {
        doc_id: len(library.encode(text)) for doc_id, text in sample_texts.items()
    }
    expected = [
        (d, len(sample_texts[d].encode()), n, n > 4_096) for d, n in counts.items()
    ]
    actual = queries.token_counts(spark, sample_dir).collect()
    assert to_sorted_tuples(row[:4] for row in actual) == to_sorted_tuples(expected)
