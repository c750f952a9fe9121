"""Check that processing a text in chunks gives the same result as processing it whole."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import batches, spaced_seeds
from skyledger.llm.byte_bpe import encode_texts
from skyledger.llm.merging import Vocabulary
from skyledger.llm.queries import BYTE_BPE_RANKS_FILE
from skyledger.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import generate_text

WHITESPACE = [" ", " ", "\n", "\r\n", "\x85", "\xa0", "\u3000", "\x1c"]
TEXT_FRAGMENTS = [*WHITESPACE, "'s", "a", "é", "漢", "12", "!"]


def make_variable_length_texts(count: int) -> pa.Array:
    rng = random.Random(count)
    texts = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 3, 80])))
        for _ in range(count)
    )
    return pa.array([text.encode() for text in texts], pa.binary())


def make_keyed_batch(texts: pa.Array) -> pa.RecordBatch:
    ids = np.arange(len(texts))
    return pa.record_batch({"doc": ids, "tag": ids, "text": texts})


@pytest.mark.parametrize("max_bytes", [1, 50])
def test_chunking_does_not_change_tokens(max_bytes):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    texts = make_variable_length_texts(100)

    def encode(raw_texts: pa.Array):
        return encode_texts(batches.decode_texts(raw_texts), vocabulary)

    for tokenize in (encode, spaced_seeds._hash_tokens):
        np.testing.assert_equal(
            batches.tokenize_in_chunks(tokenize, texts, max_bytes), tokenize(texts)
        )


def test_block_size_does_not_change_seeds(monkeypatch):
    def collect_seeds() -> list[tuple]:
        blocks = spaced_seeds.seeds_of(
            [make_keyed_batch(make_variable_length_texts(30))]
        )
        block_columns = (
            [column.tolist() for column in block.values()] for _, block in blocks
        )
        return sorted(
            row for columns in block_columns for row in zip(*columns, strict=True)
        )

    expected = collect_seeds()
    monkeypatch.setattr(spaced_seeds, "_SEEDS_AT_ONCE", 7)
    assert expected and collect_seeds() == expected


def test_seeding_peak_memory_is_small_multiple_of_text_size():
    text = f"{generate_text(random.Random(0), 10_000)} ".encode() * 100
    batch = make_keyed_batch(pa.array([text]))
    tracemalloc.start()
    seed_count = sum(len(block["seed"]) for _, block in spaced_seeds.seeds_of([batch]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert seed_count == sum(1_000_000 - len(mask) + 1 for mask in spaced_seeds.MASKS)
    assert peak_bytes < 10 * len(text)
