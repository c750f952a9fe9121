import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
import tiktoken
from tokenizers import Regex, pre_tokenizers

from skyledger.llm import queries
from skyledger.llm.byte_bpe import decode, encode, encode_texts
from skyledger.llm.merging import Vocabulary
from skyledger.llm.pre_tokens import SPLIT_PATTERN, split_pre_tokens
from skyledger.llm.rank_queue import RankQueue
from skyledger.llm.tokenizer_files import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, to_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(resolve_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    tokens = vocabulary.tokens.to_pylist()
    ranks = {token: rank for rank, token in enumerate(tokens) if token is not None}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(texts: list[str], vocabulary: Vocabulary) -> None:
    token_ids, offsets = encode_texts(texts, vocabulary)
    reference_encoding = build_tiktoken_encoding(vocabulary)
    for text, actual_ids in zip(texts, np.split(token_ids, offsets[1:-1]), strict=True):
        assert actual_ids.tolist() == reference_encoding.encode_ordinary(text), text[
            :200
        ]


def test_rank_queue_pops_in_ascending_order():
    rng = np.random.default_rng(0)
    queue = RankQueue(300_000)
    ranks = np.append(
        rng.integers(0, 310_000, 2_000), [0, 0, 63, 64, 4_095, 4_096, 299_999]
    )
    queue.push(ranks, np.arange(len(ranks)))
    for expected in np.unique(ranks[ranks < 300_000]):
        rank, positions = queue.pop()
        assert (rank, sorted(positions)) == (
            expected,
            list(np.flatnonzero(ranks == expected)),
        )
    assert not queue


def test_pre_tokens_match_regex_split():
    rng = random.Random(0)
    pre_tokenizer = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    texts = [
        "".join(rng.choices("''  \n\xa0strevmld1.", k=rng.randint(0, 9)))
        for _ in range(30_000)
    ]
    code_points = [*range(0xD800), *range(0xE000, 0x34000), 0xE0041, 0x10FFFF]
    texts += ["".join(f"a{chr(code)}1{chr(code)}" for code in code_points)]
    pre_tokens, offsets = split_pre_tokens(texts)
    pre_tokens = [pre_token.decode() for pre_token in pre_tokens.to_pylist()]
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        assert pre_tokens[start:end] == [
            match for match, _ in pre_tokenizer.pre_tokenize_str(text)
        ]


@pytest.mark.parametrize(
    "name", [queries.BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_random_texts_match_tiktoken(name):
    rng = random.Random(0)
    vocabulary = Vocabulary.read(resolve_tokenizer_path(name))
    tokens = [token.decode(errors="ignore") for token in vocabulary.tokens.to_pylist()]
    edge_cases = [*" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\x00'sS0٣é漢🙂-=\u0301"]
    edge_cases += ["'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(choices, k=30))
        for choices in (tokens, edge_cases)
        for _ in range(600)
    ]
    assert_matches_tiktoken(texts, vocabulary)


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)})
    tokens += [bytes([byte]) for byte in range(256)]
    vocabulary = Vocabulary(
        dict(zip(tokens, rng.sample(range(400), len(tokens)), strict=True))
    )
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(40)]
    assert_matches_tiktoken(texts, vocabulary)


def test_encodes_very_long_pre_tokens(vocabulary):
    letters = "".join(random.Random(1).choices("etaoinshr", k=60_000))
    assert_matches_tiktoken(
        ["a" * 60_001, "=" * 30_003, "漢字" * 8_000, letters], vocabulary
    )
    assert len(encode_texts(["a" * 2_000_000], vocabulary)[0]) == 500_000


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip(spark, vocabulary, packed):
    documents_df = make_documents_df(
        spark, list(enumerate(EDGE_CASE_TEXTS)), partitions=8
    )
    decoded_df = decode(
        encode(documents_df, vocabulary, packed=packed), vocabulary
    ).orderBy("doc_id")
    assert [bytes(r.decoded) for r in decoded_df.collect()] == [
        (t or "").encode() for t in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("array<long>", [[64], None, [64, None], [-1], [50_256], [1 << 40]]),
        ("binary", [b"@\0\0\0", None, b"@\0\0", b"\xff\xff\xff\xff"]),
    ],
)
def test_invalid_token_ids_decode_to_null(spark, vocabulary, kind, values):
    encoded_df = spark.createDataFrame(
        [(value,) for value in values], f"token_ids {kind}"
    ).coalesce(1)
    decoded = [row.decoded for row in decode(encoded_df, vocabulary).collect()]
    assert decoded == [b"a"] + [None] * (len(values) - 1)


def test_sample_digests_match_tiktoken(spark, sample_dir, sample_texts, vocabulary):
    encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in sample_texts.items():
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        digests = (
            sha256(content).hexdigest()
            for content in (token_ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert to_sorted_tuples(
        queries.byte_bpe_round_trip(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
