"""Contract tests that every document operator must pass, regardless of other input columns."""

import random
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger import llm
from skyledger.llm import byte_bpe, chat, queries, simhash
from skyledger.llm.decontamination import drop_contaminated, mark_contamination
from skyledger.llm.language_id import identify_language, learn_profiles
from skyledger.llm.merging import Vocabulary
from skyledger.llm.piecewise_hash import add_piecewise_hashes
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.tokenizer_files import resolve_tokenizer_path
from skyledger.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    generate_text,
    count_text_shuffles,
)

TEXT = generate_text(random.Random(0), 60)


def benchmark(rows):
    return rows.sparkSession.createDataFrame([(1, TEXT)], "item_id long, text string")


def round_trip(rows):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))
    return byte_bpe.decode(byte_bpe.encode(rows, vocabulary), vocabulary)


def judge(rows):
    rules_df = rows.sparkSession.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    return apply_url_rules(
        rows.withColumn("url", F.concat(F.lit("x://com/de/"), "text")), rules_df
    )


def converse(rows):
    id_columns = dict.fromkeys(
        ["conv_id", "turn", "message_id", "seq"], F.col("doc_id")
    )
    events_df = rows.withColumns(
        {**id_columns, "kind": F.lit(chat.OPEN), "role": F.lit("assistant")}
    )
    return chat.parse_rendered_chat(
        chat.apply_chat_template(chat.reconstruct_messages(events_df))
    )


OPERATORS = {
    "repeated_bytes": remove_repeated_bytes,
    "language": lambda rows: identify_language(
        rows, learn_profiles(rows.withColumn("lang", F.lit("xx")))
    ),
    "contamination": lambda rows: mark_contamination(rows, benchmark(rows)),
    "drop_contaminated": lambda rows: drop_contaminated(rows, benchmark(rows)),
    "urls": judge,
    "token_counts": lambda rows: count_tokens(
        rows, resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE), 9
    ),
    "near_duplicates": simhash.drop_near_duplicates,
    "piecewise_hashes": lambda rows: add_piecewise_hashes(rows, fingerprint="text"),
    "chat": converse,
    "byte_bpe": round_trip,
    "repeated_passages": remove_repeated_passages,
}


def get_internal_column_names() -> list[str]:
    """Return the package's snake_case string literals, a superset of its internal column names."""
    source = "".join(
        file.read_text() for file in Path(llm.__file__).parent.glob("*.py")
    )
    return sorted(set(re.findall(r'"([a-z_]+)"', source)) - {"doc_id", "text"})


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    base_df = make_documents_df(
        spark, [(1, TEXT), (2, f"{TEXT} more"), (3, None), (None, "short")]
    )
    extra_columns = [*get_internal_column_names(), "a.b", "`odd` name"]
    wide_df = base_df.select(
        "*", *(F.lit("mine").alias(column) for column in extra_columns)
    )
    expected_df = OPERATORS[name](base_df)
    actual_rows = OPERATORS[name](wide_df).collect()
    assert to_sorted_tuples(
        [row[c] for c in expected_df.columns] for row in actual_rows
    ) == to_sorted_tuples(expected_df.collect())
    if name != "chat":
        assert {
            row[c]
            for row in actual_rows
            for c in extra_columns
            if c not in expected_df.columns
        } == {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("name", ["repeated_bytes", "repeated_passages"])
def test_text_is_shuffled_once(spark, sample_dir, no_broadcasts, name):
    documents_df = queries.read_corpus_table(spark, sample_dir, "documents")
    assert count_text_shuffles(OPERATORS[name](documents_df)) == 1
