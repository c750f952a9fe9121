"""Pipeline that cleans, deduplicates and tokenizes raw documents for training.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns, whatever the schema. All stages accept
an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import byte_bpe
from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.keyed import named
from skyledger.llm.language_id import identify_language, learn_profiles
from skyledger.llm.merging import Vocabulary
from skyledger.llm.queries import BYTE_BPE_RANKS_FILE, read_corpus_table
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.tokenizer_files import resolve_tokenizer_path
from skyledger.session import build_session
from skyledger.storage.scratch import materialize

# Text that only shares an alphabet with a known language scores up to about 0.30. Documents in a
# known language score higher, even short ones. Very short foreign text can pass by chance.
MIN_LANGUAGE_SCORE = 0.31


def _protect_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Prefix passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *(c if c in ("doc_id", "text") else f"input {c}" for c in docs.columns)
    )


def _restore_passthrough_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``_protect_passthrough_columns`` and drop any columns added by an operator."""
    return df.select(*map(named, _protect_passthrough_columns(docs).columns)).toDF(
        *docs.columns
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    If there are no labels to learn from, keep every document that contains a letter.
    """
    profiles = learn_profiles(docs)
    if not profiles.grams:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_protect_passthrough_columns(docs), profiles)
    return _restore_passthrough_columns(
        scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates and duplicate rows, keeping the first document per SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, dropping fully duplicated documents.

    ``n_chars`` is recomputed when the text changes.
    """
    deduped_df = remove_repeated_passages(_protect_passthrough_columns(docs), window=50)
    is_unchanged = F.col("n_removed") == 0
    kept_text = F.col("kept_text")
    updates = {
        name: F.when(is_unchanged, F.col(name)).otherwise(value)
        for name, value in (("text", kept_text), ("input n_chars", F.length(kept_text)))
        if name in deduped_df.columns
    }
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return _restore_passthrough_columns(filtered_df.withColumns(updates), docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table.

    Items short enough to match by chance only produce a warning when found; nothing is dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and a ``lossless`` round-trip flag."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    encoded_df = byte_bpe.encode(
        docs.select("doc_id", "text"), vocabulary, round_trip=True
    )
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run_stages(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Return ``documents`` followed by each stage's output, materialized as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {"documents": docs}
    for name, stage in STAGES:
        docs = results[name] = materialize(stage(spark, docs, sf_dir), name)
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the token ids of the remaining documents."""
    *_, tokenized_df = run_stages(spark, sf_dir).values()
    return tokenized_df


def main(argv: Sequence[str] | None = None) -> None:
    """Write the tokenized corpus and print the document count after each stage."""
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    options = parser.parse_args(argv)
    results = run_stages(
        SparkSession.getActiveSession() or build_session(), options.data
    )
    *_, tokenized_df = results.values()
    tokenized_df.write.parquet(options.output)
    for name, docs in results.items():
        print(f"{name}: {docs.count():,}")


if __name__ == "__main__":
    main()
