"""Named corpus queries. Each takes a SparkSession and a directory of input tables.

Where an operator returns full texts, the query reports their digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import byte_bpe
from skyledger.llm.batches import to_utf8_bytes
from skyledger.llm.decontamination import mark_contamination
from skyledger.llm.language_id import identify_language, learn_profiles
from skyledger.llm.merging import Vocabulary
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.tokenizer_files import resolve_tokenizer_path
from skyledger.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from skyledger.sources.tables import table_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# URL filter rules for the crawl, as (verdict, host, path prefix).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings duplicated in the corpus and report per-document results."""
    return remove_repeated_bytes(_texts(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and report per-document results."""
    single_spaced = F.trim(F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_texts(spark, data_dir), window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(_texts(spark, data_dir), shingle_words=3, distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the ids for evaluation.

    Rows with a null id are in neither the training set nor the held-out set.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_corpus_table(spark, data_dir, "documents")
    return identify_language(
        documents, learn_profiles(documents.filter(~is_held_out))
    ).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contamination(_texts(spark, data_dir), benchmark).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching ``URL_RULES`` entry to each page. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of it fits a 4,096-token context window."""
    texts = _texts(spark, data_dir).withColumn(
        "n_bytes", F.length(to_utf8_bytes("text")).cast("long")
    )
    return count_tokens(
        texts, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), limit=4_096
    ).drop("text")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    encoded = byte_bpe.encode(
        _texts(spark, data_dir), vocabulary, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
