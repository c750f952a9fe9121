"""Exact token counts, budgets and truncation for a SentencePiece BPE model.

Results come from a lookup table of token counts per prefix, so text is encoded only once and
never shuffled. Counts exclude BOS and EOS tokens, and special token strings are treated as plain
text. Null text is treated as empty. Each text is processed whole, using memory proportional to
its size.
"""

from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import batches
from skyledger.llm.batches import Columns
from skyledger.llm.prefix_counter import PrefixCounter

# Each distinct word is processed once per chunk, so larger chunks repeat less work.
_CHUNK_BYTES = 6 << 20


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> PrefixCounter:
    """Return one counter per process so that its cache of piece pairs is reused."""
    return PrefixCounter(model)


def _annotate_from_prefix_counts(
    documents: DataFrame,
    model_file: Path | str,
    build_columns: Callable[[list[np.ndarray], pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    model = Path(model_file).read_bytes()
    # Fail fast on the driver if the model is unsupported.
    _get_cached_counter(model)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        return build_columns(
            _get_cached_counter(broadcast_model.value).tables(
                batches.decode_texts(chunk["text"])
            ),
            chunk,
        )

    text = batches.to_utf8_bytes("text")
    return batches.add_computed_columns(
        documents, process_chunk, schema, _CHUNK_BYTES, text=text, **inputs
    )


def add_prefix_counts(documents: DataFrame, model_file: Path | str) -> DataFrame:
    """Add ``prefix_tokens``, where element ``n`` is the token count of ``text[:n]``."""
    schema = "prefix_tokens array<int>"
    return _annotate_from_prefix_counts(
        documents, model_file, lambda tables, _: {"prefix_tokens": tables}, schema
    )


def _fit_to_token_limit(tables: list[np.ndarray], chunk: pa.RecordBatch) -> Columns:
    def lookup_counts(table: np.ndarray, limit: int) -> tuple[int, int, int]:
        max_prefix_length = np.flatnonzero(table <= limit)[-1]
        return table[-1], max_prefix_length, table[max_prefix_length]

    limits = chunk["limit"].to_numpy()
    total_tokens, prefix_chars, prefix_tokens = np.array(
        list(map(lookup_counts, tables, limits))
    ).T
    return {
        "n_tokens": total_tokens,
        "over_limit": total_tokens > limits,
        "fitting_chars": prefix_chars,
        "fitting_tokens": prefix_tokens,
    }


def count_tokens(
    documents: DataFrame, model_file: Path | str, limit: int | Column
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and the size of the longest prefix within ``limit``.

    ``fitting_chars`` is the length of the longest prefix that encodes on its own to at most
    ``limit`` tokens, and ``fitting_tokens`` is its token count. Use ``left(text, fitting_chars)``
    to truncate. A longer prefix can have fewer tokens, so binary search would not work.
    The limit may vary by row. A null limit means unlimited, and a negative one is treated as 0.
    """
    unlimited = F.lit(np.iinfo(np.int64).max)
    return _annotate_from_prefix_counts(
        documents,
        model_file,
        _fit_to_token_limit,
        "n_tokens long, over_limit boolean, fitting_chars long, fitting_tokens long",
        limit=F.greatest(F.coalesce(F.lit(limit).cast("long"), unlimited), F.lit(0)),
    )
