"""Byte-level BPE encoding and decoding of a corpus, without a shuffle."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from skyledger.llm import batches, spans
from skyledger.llm.batches import Columns, Tokens
from skyledger.llm.merging import Vocabulary, merge_pairs
from skyledger.llm.pre_tokens import split_pre_tokens
from skyledger.llm.workers import prepare_workers

# Merges run once per distinct pre-token in a chunk, so larger chunks repeat less work.
_CHUNK_BYTES = 4 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> Tokens:
    """Return the concatenated token ids of all texts and the offsets that delimit each text."""
    pre_tokens, text_offsets = split_pre_tokens(texts)
    pre_tokens = pre_tokens.dictionary_encode()

    # A pre-token in the vocabulary maps to a single token, even if merges would not produce it.
    vocab_ids = pc.index_in(pre_tokens.dictionary, vocabulary.tokens)
    in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
    merged = merge_pairs(
        *batches.flatten(pre_tokens.dictionary.filter(~in_vocab)), vocabulary
    )
    singletons = pa.ListArray.from_arrays(
        np.arange(in_vocab.sum() + 1), vocab_ids.drop_null()
    )
    positions = (
        np.where(in_vocab, len(merged) + np.cumsum(in_vocab), np.cumsum(~in_vocab)) - 1
    )

    ids = pa.concat_arrays([merged, singletons]).take(
        positions[pre_tokens.indices.to_numpy()]
    )
    return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
        np.int64
    )


def _decode_token_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    tokens = vocabulary.tokens.take(
        pa.array(ids, mask=(ids < 0) | (ids >= vocabulary.size))
    )
    separator = pa.scalar(b"", pa.large_binary())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), separator)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` of each document, adding ``token_ids`` and ``n_tokens``.

    Pre-tokens are encoded independently, and special token strings are treated as ordinary text.
    Ids are returned as an array or, if ``packed`` is set, as little-endian uint32 bytes that a
    trainer can memory-map. ``round_trip`` also adds the ``decoded`` column, avoiding the second
    Python worker per task that a separate call to ``decode`` would need.

    Null text is treated as empty and has no tokens. Invalid UTF-8 becomes the replacement
    character. Long texts are encoded in chunks. Time and memory are roughly linear in text
    length, even if the text is one long pre-token.
    """
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(texts: pa.Array) -> Tokens:
        return encode_texts(batches.decode_texts(texts), vocab_bc.value)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = batches.tokenize_in_chunks(tokenize, chunk["text"], _CHUNK_BYTES)
        if packed:
            id_bytes = ids.astype(_TOKEN_ID_DTYPE).view(np.uint8)
            token_ids = batches.unflatten(id_bytes, offsets * _TOKEN_ID_DTYPE.itemsize)
        else:
            token_ids = pa.ListArray.from_arrays(offsets, ids)
        decoded = (
            {"decoded": _decode_token_ids(ids, offsets, vocab_bc.value)}
            if round_trip
            else {}
        )
        return {"token_ids": token_ids, "n_tokens": np.diff(offsets), **decoded}

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    schema += ", decoded binary" if round_trip else ""
    return batches.add_computed_columns(
        documents,
        encode_chunk,
        schema,
        _CHUNK_BYTES,
        text=batches.to_utf8_bytes("text"),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, either packed or an array, into a binary ``decoded`` column.

    The result is null if the ids are null, contain a null or unknown id, or have a packed length
    that is not a multiple of four bytes.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.col("token_ids")

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        if pa.types.is_list(token_ids.type):
            flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
            offsets = spans.sizes_to_offsets(
                token_ids.value_lengths().fill_null(0).to_numpy()
            )
        else:
            data, offsets = batches.flatten(token_ids)
            flat_ids = data.view(_TOKEN_ID_DTYPE)
            offsets = offsets // _TOKEN_ID_DTYPE.itemsize
        decoded = _decode_token_ids(flat_ids, offsets, vocab_bc.value).cast(pa.binary())
        return pc.if_else(token_ids.is_valid(), decoded, None)

    if df.select(ids).schema[0].dataType == BinaryType():
        ids = F.when(F.length(ids) % _TOKEN_ID_DTYPE.itemsize == 0, ids)
    prepare_workers(df.sparkSession)
    return df.withColumn("decoded", decode_udf(ids))
