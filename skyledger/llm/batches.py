"""Handing texts to NumPy code in chunks of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.workers import prepare_workers

type Batches = Iterable[pa.RecordBatch]
type Columns = Mapping[str, np.ndarray | pa.Array | list]

# The tokens of some texts end to end, and the offsets that delimit the texts.
type Tokens = tuple[np.ndarray, np.ndarray]

# The work arrays for this much text stay in the processor's cache.
CHUNK_BYTES = 256 << 10

# What a row counts beside its text, so that a chunk of empty texts is bounded too.
ROW_BYTES = 64

_WHITESPACE_PATTERN = re.compile(rb"\s+")


def to_utf8_bytes(text: Column | str) -> Column:
    """Return a text as bytes. Null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def unique_column_name() -> str:
    """Return a column name that no input has."""
    return f"_{uuid4().hex}"


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all texts end to end, and the offsets that delimit the texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Undo ``flatten``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts that came as bytes. Invalid UTF-8 becomes the replacement character."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def chunks(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Regroup rows in order, so that a chunk has one row or at most ``max_bytes`` of ``text``."""
    held, room = [], max_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        before = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < len(batch):
            fitting = np.searchsorted(before, before[start] + room, "right") - 1
            stop = max(fitting, start if held else start + 1)
            held.append(batch.slice(start, stop - start))
            room -= before[stop] - before[start]
            if stop < len(batch):
                yield pa.concat_batches(held)
                held, room = [], max_bytes
            start = stop
    if held:
        yield pa.concat_batches(held)


def _find_split_offsets(data: np.ndarray, apart: int) -> Iterator[int]:
    """Yield places, at least ``apart`` bytes from each other, where white space follows a word."""
    start = apart
    while gap := _WHITESPACE_PATTERN.search(data, start):
        place, start = gap.span()
        if not data[:place][-4:].tobytes().decode(errors="replace")[-1].isspace():
            yield place
            start = place + apart


def tokenize_in_chunks(
    tokenize: Callable[[pa.Array], Tokens],
    texts: pa.Array,
    max_bytes: int = CHUNK_BYTES,
) -> Tokens:
    """Tokenize about ``max_bytes`` at a time, so that the work arrays do not grow with a text.

    Texts are cut only where white space follows a word. No token may reach across such a place.
    """
    data, offsets = flatten(texts)
    parts = [
        tokenize(unflatten(data[start:end], np.clip(offsets, start, end) - start))
        for start, end in pairwise(
            [0, *_find_split_offsets(data, max_bytes), len(data)]
        )
    ]
    tokens, borders = zip(*parts, strict=True)
    return np.concatenate(tokens), sum(borders)


def coalesce_batches(
    parts: Iterable[Columns], rows: int
) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate sets of NumPy columns until they have about ``rows`` rows."""

    def joined() -> dict[str, np.ndarray]:
        return {name: np.concatenate([part[name] for part in held]) for name in held[0]}

    held, count = [], 0
    for part in parts:
        held.append(part)
        count += len(next(iter(part.values())))
        if count >= rows:
            yield joined()
            held, count = [], 0
    if count:
        yield joined()


def align_batches_to_groups(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Move the borders of batches so that none parts a run of equal values in a column."""
    rest = []
    for batch in batches:
        batch = pa.concat_batches([*rest, batch])
        values = batch[column].to_numpy()
        border = np.flatnonzero(values[1:] != values[:-1]).max(initial=-1) + 1
        if border:
            yield batch.slice(0, border)
        rest = [batch.slice(border)]
    yield from rest


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def conform(values: np.ndarray | pa.Array | list, kind: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.record_batch(
        [conform(columns[field.name], field.type) for field in schema], schema
    )


def _release_memory() -> None:
    """Workers are kept between tasks, and the allocators would let each hold on to its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    rows: DataFrame, produce: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Turn the batches of each partition into new rows. Unsigned hashes become signed longs."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(columns, layout) for columns in produce(batches))
        _release_memory()

    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def add_computed_columns(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns that ``compute`` derives, row for row, from chunks of ``inputs``.

    One input must be named ``text``. No other column of the rows leaves the JVM.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(map(pa.RecordBatch.from_struct_array, arrays), chunk_bytes):
            yield _to_record_batch(compute(chunk), layout).to_struct_array()
        _release_memory()

    prepare_workers(rows.sparkSession)
    packed = F.struct(*(column.alias(name) for name, column in inputs.items()))
    result = unique_column_name()
    # The mark keeps the optimiser from running the function once more for a later filter.
    rows = rows.withColumn(result, run.asNondeterministic()(packed))
    return rows.withColumns({name: F.col(result)[name] for name in fields.names}).drop(
        result
    )
