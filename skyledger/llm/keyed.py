"""Join keys for attaching per-document results to their source rows."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["doc", "tag"]
KEY_SCHEMA = "doc long, tag long"

_MAX_DOC_ID = (1 << 63) - 1


def named(column: str) -> Column:
    """Reference a top-level column, quoting its name to allow special characters."""
    return F.col("`" + column.replace("`", "``") + "`")


def to_keyed_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc``, ``tag``, ``text`` and a ``rest`` struct containing all other columns.

    ``doc`` is ``doc_id`` as a long, with null mapped to the maximum value, and ``tag`` is a hash
    of the text. This composite key is never null, distinguishes rows that share an id, and
    distributes duplicate texts evenly. Steps that read all four columns reuse a single shuffle of
    the documents.
    """
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64("text").alias("tag"),
        F.col("text").alias("text"),
        F.struct(*map(named, documents.drop("text").columns)).alias("rest"),
    )


def original_columns(documents: DataFrame) -> list[Column]:
    """Return expressions that restore the columns of ``documents`` from their keyed form."""
    packed_columns = documents.drop("text").columns
    return [
        (F.col("rest")[name] if name in packed_columns else F.col("text")).alias(name)
        for name in documents.columns
    ]


def take_keys(chunk: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, np.ndarray]:
    """Return a chunk's key columns at the given row indices."""
    return {name: chunk[name].to_numpy()[row_indices] for name in KEY}


def unnest(lists: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    elements = pa.RecordBatch.from_struct_array(lists.flatten())
    fields = {
        name: elements[name].to_numpy(zero_copy_only=False)
        for name in elements.column_names
    }
    return np.repeat(np.arange(len(lists)), sizes), fields
