"""Comparing a DataFrame with the result of a DuckDB statement over the same folder."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.schemas import INPUT_SCHEMAS
from skyledger.sources.tables import table_path

# Unrounded results of floating point arithmetic. All other doubles must match to the last bit.
APPROXIMATE_COLUMNS = {
    "avg_seconds",
    "baseline_stddev",
    "mean_abs_change",
    "mean_value",
    "stddev_deviation_c",
    "stddev_value",
    "z_score",
}


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = INPUT_SCHEMAS) -> pa.Table:
    """Run a statement with the input tables of a folder registered under their names."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                # Parquet statistics leave out NaN, and DuckDB would conclude that there is none.
                rows = connection.sql(
                    f"FROM read_parquet('{files}', can_have_nan = true)"
                )
                rows.create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalise_schema(table: pa.Table) -> pa.Table:
    """Drop time zone labels and nullability, in which the two engines differ."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _values_match(one: object, other: object, approximate: bool) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        if math.isnan(one) and math.isnan(other):
            return True
        if approximate:
            return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_table(
    actual: pa.Table, expected: pa.Table, approximate=frozenset()
) -> None:
    """Assert equal names, types and rows, in any row order."""
    actual, expected = _normalise_schema(actual), _normalise_schema(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    loose = APPROXIMATE_COLUMNS | set(approximate)
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=loose.__contains__)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=False)
        for index, (one, other) in enumerate(pairs):
            assert _values_match(one, other, name in loose), (
                f"{name} differs ({actual.num_rows} against {expected.num_rows} rows):\n"
                f"{actual.slice(index, 1).to_pylist()}\n{expected.slice(index, 1).to_pylist()}"
            )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames hold the same rows in the columns of the second."""
    assert_same_table(actual.select(expected.columns).toArrow(), expected.toArrow())
