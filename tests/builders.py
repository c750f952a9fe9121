"""Builders for small test inputs. All names, response bodies and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import INPUT_SCHEMAS

START = datetime(2025, 1, 1, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp that is ``hours`` hours after 2025-01-01 00:00 UTC."""
    return START + timedelta(hours=hours)


def location(name: str, latitude: float = 1.0, longitude: float = 2.0) -> dict:
    """Build a ``locations`` row."""
    return {"city_name": name, "latitude": latitude, "longitude": longitude}


def make_reading(
    city: str, hour: float, fetched: float = 1000, **values: object
) -> dict:
    """Build an ``hourly_history`` row, leaving unspecified variables null."""
    return {
        **location(city),
        "timestamp": at(hour),
        "fetched_at": at(fetched),
        **values,
    }


def body(hours: Iterable[float], **series: list) -> str:
    """Build a valid JSON response body."""
    timestamps = [f"{at(hour):%Y-%m-%dT%H:%M}" for hour in hours]
    return json.dumps({"hourly": {"time": timestamps, **series}})


def make_response(
    number: int, city: str, text: str | None, fetched: float = 2000, **overrides: object
) -> dict:
    """Build an ``api_responses`` row, by default a successful first attempt in its own run."""
    defaults = {
        "run_id": number,
        "attempt": 1,
        "http_status": 200,
        "fetched_at": at(fetched),
    }
    return {
        "response_id": number,
        "city_name": city,
        "body": text,
        **defaults,
        **overrides,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with UTC timestamps."""
    selected_df = df.select(*columns or df.columns)
    table = selected_df.toArrow().sort_by(
        [(name, "ascending") for name in selected_df.columns]
    )
    return [tuple(row.values()) for row in table.to_pylist()]
