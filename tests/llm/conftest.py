from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from skyledger.sources.tables import table_path


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so that joins are planned as for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def no_coalescing(spark) -> Iterator[None]:
    """Disable AQE shuffle partition coalescing to simulate large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the text of each sample document, keyed by ``doc_id``."""
    documents = pq.read_table(table_path(sample_dir, "documents")).to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))
