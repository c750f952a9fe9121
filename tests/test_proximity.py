"""Tests comparing proximity searches with brute-force results on edge cases for a grid index."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components
from skyledger.operators.proximity import link_nearby, with_points
from skyledger.plans.places import queries
from skyledger.plans.statements import statement
from tests.builders import make_df, location, collect_sorted_tuples, write_tables
from tests.compare import assert_same_table, run_sql


def make_point_cluster(rng, latitude, longitude, width, count):
    offsets = [(rng.random() * width, rng.random() * width) for _ in range(count)]
    return [
        (latitude + north, (longitude + east + 180) % 360 - 180)
        for north, east in offsets
    ]


def make_dense_clusters():
    """Build dense clusters about 15 km apart, so only their closest points can be in range."""
    rng, points = Random(1), [(48.0, 2.0)] * 40
    for lat, gap in enumerate([0.125, 0.131, 0.133, 0.1345, 0.136]):
        points += make_point_cluster(rng, lat, 0, 0.03, 120) + make_point_cluster(
            rng, lat, 0.03 + gap, 0.03, 120
        )
    points += make_point_cluster(rng, 48, 2, 0.0001, 60) + make_point_cluster(
        rng, 47, 1, 3, 150
    )
    points += make_point_cluster(rng, -10, 179.8, 0.5, 40)
    points += [(89.8 + rng.random() / 5, rng.uniform(-180, 180)) for _ in range(30)]
    rng.shuffle(points)
    return [location(f"P{n}", *point) for n, point in enumerate(points)]


@pytest.mark.parametrize("query", [queries.nearest_locations, queries.location_groups])
def test_queries_match_brute_force_on_dense_clusters(spark, tmp_path, query):
    input_dir = write_tables(tmp_path, {"locations": make_dense_clusters()})
    assert_same_table(
        query(spark, input_dir).toArrow(), run_sql(statement(query.__name__), input_dir)
    )


def test_dense_cluster_produces_about_one_edge_per_point(spark):
    rows = [
        location(f"P{n}", *point)
        for n, point in enumerate(make_point_cluster(Random(2), 0, 0, 0.08, 5000))
    ]
    points_df = with_points(
        make_df(spark, "locations", rows).withColumnRenamed("city_name", "node")
    )
    assert link_nearby(points_df, 15_000).count() < 5050


def test_connected_components_contracts_long_chains_with_small_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    src_nodes = [node for node in range(2000) if node % 500 != 499]
    edges_df = session.createDataFrame(
        pa.table({"one": src_nodes, "other": [n + 1 for n in src_nodes]})
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            F.count("*").alias("nodes"),
        )
    )
    expected = [(first, first + 499, 500) for first in range(0, 2000, 500)]
    assert collect_sorted_tuples(components_df, "first", "last", "nodes") == expected
