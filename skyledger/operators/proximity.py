"""Exact nearest-neighbour and radius searches that scale linearly regardless of point density.

A fixed-grid join pairs every point in a cell with every point in the surrounding cells, which is
quadratic in dense regions. Both searches avoid this by adapting the cell size to the density.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.operators.ranking import top_n_per_group
from skyledger.storage.scratch import materialize

# Distances are compared in whole metres, so a tied point can exceed a bound by this much.
_TIE_TOLERANCE_M = 1.5

# In a cell this small, points differ by little more than floating point noise.
_MIN_CELL_EDGE_M = 1e-6


def with_points(locations: DataFrame) -> DataFrame:
    """Filter to valid coordinates and replace latitude and longitude with a ``point`` column."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    valid = locations.filter(geo.is_valid_coordinate(latitude, longitude))
    return valid.withColumn("point", geo.to_point(latitude, longitude)).drop(
        latitude, longitude
    )


def _explode_grid_levels(points: DataFrame, max_cell_size: float) -> DataFrame:
    """Emit a row with ``edge`` and ``cell`` per point and grid level (1 m, 2 m, 4 m and so on)."""
    cell_sizes = [2**power for power in range(math.ceil(math.log2(max_cell_size)) + 1)]
    exploded = points.withColumn("edge", F.explode(F.lit(cell_sizes)))
    return exploded.withColumn("cell", geo.grid_cell(F.col("point"), F.col("edge")))


def find_nearest_neighbours(
    locations: DataFrame, k: int = 5, max_distance_m: int = 150_000
) -> DataFrame:
    """Return each location's ``k`` nearest neighbours within ``max_distance_m``.

    Any cell containing a location and ``k`` others gives an upper bound on its search radius. The
    search uses the grid level whose cell size roughly matches that radius. Ties are broken by
    name, in ascending order.
    """
    max_radius = max_distance_m + _TIE_TOLERANCE_M
    point = F.col("point")
    points = with_points(locations).select("city_name", "point")
    # Among locations with identical coordinates, only the first k + 1 by name can be neighbours.
    candidates = top_n_per_group(points, ["point"], ["city_name"], k + 1)
    index = _explode_grid_levels(candidates, max_radius)

    dense_cells = (
        index.groupBy("edge", "cell")
        .agg(
            F.count("*").alias("members"),
            F.struct(*[F.min(point[axis]).alias(axis) for axis in geo.AXES]).alias(
                "low"
            ),
            F.struct(*[F.max(point[axis]).alias(axis) for axis in geo.AXES]).alias(
                "high"
            ),
        )
        .filter(F.col("members") > k)
    )
    far_corner_dist = geo.norm(
        [
            F.greatest(point[a] - F.col("low")[a], F.col("high")[a] - point[a])
            for a in geo.AXES
        ]
    )
    probes = (
        _explode_grid_levels(points, max_radius)
        .join(dense_cells, ["edge", "cell"], "left")
        .groupBy("city_name", "point")
        .agg(
            F.least(F.min(far_corner_dist) + _TIE_TOLERANCE_M, F.lit(max_radius)).alias(
                "reach"
            )
        )
        .withColumn("edge", F.pow(2, F.ceil(F.log2("reach"))).cast("int"))
        .withColumn(
            "cell", F.explode(geo.neighbor_cells(point, F.col("reach"), F.col("edge")))
        )
    )

    targets = index.select(
        "edge", "cell", F.col("city_name").alias("neighbour"), point.alias("at")
    )
    pairs = (
        probes.join(targets, ["edge", "cell"])
        .filter(F.col("city_name") != F.col("neighbour"))
        .filter(geo.chord_distance_m(point, F.col("at")) <= F.col("reach"))
        .select(
            "city_name",
            "neighbour",
            geo.distance_m(point, F.col("at")).alias("distance_m"),
        )
        .filter(F.col("distance_m") <= max_distance_m)
    )
    order_by = ["distance_m", "neighbour"]
    nearest = top_n_per_group(pairs, ["city_name"], order_by, k, "neighbour_rank")
    return nearest.select("city_name", "neighbour", "neighbour_rank", "distance_m")


def _build_patches(members: DataFrame, cell_size: float, sample_size: int) -> DataFrame:
    """Split cliques into patches, one per grid cell, each with a sample of its distinct points."""
    cell = geo.grid_cell(F.col("point"), cell_size).alias("cell")
    points = members.groupBy("clique", cell, "point").agg(F.min("node").alias("node"))
    sampled = top_n_per_group(
        points, ["clique", "cell"], [F.xxhash64("point")], sample_size + 1
    )
    return sampled.groupBy("clique", "cell").agg(
        F.min("node").alias("node"),
        F.collect_list("point").alias("witnesses"),
        ((F.count("*") <= sample_size) | F.lit(cell_size < _MIN_CELL_EDGE_M)).alias(
            "complete"
        ),
    )


def _filter_candidate_pairs(
    pairs: DataFrame, cell_size: float, radius_m: int
) -> DataFrame:
    """Keep the patch pairs ``(one, other)`` that are ``linked`` or cannot be ruled out yet."""
    left, right = F.col("one"), F.col("other")

    def has_match_in_right(start: Column) -> Column:
        return F.exists(
            right["witnesses"], lambda end: geo.distance_m(start, end) <= radius_m
        )

    nearby = pairs.filter(
        geo.min_cell_distance_m(left["cell"], right["cell"], cell_size)
        <= radius_m + _TIE_TOLERANCE_M
    )
    flagged = nearby.withColumn(
        "linked", F.exists(left["witnesses"], has_match_in_right)
    )
    candidates = flagged.filter(
        F.col("linked") | ~(left["complete"] & right["complete"])
    ).select(
        *[
            F.struct(*[f"{side}.{name}" for name in ("clique", "cell", "node")]).alias(
                side
            )
            for side in ("one", "other")
        ],
        F.struct(left["clique"].alias("one"), right["clique"].alias("other")).alias(
            "cliques"
        ),
        "linked",
    )
    return materialize(candidates, "patch-pairs")


def _refine_patch_pairs(pairs: DataFrame, patches: DataFrame) -> DataFrame:
    """Expand each patch pair into the pairs of its child patches at the next finer grid level."""
    parent = F.struct("clique", geo.grid_cell(F.col("cell"), 2).alias("cell")).alias(
        "parent"
    )
    for side in ("one", "other"):
        join_key = F.struct(f"{side}.clique", f"{side}.cell")
        children = patches.select(parent, F.struct(*patches.columns).alias(side))
        pairs = pairs.withColumn("parent", join_key).drop(side).join(children, "parent")
    return pairs.select("one", "other")


def link_nearby(
    points: DataFrame, radius_m: int, within: Sequence[str] = (), sample_size: int = 12
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connectivity as all pairs within ``radius_m``.

    ``points`` needs ``node`` and ``point`` columns. Only rows matching on ``within`` are linked.

    Points in a cell whose diagonal is within the radius form a clique and need one edge each. Two
    cliques need only one edge between them if any pair of their points is in range. A small sample
    from each nearly always decides this; otherwise the cell size is halved until it does.
    """
    cell_size = (
        2
        * geo.EARTH_RADIUS_M
        * math.sin(radius_m / (2 * geo.EARTH_RADIUS_M))
        / math.sqrt(3)
    )
    clique = F.struct(geo.grid_cell(F.col("point"), cell_size).alias("cell"), *within)
    members = points.select("node", "point", clique.alias("clique"))
    patches = materialize(_build_patches(members, cell_size, sample_size), "patches")
    hubs = patches.select("clique", F.col("node").alias("other"))
    edge_dfs = [
        members.join(hubs, "clique").select(F.col("node").alias("one"), "other")
    ]

    # Cliques in range are at most this many cells apart. Blocks twice as wide limit probe fan-out.
    max_offset = math.floor((radius_m + _TIE_TOLERANCE_M) / cell_size) + 1
    cell = F.col("cell")
    patch = F.struct(*patches.columns)
    group_cols = [F.col("clique")[name].alias(name) for name in within]
    probe_block = F.explode(geo.neighbor_cells(cell, max_offset, 2 * max_offset))
    probes = patches.select(*group_cols, probe_block.alias("block"), patch.alias("one"))
    target_block = geo.grid_cell(cell, 2 * max_offset)
    targets = patches.select(
        *group_cols, target_block.alias("block"), patch.alias("other")
    )
    pairs = probes.join(targets, [*within, "block"]).filter("one.cell < other.cell")

    while True:
        candidates = _filter_candidate_pairs(pairs, cell_size, radius_m)
        linked = candidates.filter("linked")
        edge_dfs.append(linked.selectExpr("one.node AS one", "other.node AS other"))
        unresolved = candidates.filter("NOT linked").join(
            linked, "cliques", "left_anti"
        )
        if unresolved.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        cell_size /= 2
        to_refine = unresolved.select(F.explode(F.array("cliques.*")).alias("clique"))
        refined = _build_patches(
            members.join(to_refine, "clique", "left_semi"), cell_size, sample_size
        )
        pairs = _refine_patch_pairs(unresolved, materialize(refined, "patches"))
