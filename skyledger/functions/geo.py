"""Geospatial points, distances and 3D grid indexing.

A point is a struct of Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres. This
avoids special cases at the poles and the antimeridian.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude in degrees are in range. NaN is invalid."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_point(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def norm(components: list[Column]) -> Column:
    """Return the Euclidean length of a vector."""
    return F.sqrt(sum(component * component for component in components))


def chord_distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the chord distance between two points, a lower bound on great-circle distance."""
    return norm([point_a[axis] - point_b[axis] for axis in AXES])


def distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two points, to the nearest metre."""
    half_angle = F.asin(
        F.least(chord_distance_m(point_a, point_b) / (2 * EARTH_RADIUS_M), F.lit(1.0))
    )
    return F.floor(half_angle * (2 * EARTH_RADIUS_M) + 0.5)


def grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing a point, for cells with edge length ``cell_size``."""
    return F.struct(*[F.floor(point[axis] / cell_size).alias(axis) for axis in AXES])


def neighbor_cells(
    point: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return every grid cell within ``radius`` of a point along all three axes."""
    xs, ys, zs = (
        F.sequence(
            F.floor((point[axis] - radius) / cell_size),
            F.floor((point[axis] + radius) / cell_size),
        )
        for axis in AXES
    )

    def build_cells_along_z(x: Column, y: Column) -> Column:
        return F.transform(
            zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
        )

    return F.flatten(
        F.transform(
            xs,
            lambda x: F.flatten(F.transform(ys, lambda y: build_cells_along_z(x, y))),
        )
    )


def min_cell_distance_m(cell_a: Column, cell_b: Column, cell_size: float) -> Column:
    """Return the minimum distance between two cells of the same grid."""
    cell_gaps = [
        F.greatest(F.abs(cell_a[axis] - cell_b[axis]) - 1, F.lit(0)) for axis in AXES
    ]
    return norm([gap * cell_size for gap in cell_gaps])
