"""Spatial analysis of nearby locations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.functions.clock import HOUR, add_micros, utc_hour
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.exact import MILLION, to_millionths
from skyledger.functions.weather import is_severe
from skyledger.operators.graph import connected_components, relabel
from skyledger.operators.proximity import link_nearby, with_points
from skyledger.operators.salting import compute_salt
from skyledger.operators.series import split_into_overlapping_blocks, previous_timestamp
from skyledger.schemas import HOUR_KEY, LOCATION
from skyledger.storage.scratch import materialize

# Salt buckets per city, to limit join skew when a city is the neighbour of many locations.
_NEIGHBOUR_SALTS = 8


def find_moved_locations(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each city's stored coordinates that do not match its current configuration.

    ``distance_m`` to the configured location is null for an unlisted city or invalid coordinates.
    """
    stored = history.groupBy(LOCATION.names).agg(
        F.count("*").alias("row_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    coordinates = F.struct(latitude, longitude)
    point = F.when(
        geo.is_valid_coordinate(latitude, longitude), geo.to_point(latitude, longitude)
    )
    configured = locations.select(
        "city_name", coordinates.alias("listed"), point.alias("listed_point")
    )
    both_valid = point.isNotNull() & F.isnotnull("listed_point")
    return (
        stored.join(configured, "city_name", "left")
        .filter(~coordinates.eqNullSafe(F.col("listed")))
        .select(
            *stored.columns,
            F.isnotnull("listed").alias("is_listed"),
            F.when(both_valid, geo.distance_m(point, F.col("listed_point"))).alias(
                "distance_m"
            ),
        )
    )


def group_locations(locations: DataFrame, radius_m: int = 15_000) -> DataFrame:
    """Cluster nearby locations into connected components, each named by its minimum city name."""
    nodes = locations.withColumn("node", F.col("city_name"))
    components = connected_components(link_nearby(with_points(nodes), radius_m))
    members = materialize(
        relabel(nodes.select("city_name", "node"), "node", components), "members"
    )
    # Salt the join to avoid skew on very large groups; each salt bucket gets the group's totals.
    members = members.withColumn("salt", compute_salt("city_name"))
    group_window = Window.partitionBy("node")
    group_stats = members.groupBy("node", "salt").agg(
        F.min(F.min("city_name")).over(group_window).alias("group_name"),
        F.sum(F.count("*")).over(group_window).alias("group_size"),
    )
    return members.join(group_stats, ["node", "salt"]).drop("node", "salt")


def find_storms(
    readings: DataFrame, locations: DataFrame, radius_m: int = 50_000
) -> DataFrame:
    """Cluster severe readings into storms across consecutive hours and nearby locations.

    A window first sessionizes each city's consecutive severe hours, so the graph has one node
    per session instead of one per reading.
    """
    severe = readings.filter(is_severe(F.col("weather_code"))).select(
        *HOUR_KEY, "weather_code"
    )
    block_window = Window.partitionBy("city_name", "block").orderBy("timestamp")
    session_start = F.when(
        previous_timestamp(block_window, HOUR).isNull(), F.unix_micros("timestamp")
    )
    sessions = (
        split_into_overlapping_blocks(severe, HOUR)
        .withColumn("opening", session_start)
        .withColumn(
            "node", F.concat_ws(" ", F.max("opening").over(block_window), "city_name")
        )
        .drop("block", "opening")
    )
    sessions = materialize(sessions.join(locations, "city_name"), "spells")
    hours = sessions.filter(~F.col("borrowed"))

    # A reading in the overlap of two blocks links its session across the block boundary.
    overlap = sessions.filter("borrowed").select(
        *HOUR_KEY, F.col("node").alias("other")
    )
    temporal_edges = hours.join(overlap, HOUR_KEY).select(
        F.col("node").alias("one"), "other"
    )
    spatial_edges = link_nearby(with_points(hours), radius_m, within=["timestamp"])
    return (
        relabel(
            hours,
            "node",
            connected_components(spatial_edges.unionByName(temporal_edges)),
        )
        .groupBy("node")
        .agg(
            F.min("timestamp").alias("first_timestamp"),
            F.min(F.struct("timestamp", "city_name"))["city_name"].alias("first_city"),
            F.max("timestamp").alias("last_timestamp"),
            F.count_distinct("city_name").alias("cities"),
            F.count("*").alias("severe_hours"),
            F.max("weather_code").alias("max_weather_code"),
        )
        .drop("node")
    )


def check_against_neighbours(
    readings: DataFrame,
    neighbours: DataFrame,
    min_neighbours: int = 3,
    tolerance_c: float = 6,
) -> DataFrame:
    """Return temperature outliers relative to the same-hour median of a location's ``neighbours``.

    A city's readings are joined to the city itself and to each location that has it as a neighbour.
    They are first batched by day and minute of the hour (at most 24 per batch), because the cost
    of this fan-out depends on row count rather than data size.
    """
    salts = F.sequence(F.lit(0), F.lit(_NEIGHBOUR_SALTS - 1))
    salted_edges = (
        neighbours.groupBy(F.col("city_name").alias("listener"))
        .agg(F.collect_list("neighbour").alias("sources"))
        .filter(F.array_size("sources") >= min_neighbours)
        .withColumn(
            "city_name", F.explode(F.array_append("sources", F.col("listener")))
        )
        .select("listener", "city_name", F.explode(salts).alias("salt"))
    )
    temperature = F.col("temperature_2m")
    timestamp = F.col("timestamp")
    batch_key = add_micros(timestamp, -utc_hour(timestamp) * HOUR).alias("pack")
    is_self_edge = F.col("listener") == F.col("city_name")
    neighbourhood_readings = (
        readings.filter(temperature.isNotNull())
        .groupBy("city_name", batch_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(timestamp, temperature))).alias(
                "hours"
            )
        )
        .withColumn("salt", F.pmod(F.hash("pack"), F.lit(_NEIGHBOUR_SALTS)))
        .join(salted_edges, ["city_name", "salt"])
        .groupBy("listener", "pack")
        .agg(
            F.first(F.when(is_self_edge, F.col("hours")), ignorenulls=True).alias(
                "own"
            ),
            F.collect_list(F.when(~is_self_edge, F.col("hours"))).alias("others"),
        )
        .select(
            "listener", "others", F.explode("own").alias("timestamp", "temperature_2m")
        )
    )
    neighbour_temps = F.array_compact(
        F.transform("others", lambda batch: F.try_element_at(batch, timestamp))
    )
    count = F.array_size("around")
    median = (
        sum(
            to_millionths(F.get("around", F.shiftright(n, 1)))
            for n in (count - 1, count)
        )
        / 2
    )
    return (
        neighbourhood_readings.select(
            "*", with_pushdown_barrier(F.sort_array(neighbour_temps).alias("around"))
        )
        .select(
            F.col("listener").alias("city_name"),
            timestamp,
            temperature,
            count.alias("neighbours"),
            (median / MILLION).alias("neighbour_median"),
            ((to_millionths(temperature) - median) / MILLION).alias("difference"),
        )
        .filter(
            (F.col("neighbours") >= min_neighbours)
            & (F.abs("difference") > tolerance_c)
        )
    )
