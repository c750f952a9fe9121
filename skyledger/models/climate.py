"""Groups of cities with similar weather, so that reports can compare like with like."""

from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import MILLION, finite, to_millionths
from skyledger.models.registry import ModelCard, load_card, save_card
from skyledger.storage.scratch import cached, materialize
from skyledger.storage.warehouse import Warehouse

NAME = "climate_clusters"
VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)
FEATURES = (
    "mean_temp",
    "stddev_temp",
    "mean_humidity",
    "mean_precipitation",
    "mean_wind",
)


@dataclass(frozen=True)
class ClimateModel:
    """How profiles are standardised, and the standardised centre of each group."""

    means: list[float]
    stddevs: list[float]
    centres: list[list[float]]

    def standardised(self) -> Column:
        """Return a city's profile in standard deviations; a constant feature gives 0."""
        scaling = zip(FEATURES, self.means, self.stddevs, strict=True)
        return F.array(
            *[
                (F.col(name) - mean) / sd if sd else F.lit(0.0)
                for name, mean, sd in scaling
            ]
        )

    def distances(self) -> Column:
        """Return the distance of a city's profile to each centre."""

        def distance(centre: Column) -> Column:
            squares = F.zip_with(
                self.standardised(), centre, lambda a, b: (a - b) * (a - b)
            )
            return F.sqrt(
                F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)
            )

        return F.transform(F.lit(self.centres).cast("array<array<double>>"), distance)


def profile_cities(readings: DataFrame) -> DataFrame:
    """Return the five features of the cities that have them all, whatever the order of rows."""

    def mean(name: str) -> Column:
        return F.avg(to_millionths(F.col(name))) / MILLION

    figures = (
        mean("temperature_2m"),
        F.round(F.stddev_pop("temperature_2m"), 10),
        mean("relative_humidity_2m"),
        mean("precipitation"),
        mean("wind_speed_10m"),
    )
    columns = [
        finite(figure).alias(name)
        for name, figure in zip(FEATURES, figures, strict=True)
    ]
    return readings.groupBy("city_name").agg(*columns).dropna()


def _fit_best_kmeans(points: DataFrame, groups: int, restarts: int) -> KMeansModel:
    """Of several seeded fits return the one with the most non-empty groups, then the tightest."""

    def shortfall(fit: KMeansModel) -> tuple[int, float]:
        return (
            groups - sum(map(bool, fit.summary.clusterSizes)),
            fit.summary.trainingCost,
        )

    fits = [
        KMeans(
            k=groups, seed=seed, initSteps=5, maxIter=100, predictionCol="group"
        ).fit(points)
        for seed in range(restarts)
    ]
    return min(fits, key=shortfall)


def train(
    readings: DataFrame,
    warehouse: Warehouse,
    groups: int = 6,
    restarts: int = 2,
    shards: int = 16,
) -> DataFrame:
    """Fit and save the groups, and return each city's ``cluster`` and ``distance`` to its mean.

    K-means draws its seeds per partition, so the profiles are dealt by name into a set number of
    ``shards``, whatever their count or the cluster's size. Groups are numbered in the order of
    their centres, the coldest first.
    """
    profiles = materialize(profile_cities(readings), "profiles")
    count, means, stddevs = profiles.select(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    if count == 0:
        return profiles.select(
            "city_name", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    model = ClimateModel(means, stddevs, centres=[])
    points = profiles.withColumn("features", array_to_vector(model.standardised()))
    by_name = points.repartition(shards, "city_name")
    with cached(by_name.sortWithinPartitions("city_name")) as laid_out:
        fitted = _fit_best_kmeans(laid_out, groups, restarts)
    members = fitted.transform(points)

    centre = F.array(*[F.avg(model.standardised()[i]) for i in range(len(FEATURES))])
    found = (
        members.groupBy("group")
        .agg(centre.alias("centre"))
        .orderBy("centre")
        .take(groups)
    )
    model = replace(model, centres=[row.centre for row in found])
    quality = {
        "cities": count,
        "mean_squared_distance": fitted.summary.trainingCost / count,
    }
    save_card(warehouse, NAME, ModelCard(asdict(model), quality))

    cluster = (
        F.array_position(F.lit([row.group for row in found]), F.col("group")).cast(
            "int"
        )
        - 1
    )
    distance = F.get(model.distances(), cluster)
    return members.select(
        "city_name", cluster.alias("cluster"), distance.alias("distance")
    )


def assign(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply the saved model: put each city, known or new, into the group nearest to it."""
    distances = ClimateModel(**load_card(warehouse, NAME).parameters).distances()
    nearest = F.array_min(distances)
    cluster = F.array_position(distances, nearest).cast("int") - 1
    return profile_cities(readings).select(
        "city_name", cluster.alias("cluster"), nearest.alias("distance")
    )
