"""Jobs that analyse the staged routes as a graph of cities."""

from pyspark.sql import DataFrame, SparkSession

from parcelclock.network import cities
from parcelclock.sources.tables import TableReader


def delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into weekly connected components of severely delayed routes.

    A route more than 30 percentage points behind first place forms an edge between its two cities.
    Each cluster is identified by its first city in sort order.
    """
    return cities.find_weekly_clusters(
        TableReader(spark, data_dir).current("route_perf")
    )


def city_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by how much of the network's delayed volume traces back to them.

    A city scores high if it sends delayed parcels to cities that score high. Scores sum to 1.
    """
    return cities.rank_cities_by_delay(
        TableReader(spark, data_dir).current("route_perf")
    )


def most_reliable_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the most reliable path from the busiest city to each other city with the direct leg.

    A path's reliability is the product of its legs' mean on-time rates. Follow ``previous_city``
    to reconstruct the path.
    """
    return cities.find_most_reliable_paths(
        TableReader(spark, data_dir).current("route_perf")
    )


def origin_destination_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose route on-time rates into origin and destination city effects.

    Returns one row per city and side, with its expected rate given an average partner city.
    """
    return cities.fit_city_effects(TableReader(spark, data_dir).current("route_perf"))
