"""Jobs over the airport network built from the landed flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaymart.operators import graph
from delaymart.sources import tables
from delaymart.workspace import shared_root


def _flights(spark: SparkSession, root: str) -> DataFrame:
    shared_root(spark)
    return tables.read_landed(spark, root).select("OriginAirportID", "DestAirportID")


def hub_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Airports ranked as hubs by PageRank over routes weighted by flights."""
    return graph.pagerank(_flights(spark, root))


def route_components(spark: SparkSession, root: str) -> DataFrame:
    """Which airports reach each other by any sequence of flown routes."""
    return graph.connected_components(_flights(spark, root))
