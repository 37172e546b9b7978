"""Graph analysis of the freight network, with hubs as nodes and lanes as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.operators.aggregate import summarise
from freightlens.operators.pagerank import pagerank
from freightlens.plans.layers.clean import read_clean
from freightlens.session import checkpoint_to_shared_dir
from freightlens.sources.inputs import read_input


def hub_importance(clean: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute traffic and booking-weighted PageRank for each hub in ``hubs``, using only lanes between those hubs."""
    nodes = hubs.selectExpr("hub_code AS node")
    hub_pairs = clean.filter("origin_hub <> destination_hub").selectExpr(
        "origin_hub AS source", "destination_hub AS target"
    )
    edges = checkpoint_to_shared_dir(
        summarise(hub_pairs, ["source", "target"], weight=F.count("*"))
        .join(nodes.toDF("source"), "source", "left_semi")
        .join(nodes.toDF("target"), "target", "left_semi")
    )
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (hub_code, outbound, inbound)"
    )
    traffic = summarise(
        endpoints, ["hub_code"], outbound=F.sum("outbound"), inbound=F.sum("inbound")
    )
    scores = pagerank(nodes, edges).withColumnRenamed("node", "hub_code")
    return (
        hubs.join(traffic, "hub_code", "left")
        .fillna(0, ["outbound", "inbound"])
        .join(scores, "hub_code")
    )


def run_hub_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hubs by PageRank centrality in the lane network."""
    return hub_importance(
        read_clean(spark, data_dir), read_input(spark, data_dir, "hubs")
    )
