"""Weighted PageRank over an aggregated edge list, by distributed power iteration.

Restarts and dangling nodes are routed through a virtual restart node that links to all others. An iteration then
needs no global sum, so several iterations run as one job, with one checkpoint and one convergence check.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.aggregate import union_by_name, summarise
from freightlens.operators.skew import with_salted_aggregates
from freightlens.session import stage

_ITERATIONS_PER_JOB = 6

# The restart node has a null name. Without its self-loop, the iteration could oscillate indefinitely.
_RESTART_SELF_LOOP_WEIGHT = 0.2


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank of every ``node`` as ``importance``; the values sum to 1.

    ``nodes`` holds unique, non-null names. ``edges`` has one row per ``source`` and ``target`` pair of those
    nodes, with a positive ``weight``. A node without outgoing edges distributes its rank across all nodes.
    """
    num_nodes = nodes.count()
    ranks = nodes.select("node", F.lit(1 / max(num_nodes, 1)).alias("weight"))
    transitions = stage(_build_transitions(nodes, max(num_nodes, 1), edges, damping))
    delta, total = 1.0, 1.0
    while num_nodes and delta > tolerance * total:
        previous_ranks = ranks.selectExpr("node", "weight AS before")
        for _ in range(_ITERATIONS_PER_JOB - 1):
            ranks = summarise(
                _compute_contributions(ranks, transitions),
                ["node"],
                weight=F.sum("weight"),
            )
        combined = union_by_name(
            _compute_contributions(ranks, transitions), previous_ranks
        )
        ranks = stage(
            summarise(
                combined, ["node"], weight=F.sum("weight"), before=F.sum("before")
            )
        )
        delta, total = (
            ranks.dropna(subset="node")
            .selectExpr("sum(abs(weight - before))", "sum(weight)")
            .first()
        )
    return ranks.dropna(subset="node").select(
        "node", (F.col("weight") / total).alias("importance")
    )


def _build_transitions(
    nodes: DataFrame, num_nodes: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``share``) from each ``source`` to each ``target``, including the restart node."""
    with_outgoing = with_salted_aggregates(
        edges, ["source"], "target", outgoing=(F.sum, F.col("weight"))
    )
    edge_transitions = with_outgoing.select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    outgoing_shares = union_by_name(
        nodes.selectExpr("node AS source", "0D AS share"), edge_transitions
    )
    to_restart = summarise(outgoing_shares, ["source"], share=1 - F.sum("share"))
    from_restart = nodes.select(
        F.col("node").alias("target"),
        F.lit((1 - _RESTART_SELF_LOOP_WEIGHT) / num_nodes).alias("share"),
    )
    self_loop = nodes.sparkSession.range(1).select(
        F.lit(_RESTART_SELF_LOOP_WEIGHT).alias("share")
    )
    return union_by_name(edge_transitions, to_restart, from_restart, self_loop).hint(
        "rebalance"
    )


def _compute_contributions(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    joined = transitions.join(ranks, F.col("source").eqNullSafe(F.col("node")))
    return joined.selectExpr("target AS node", "share * weight AS weight")
