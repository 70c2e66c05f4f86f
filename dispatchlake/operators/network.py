"""Electrical islands of the transmission network.

Connected components are found by minimum-label propagation with hooking and
pointer jumping.  Every node starts with its own number as label.  In each
round it offers the least label among its neighbours to itself and to the
node its label names, then takes its label's label.  Trees of labels merge
and flatten at the same time, so the number of rounds grows with the
logarithm of the longest path.  The lineage is cut every round with a reliable
checkpoint in the cluster's checkpoint folder, so a lost executor recomputes
at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the least node it is connected to) for every
    node at either end of the undirected edges ``src``, ``dst``.

    Edges with a null end are ignored; repeated edges and loops do no harm.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    both = given.unionByName(given.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    edges = both.distinct().checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("_n")).select(
        "node", F.least("node", "_n").alias("label"))
    while True:
        near = edges.join(labels, edges.dst == labels.node).groupBy("src").agg(
            F.min("label").alias("offer"))
        offers = labels.join(near, labels.node == near.src).select(
            F.explode(F.array("node", "label")).alias("_to"), "offer")
        best = offers.groupBy("_to").agg(F.min("offer").alias("offer"))
        hooked = labels.join(best, labels.node == best._to, "left").select(
            "node", F.col("label").alias("_was"),
            F.least("label", F.coalesce("offer", "label")).alias("label"))
        above = hooked.select(F.col("node").alias("_up"), F.col("label").alias("_top"))
        jumped = hooked.join(above, hooked.label == above._up, "left").select(
            "node", "_was", F.least("label", F.coalesce("_top", "label")).alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.where("label <> _was").isEmpty():
            return labels


def bus_pairs(lines: DataFrame) -> DataFrame:
    """Distinct undirected bus pairs of the lines (null ends ignored), both directions."""
    pairs = lines.select(F.col("BarA").alias("src"), F.col("BarB").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def bus_islands(lines: DataFrame) -> DataFrame:
    """One row per bus appearing at either end of a line: ``BarNum``, ``isla``
    (the least bus number reachable through lines) and ``tamano`` (buses in
    that island)."""
    ends = lines.select(F.col("BarA").alias("src")).unionByName(
        lines.select(F.col("BarB").alias("src"))).distinct()
    alone = ends.select("src", F.col("src").alias("dst"))
    labels = connected_components(bus_pairs(lines).unionByName(alone))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes, "label").select(F.col("node").alias("BarNum"),
                                              F.col("label").alias("isla"), "tamano")
