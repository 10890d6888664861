"""Layers of a large reference graph: how many steps of references lie below each node.

A node without references is in layer 0, any other one layer above the highest
node it refers to.  Nodes that refer, over any number of steps, to something
that is not there or to themselves have no layer.

Every round replaces a node's references by those of the nodes referred to, so
the steps that one reference spans double: the rounds grow with the logarithm
of the longest chain.  The lowest nodes still open are finished in every round,
so a round that finishes none has only circles left and what refers to them.
Only nodes that others refer to take part in the rounds.  References of nodes
with more than ``FEW`` open ones are replaced only by finished layers, which
bounds the rows of every round.  Each round's references are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise import session

FEW = 16


def _tidy(terms: DataFrame) -> DataFrame:
    """One row per node and reference, with what is known of the node.

    A row without target is a lower bound of the layer.  A node that refers to
    itself is ``stuck``, and this one reference stands for all it has.
    """
    node = Window.partitionBy("node")
    # dealt by node once, for the sums and for both windows
    return (terms.repartition("node").groupBy("node", "target").agg(F.max("steps").alias("steps"))
            .withColumn("stuck", F.max(F.coalesce(F.col("target") == F.col("node"), F.lit(False))).over(node))
            .where("NOT stuck OR target = node")
            .withColumn("open", F.when(F.col("stuck"), 0).otherwise(F.count("target").over(node))))


def _replaced(references: DataFrame, terms: DataFrame) -> DataFrame:
    """References with those of their targets in their place, where the target is finished or both nodes have few."""
    below = terms.select(F.col("node").alias("target"), F.col("target").alias("next"), F.col("steps").alias("more"),
                         F.col("stuck").alias("ends"), F.col("open").alias("width"))
    replaced = (F.col("width") == 0) | ((F.col("open") <= FEW) & (F.col("width") <= FEW))
    return references.join(below, "target", "left").select(
        "node", F.when(F.col("ends"), F.col("node")).when(replaced, F.col("next")).otherwise(F.col("target")).alias("target"),
        (F.col("steps") + F.when(replaced, F.col("more")).otherwise(0)).alias("steps"))


def _layers_of_targets(references: DataFrame) -> DataFrame:
    """(node, layer) of every node referred to; ``references`` has node, target and whether it is there."""
    targets = references.where("there").select(F.col("target").alias("node")).distinct()
    terms = targets.join(references, "node", "left").select(
        "node", F.when(F.col("there"), F.col("target")).when(~F.col("there"), F.col("node")).alias("target"),
        F.when(F.col("there").isNull(), 0).otherwise(1).cast("bigint").alias("steps"))
    current, before = _tidy(terms).checkpoint(), None
    while (left := current.where("open > 0").agg(F.count_distinct("node")).first()[0]) not in (0, before):
        before = left
        finished = current.where("open = 0").select("node", "target", "steps")
        current = _tidy(_replaced(current.where("open > 0"), current).unionByName(finished)).checkpoint()
    return current.groupBy("node").agg(F.max(F.when((F.col("open") == 0) & ~F.col("stuck"), F.col("steps"))).alias("layer"))


def layers(nodes: DataFrame, references: DataFrame) -> DataFrame:
    """(node, layer, missing) for each of ``nodes``.

    ``nodes`` has one row per ``node``.  ``references`` has rows (node, target)
    of one comparable type; repeats do not matter.  ``missing`` is true where
    one of the node's own references has a target that is null or no node.
    """
    session.checkpoint_dir(nodes.sparkSession)
    known = nodes.select(F.col("node").alias("target"), F.lit(True).alias("there"))
    references = (references.select("node", "target").join(known, "target", "left")
                  .withColumn("there", F.coalesce("there", F.lit(False))).checkpoint())
    below = _layers_of_targets(references).select(F.col("node").alias("target"), "layer")
    found = references.join(below, "target", "left").groupBy("node").agg(
        F.max("layer").alias("highest"), F.bool_or(F.col("layer").isNull()).alias("stuck"), F.bool_or(~F.col("there")).alias("missing"))
    return nodes.select("node").join(found, "node", "left").select(
        "node", F.when(F.col("stuck").isNull(), 0).when(~F.col("stuck"), F.col("highest") + 1).cast("int").alias("layer"),
        F.coalesce("missing", F.lit(False)).alias("missing"))
