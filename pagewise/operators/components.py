"""Connected components of a large link table.

Alternating star contraction: every round links each node's larger neighbours,
and then its smaller ones, straight to the smallest node known nearby, so the
rounds needed grow with the logarithm of the longest chain, not with its length.
Smallest neighbours are partial aggregates joined back to the links, so a node
with very many links is split over tasks and no group is ever gathered in one.
Each round's links are checkpointed: a lost executor replays one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise import session


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) with, for each a, the smallest of a and all its b as m."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a").select("a", "b", F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    # every link points from the larger node a to the smaller node b here
    near = _to_smallest(links)
    return (near.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(near.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``links`` has two columns of one comparable type; direction, repeats and
    loops do not matter, and links with a null end are ignored.  ``component``
    is the smallest node of the component.  Nodes without links do not appear.
    """
    session.checkpoint_dir(links.sparkSession)
    left, right = links.columns
    current = (links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
               .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
               .distinct().checkpoint())
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = _small_star(_large_star(current).distinct()).distinct().checkpoint()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
