"""Connected components of a link table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.checkpoints import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for all nodes but each component's smallest one. Links of a node
    to itself and repeated links change nothing; no links give no rows.

    Each round hangs a node's larger neighbours on its smallest neighbour, then
    does the same for the smaller ones. The number of links never grows, and the
    depth of the trees shrinks by a factor per round, so few rounds are needed even
    for long chains. Minima are aggregated before the shuffle, so a node with very
    many links is no bottleneck, and no links are brought to the driver.
    """
    parents = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct())
    state = _state(parents)
    while state[0]:
        both = parents.union(parents.select("parent", "node"))
        lowest = both.groupBy("node").agg(F.min("parent").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("parent > node").join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent")).distinct()
        lowest = large.groupBy("node").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "node").where("parent <> low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        parents = checkpointed(small.union(lowest).distinct())
        before, state = state, _state(parents)
        if state == before:
            break
    return parents.select("node", F.col("parent").alias("component"))


def _state(parents: DataFrame) -> tuple:
    """Number of rows and a sum that changes when any row does."""
    return tuple(parents.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
