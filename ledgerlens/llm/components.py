"""Connected components of a link table too large for one machine.

Two alternating steps contract the links until each component is a star around its least
node: first every node hands its larger neighbours to its least neighbour, then every node
does so with its smaller ones. Only aggregates and equi-joins over pairs of numbers are
needed, and the number of rounds grows with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir


def _with_least(links: DataFrame) -> DataFrame:
    """Add to each link the least neighbour of its ``node``."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return links.join(least, "node")


def _contract(links: DataFrame) -> DataFrame:
    """One round of both steps over links whose ``node`` is greater than ``to``."""
    both = links.unionAll(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    larger = (_with_least(both).where(F.col("to") > F.col("node"))
              .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())
    smaller = _with_least(larger)
    ends = F.explode(F.array(F.col("node"), F.col("to")))
    return (smaller.select(ends.alias("node"), F.col("least").alias("to"))
            .where(F.col("node") != F.col("to")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b`` (numbers).

    ``component`` is the least node that can be reached. Repeated links, links in both
    directions and links of a node with itself do no harm; nodes without another end are left
    out; no links give an empty result.
    """
    work_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
             .where(F.col("node") != F.col("to")).distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _contract(edges).checkpoint()
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionAll(roots)
