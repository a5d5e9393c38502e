"""Connected components: of rows at hand, and of large graphs by repeated joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakline.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as rows of (node, root).

    ``edges`` holds pairs (a, b).  Each step links every neighbour of a node,
    and the node itself, to the smallest of them; larger and smaller
    neighbours take turns, so long chains shrink fast.  It ends when all
    edges point at a root.  Nodes without an edge are not in the result.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
                   .where("node <> near").distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("low"))
        large = (both.join(least, "node").where("near > node")
                 .select(F.col("near").alias("node"), F.least("low", "node").alias("near")).distinct())
        small = large.groupBy("node").agg(F.min("near").alias("low"))
        joined = large.join(small, "node")
        links = stored(joined.select(F.col("near").alias("node"), F.col("low").alias("near"))
                       .unionByName(joined.select("node", F.col("low").alias("near")))
                       .where("node <> near").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select("node", F.col("near").alias("root"))
        seen = state


def spanning(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Edges that connect what ``alike`` links, at most n - 1 of them."""
    rest = np.arange(n)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            node = queue.pop()
            hit = alike(node, rest)
            near = rest[hit].tolist()
            yield from ((node, other) for other in near)
            queue += near
            rest = rest[~hit]
