"""Connected components of links between keys, for links and keys of any number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodlens.llm.tables import written


def local_components(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Of the nodes 0 to n - 1, the smallest node that each is linked to."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        if not (differ := a != b).any():
            return root
        a, b = a[differ], b[differ]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links``, a table of two columns of one
    type; root is the smallest node of the component, and has a row too.

    Each round moves all larger neighbours of a node to the smallest neighbour,
    then all smaller ones, until only stars are left; the number of rounds grows
    with the logarithm of the longest chain. No round holds a node's neighbours
    together: they are only reduced to a minimum and joined with it. Every
    round's links are written to the shared folder, so plans stay short and a
    lost executor costs one round at most."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = written(links.where("high != low").distinct())
    state = None
    while True:
        summary = links.agg(F.count("high"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).head()
        if tuple(summary) == state:
            break
        state = tuple(summary)
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        up = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        up = up.distinct()
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        down = down.unionByName(least.select("high", F.col("least").alias("low")))
        links = written(down.where("high != low").distinct())
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)
