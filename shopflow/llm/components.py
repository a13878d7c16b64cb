"""Connected components of a link table, by alternating star contractions.

Each pass points every node at the smallest node it knows of. Links never leave
Spark, no pass gathers a node's neighbours, and the number of passes grows with
the logarithm of the longest chain (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored


def _downward(a, b, df: DataFrame) -> DataFrame:
    """Distinct links from the larger node (``u``) to the smaller (``v``)."""
    return df.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()


def _unfinished(links: DataFrame) -> bool:
    """True unless every node points once, at a node that points nowhere."""
    several = links.groupBy("u").count().where("count > 1").select("u")
    chained = links.join(links.select(F.col("v").alias("u")), "u", "left_semi").select("u")
    return not several.union(chained).isEmpty()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that another, smaller one is reachable from.

    ``component`` is the smallest node reachable. Nodes without links, and the
    smallest node of each component, have no row. Null ends link nothing.
    """
    links = stored(_downward(a, b, links), "links")
    while _unfinished(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u")
        links = stored(_downward("v", "m", larger), "links")
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        smaller = links.join(lowest, "u").select("v", "m").union(lowest.select("u", "m"))
        links = stored(_downward("v", "m", smaller), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
