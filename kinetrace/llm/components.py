"""Large-star/small-star connected components (Kiveris et al. 2014, "Connected Components in MapReduce and Beyond").

Each step is a per-node minimum, partially aggregated before the shuffle, followed by a join whose skewed partitions
Spark can split. The neighbours of a high-degree node therefore never have to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetrace.llm.documents import aggregate_for_skew_join
from kinetrace.storage import materialize_to_parquet


def _orient_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    without_self_loops = links.filter(F.col(src_col) != F.col(dst_col))
    return without_self_loops.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_for_skew_join(edges, "high", lowest=F.min("low")).toDF(
        join_key, "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return _orient_edges(
        joined.select(F.explode(F.array("high", "low")).alias("node"), "lowest"),
        "node",
        "lowest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("n_below"), F.count("*").alias("n_edges")
    )
    return degrees.filter("n_below > 0 and n_edges > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to ``root``, the minimum id in its component."""
    edges = materialize_to_parquet(
        _orient_edges(links, *links.columns).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(
            _large_star(_small_star(edges)).distinct(), "edges"
        )
    return edges.toDF("node", "root")
