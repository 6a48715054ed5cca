"""Edge utilities shared by the graph algorithms."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shardmill.scratch import stage

# Maximum fan-out: edges are self-joined only while the join produces at most this many rows per existing row.
MAX_FILL = 8

_HUB_DEGREE, _EDGES_PER_TILE = 128, 16


class OutgoingEdges:
    """Edges prepared for skew-aware joins that extend paths by one hop.

    Adaptive query execution detects skew by input size, so it misses a hub where a few rows fan out into millions.
    Hub edges are therefore salted with a `tile` column, and paths ending at a hub are replicated for each salt value.
    """

    def __init__(self, edges: DataFrame):
        edges = edges.withColumnRenamed("source", "node")
        hubs = edges.groupBy("node").count().filter(col("count") > _HUB_DEGREE)
        self._hubs = None
        if not hubs.isEmpty():
            self._hubs = stage(
                hubs.select("node", ceil(col("count") / _EDGES_PER_TILE).alias("tiles"))
            )
            edges = stage(
                self._with_tile(
                    edges, lambda n_salts: pmod(xxhash64("target"), n_salts)
                )
            )
        # Catalyst would infer this filter only when another hop follows, which would prevent shuffle reuse.
        self._edges = edges.filter(col("target").isNotNull())

    def extend(self, paths: DataFrame, *extra_join_keys: str) -> DataFrame:
        """Join each path from `origin` to `node` (alias `a`) with that node's outgoing edges (alias `b`)."""
        join_keys = ["node", *extra_join_keys]
        if self._hubs is not None:
            salted = self._with_tile(
                paths,
                lambda n_salts: explode(sequence(lit(0).cast("bigint"), n_salts - 1)),
            )
            # Without repartitioning, a join that broadcasts the edges would leave all replicas of a path in one task.
            num_partitions = int(
                paths.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            paths = salted.repartition(num_partitions, "origin", "node", "tile")
            join_keys = [*join_keys, "tile"]
        return paths.alias("a").join(self._edges.alias("b"), join_keys)

    def _with_tile(
        self, df: DataFrame, salt_func: Callable[[Column], Column]
    ) -> DataFrame:
        with_salt_counts = df.join(self._hubs, "node", "left")
        return with_salt_counts.withColumn(
            "tile", salt_func(coalesce("tiles", lit(1)))
        ).drop("tiles")


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return the in-degree (`incoming`) and out-degree (`outgoing`) of each `node`."""
    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    return endpoints.groupBy("node").agg(
        count_if(col("end") == "target").alias("incoming"),
        count_if(col("end") == "source").alias("outgoing"),
    )


def relabel_edges(edges: DataFrame, nodes: DataFrame, label_col: str) -> DataFrame:
    """Replace each endpoint with its node's `label_col` value, dropping edges with an endpoint not in `nodes`."""
    for endpoint in ("source", "target"):
        labels = nodes.select(col("node").alias(endpoint), label_col)
        edges = (
            edges.join(labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed(label_col, endpoint)
        )
    return edges
