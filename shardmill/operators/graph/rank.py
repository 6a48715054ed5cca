"""PageRank with a guaranteed error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from shardmill.operators.graph.edges import MAX_FILL, compute_node_degrees
from shardmill.operators.joins import skew_aware_join, union_all
from shardmill.scratch import stage, stage_result


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the unnormalized `score` of each `node`: 1 - damping, plus damping times its incoming contributions.

    The scores are the sum of the series b + Mb + M^2 b + ..., where b is 1 - damping for every node. Once a term is
    below `tolerance` times b for every node, the relative error of each score is below `tolerance`. Cyclic graphs need
    about 60 terms to converge, so M is squared to double the terms added per pass, as long as its square stays sparse.
    """
    return stage_result(
        edges.sparkSession, lambda: _sum_series(edges, damping, tolerance)
    )


def _sum_series(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    base_score = 1 - damping
    degrees = compute_node_degrees(edges)
    weights = degrees.select(
        col("node").alias("source"),
        try_divide(lit(damping), "outgoing").alias("weight"),
    )
    matrix = stage(skew_aware_join(edges.select("source", "target"), weights, "source"))
    max_square_size = MAX_FILL * matrix.count()

    # For each node, a block holds the sum of a run of consecutive terms and the last term of that run.
    block = stage(
        degrees.select(
            "node", lit(base_score).alias("terms"), lit(base_score).alias("last")
        )
    )
    blocks = [block]
    while True:
        next_block = stage(_multiply_block(matrix, block))
        max_term, square_size = next_block.agg(
            F.max("last"), F.sum("paths_through")
        ).first()
        blocks.append(next_block.filter(col("terms") > 0).drop("paths_through"))
        if (max_term or 0) <= tolerance * base_score:
            return union_all(blocks).groupBy("node").agg(F.sum("terms").alias("score"))
        if square_size <= max_square_size:
            matrix = stage(_square_matrix(matrix))
            block = union_all([block.drop("last"), blocks[-1]])
        else:
            block = blocks[-1]


def _multiply_block(matrix: DataFrame, block: DataFrame) -> DataFrame:
    """Compute the next block of terms and, per node, the number of products needed to square the matrix."""
    contributions = matrix.join(block, col("source") == col("node")).select(
        col("target").alias("node"),
        *((col(name) * col("weight")).alias(name) for name in ("terms", "last"))
    )
    endpoints = matrix.unpivot([], ["source", "target"], "end", "node")
    paths_through = count_if(col("end") == "source").cast("double") * count_if(
        col("end") == "target"
    )
    return (
        union_all([contributions, endpoints])
        .groupBy("node")
        .agg(
            F.sum("terms").alias("terms"),
            F.sum("last").alias("last"),
            paths_through.alias("paths_through"),
        )
    )


def _square_matrix(matrix: DataFrame) -> DataFrame:
    left = matrix.selectExpr("source", "target AS node", "weight AS first")
    right = matrix.selectExpr("source AS node", "target", "weight AS second")
    joined = left.join(right, "node")
    return joined.groupBy("source", "target").agg(
        F.sum(col("first") * col("second")).alias("weight")
    )
