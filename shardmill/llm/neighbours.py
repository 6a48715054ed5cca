"""Approximate cosine nearest neighbours using inverted lists and adaptive dimension sampling (Gao and Long, 2023).

Unit vectors are randomly rotated, so the leading dimensions of a difference are an unbiased sample of all dimensions.
Each list is scanned in column blocks, and a candidate is pruned as soon as its partial distance makes a match unlikely.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shardmill.operators.joins import skew_aware_join
from shardmill.scratch import stage

_COLUMNS_PER_BLOCK = 16
_ROWS_PER_LIST = 512
_ROWS_PER_TILE = 2048
_ROWS_PER_STRIP = 256
_QUERIES_PER_TILE = 512
# How far a partial distance may exceed its share of the bound before pruning. Higher values improve recall.
_TOLERANCE = 2.1
# Larger than the rounding error of single-precision distances, so ties are not pruned before exact scoring.
_ROUNDING_MARGIN = 1e-4
_RESULT_SCHEMA = pa.schema(
    {"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class VectorIndex(NamedTuple):
    # One row per `list` and `tile`: `vec_ids`, the rotated `columns`, and the original `vectors`.
    tiles: DataFrame
    # The rotation matrix and the centroids of the inverted lists.
    model: Broadcast
    dimensions: int
    probes: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the distinct (`vec_id`, `embedding`) rows with a non-null id and a finite, non-zero vector."""
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_embeddings = embeddings.where(col("vec_id").isNotNull() & is_valid)
    return valid_embeddings.select(
        col("vec_id").cast("bigint"), vector.alias("embedding")
    ).distinct()


def build_index(
    embeddings: DataFrame,
    recall: float = 0.97,
    sample_size: int = 32_768,
    seed: int = 0,
) -> VectorIndex:
    """Index the vectors that pass `filter_valid_vectors`. Shorter vectors are zero-padded.

    Half of a sample of at most `sample_size` rows trains the centroids. A brute-force search on the other half
    estimates how many lists a query must probe to reach `recall`. Lists of any size are split into tiles that tasks
    scan independently.
    """
    vectors = stage(filter_valid_vectors(embeddings))
    num_rows, max_length = vectors.agg(count("*"), F.max(size("embedding"))).first()
    dimensions = math.ceil((max_length or 1) / _COLUMNS_PER_BLOCK) * _COLUMNS_PER_BLOCK
    sample_hash = xxhash64("embedding", lit(seed))
    sample_candidates = (
        vectors.where(pmod(sample_hash, lit(max(num_rows, 1))) < 2 * sample_size)
        .select("embedding")
        .distinct()
    )
    sampled_vectors = sample_candidates.orderBy(sample_hash).limit(sample_size)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    sample = _normalize_and_rotate(
        _to_padded_matrix(
            sampled_vectors.toArrow()["embedding"].combine_chunks(), dimensions
        ),
        rotation,
    )
    centroids = _train_centroids(
        sample[::2], max(1, min(num_rows // _ROWS_PER_LIST, len(sample) // 16))
    )
    model = embeddings.sparkSession.sparkContext.broadcast((rotation, centroids))

    def serialize_tile(tile: pa.Table) -> pa.Table:
        original_vectors = _to_padded_matrix(
            tile["embedding"].combine_chunks(), dimensions
        )
        columns = _to_column_blocks(
            _normalize_and_rotate(original_vectors, model.value[0])
        )
        arrays = {
            "vec_ids": tile["vec_id"].to_numpy(),
            "columns": columns,
            "vectors": original_vectors,
        }
        keys = {"list": tile["list"][:1], "tile": tile["tile"][:1]}
        return pa.table(
            keys | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    assigned_vectors = stage(
        vectors.withColumn("list", _find_nearest_lists(model, dimensions, 1)[0])
    )
    vectors_by_tile = _assign_tiles(
        assigned_vectors, "tile", xxhash64("vec_id", "embedding"), _ROWS_PER_TILE
    ).groupBy("list", "tile")
    tiles = vectors_by_tile.applyInArrow(
        lambda tile: serialize_tile(tile.sort_by("vec_id")),
        "list int, tile bigint, vec_ids binary, columns binary, vectors binary",
    )
    return VectorIndex(
        stage(tiles),
        model,
        dimensions,
        _estimate_probe_count(sample[1::2], centroids, recall),
    )


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query that passes `filter_valid_vectors`, excluding itself.

    The nearest list is scanned first to get a distance bound for the other lists. Identical vectors are searched once.
    Returns `query_id`, 1-based `rank`, `vec_id` and `score`, the double-precision cosine of the original vectors.
    Ties are broken by ascending `vec_id`. Different vectors with the same id are ranked separately. Duplicate rows
    count once, other columns are ignored, and an empty input or index returns no rows.
    """
    valid_queries = stage(
        filter_valid_vectors(queries).withColumn("row", monotonically_increasing_id())
    )
    distinct_queries = valid_queries.groupBy("embedding").agg(
        F.min("row").alias("query")
    )
    routed_queries = stage(
        distinct_queries.withColumn(
            "lists", _find_nearest_lists(index.model, index.dimensions, index.probes)
        )
    )
    initial_probes = routed_queries.select(
        "query",
        "embedding",
        col("lists")[0].alias("list"),
        lit(math.inf).alias("bound"),
    )
    initial_matches = stage(
        _select_top_k(_scan_lists(index, initial_probes, k + 1), "query", k + 1)
    )
    bounds = initial_matches.where(col("rank") == k + 1).select(
        "query", (2 - 2 * col("score")).alias("bound")
    )
    remaining_probes = routed_queries.join(bounds, "query", "left").select(
        "query",
        "embedding",
        explode(F.slice("lists", 2, index.probes)).alias("list"),
        coalesce("bound", lit(math.inf)).alias("bound"),
    )
    matches = _select_top_k(
        initial_matches.drop("rank").unionByName(
            _scan_lists(index, remaining_probes, k + 1)
        ),
        "query",
        k + 1,
    )
    query_mapping = valid_queries.join(routed_queries, "embedding").select(
        "row", col("vec_id").alias("query_id"), "query"
    )
    is_self_match = (col("vec_id") == col("query_id")) & (col("score") > 1 - 1e-12)
    neighbours = skew_aware_join(query_mapping, matches, "query", "inner").where(
        ~is_self_match
    )
    return _select_top_k(neighbours, "row", k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_top_k(matches: DataFrame, partition_col: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(partition_col).orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def _assign_tiles(
    df: DataFrame, output_col: str, row_hash: Column, tile_size: int
) -> DataFrame:
    """Hash each `list` into tiles of about `tile_size` rows. The broadcast counts are bounded by the sample size."""
    tile_counts = df.groupBy("list").agg(ceil(count("*") / tile_size).alias("tiles"))
    return (
        df.join(broadcast(tile_counts), "list")
        .withColumn(output_col, pmod(row_hash, col("tiles")))
        .drop("tiles")
    )


def _find_nearest_lists(model: Broadcast, dimensions: int, num_probes: int) -> Column:
    @arrow_udf("array<int>")
    def route_to_lists(embeddings: pa.Array) -> pa.Array:
        rotation, centroids = model.value
        list_ids = []
        for start in range(0, len(embeddings), _ROWS_PER_TILE):
            similarities = (
                _normalize_and_rotate(
                    _to_padded_matrix(
                        embeddings[start : start + _ROWS_PER_TILE], dimensions
                    ),
                    rotation,
                )
                @ centroids.T
            )
            list_ids.extend(
                similarities.argmax(axis=1)[:, None]
                if num_probes == 1
                else (-similarities).argsort(axis=1)[:, :num_probes]
            )
        return pa.array(list_ids, pa.list_(pa.int64())).cast(pa.list_(pa.int32()))

    return route_to_lists("embedding")


def _scan_lists(index: VectorIndex, probes: DataFrame, k: int) -> DataFrame:
    """Cogroup each tile with each batch of queries probing its list, and return up to `k` matches per query and tile."""
    model, dimensions = index.model, index.dimensions

    def scan_tile(tile: pa.Table, batch: pa.Table) -> pa.Table:
        (tile_row,) = tile.to_pylist()
        vec_ids = np.frombuffer(tile_row["vec_ids"], np.int64)
        columns = np.frombuffer(tile_row["columns"], np.float32).reshape(
            -1, len(vec_ids), _COLUMNS_PER_BLOCK
        )
        vectors = np.frombuffer(tile_row["vectors"]).reshape(len(vec_ids), -1)
        query_vectors = _to_padded_matrix(
            batch["embedding"].combine_chunks(), dimensions
        )
        query_blocks = _to_column_blocks(
            _normalize_and_rotate(query_vectors, model.value[0])
        )
        results = []
        for query_idx, row_indices in _adaptive_scan(
            columns, query_blocks, batch["bound"].to_numpy(), k
        ):
            query = query_vectors[query_idx]
            candidates = vectors[row_indices]
            scores = (candidates * query[:dimensions]).sum(axis=1) / (
                np.linalg.norm(candidates, axis=1) * np.linalg.norm(query)
            )
            top_k = np.lexsort((vec_ids[row_indices], -scores))[:k]
            query_ids = np.full(len(top_k), batch["query"][query_idx].as_py())
            results.append(
                pa.record_batch(
                    [query_ids, vec_ids[row_indices[top_k]], scores[top_k]],
                    schema=_RESULT_SCHEMA,
                )
            )
        return pa.Table.from_batches(results, _RESULT_SCHEMA).combine_chunks()

    batches = _assign_tiles(probes, "batch", xxhash64("query"), _QUERIES_PER_TILE)
    keys = ["list", "tile", "batch"]
    tiles = index.tiles.join(batches.select("list", "batch").distinct(), "list")
    queries = batches.join(index.tiles.select("list", "tile"), "list")
    # Both sides share lineage, so re-alias their columns to avoid ambiguous references in the cogroup.
    sides = (side.toDF(*side.columns).groupBy(*keys) for side in (tiles, queries))
    return (
        next(sides)
        .cogroup(next(sides))
        .applyInArrow(scan_tile, from_arrow_schema(_RESULT_SCHEMA))
    )


def _adaptive_scan(
    columns: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and the rows that may be among its `k` nearest within its squared distance bound."""
    dims_scanned = np.arange(1, len(columns) + 1) * _COLUMNS_PER_BLOCK
    bound_ratios = np.minimum(
        dims_scanned / dims_scanned[-1] * (1 + _TOLERANCE / np.sqrt(dims_scanned)) ** 2,
        1,
    )
    distances = np.full((queries.shape[1], columns.shape[1]), np.inf, np.float32)
    bounds = np.minimum(bounds, 4) + _ROUNDING_MARGIN
    for start in range(0, columns.shape[1], _ROWS_PER_STRIP):
        strip = columns[:, start : start + _ROWS_PER_STRIP]
        partial_distances = (
            (queries[0] ** 2).sum(axis=1)[:, None]
            - 2 * queries[0] @ strip[0].T
            + (strip[0] ** 2).sum(axis=1)
        )
        query_indices, row_indices = (
            partial_distances <= bounds[:, None] * bound_ratios[0]
        ).nonzero()
        partial_distances = partial_distances[query_indices, row_indices]
        for block in range(1, len(columns)):
            differences = queries[block].take(query_indices, axis=0) - strip[
                block
            ].take(row_indices, axis=0)
            partial_distances += np.einsum("ij,ij->i", differences, differences)
            (unpruned,) = (
                partial_distances <= (bounds * bound_ratios[block])[query_indices]
            ).nonzero()
            query_indices = query_indices[unpruned]
            row_indices = row_indices[unpruned]
            partial_distances = partial_distances[unpruned]
        distances[query_indices, start + row_indices] = partial_distances
        if columns.shape[1] >= k:
            bounds = np.minimum(
                bounds,
                np.partition(distances, k - 1, axis=1)[:, k - 1] + _ROUNDING_MARGIN,
            )
    within_bound = distances <= bounds[:, None]
    return (
        (query_idx, np.flatnonzero(within_bound[query_idx]))
        for query_idx in np.flatnonzero(within_bound.any(axis=1))
    )


def _to_padded_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each vector by a power of two to avoid overflow without changing cosines."""
    lengths = (
        np.diff(embeddings.offsets.to_numpy()) if len(embeddings) else np.zeros(0, int)
    )
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy(zero_copy_only=False)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_and_rotate(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    unit_vectors = vectors[:, : len(rotation)] / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    return (unit_vectors @ rotation).astype(np.float32)


def _to_column_blocks(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, _COLUMNS_PER_BLOCK).swapaxes(0, 1)
    )


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(vectors, len(vectors) // _ROWS_PER_TILE + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _train_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means, initialized from the first rows of an already shuffled sample."""
    centroids = (
        sample[:num_lists] if len(sample) else np.ones((1, sample.shape[1]), np.float32)
    )
    for _ in range(10):
        sums = centroids * 1e-3
        np.add.at(sums, _assign_to_centroids(sample, centroids), sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _estimate_probe_count(
    sample: np.ndarray, centroids: np.ndarray, recall: float, k: int = 5
) -> int:
    """Estimate how many lists a query must probe to reach `recall`, using exact neighbours within the sample."""
    if len(sample) <= k:
        return len(centroids)
    queries = sample[:_QUERIES_PER_TILE]
    similarities = queries @ sample.T
    np.fill_diagonal(similarities, -np.inf)
    neighbour_list_ids = _assign_to_centroids(sample, centroids)[
        np.array([np.argpartition(row, -k)[-k:].copy() for row in similarities])
    ]
    list_ranks = (-queries @ centroids.T).argsort(axis=1).argsort(axis=1)
    return (
        int(
            np.quantile(
                np.take_along_axis(list_ranks, neighbour_list_ids, axis=1),
                recall,
                method="higher",
            )
        )
        + 1
    )
