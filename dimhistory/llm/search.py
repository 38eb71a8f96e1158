"""Exact top-k inner product search, using cover trees over both the queries and the data.

Both sides are hash-partitioned into blocks by id, so duplicate vectors cannot skew a block. Each
block is indexed once. Each task then searches a few data trees with one query tree, and the top
matches from all tasks are merged per query. When there are many query trees, they run in batches
whose results are written out in turn, so each shuffle stays a small multiple of the data size.

Pruning is effective on clustered or low-dimensional vectors. On unstructured vectors nearly every
pair is scored, as with any exact method, and the work reduces to dense matrix multiplication.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dimhistory.functions.columns import column
from dimhistory.llm.cover_tree import CoverTree, DualTreeSearch
from dimhistory.llm.workers import distribute_library
from dimhistory.runtime import (
    checkpoint,
    observe_metrics,
    create_scratch_dir,
    get_shuffle_partitions,
    stored,
)

_TREES_PER_TASK = 8
_QUERY_TREES_PER_WAVE = 4


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1 and ties are broken by the smaller id. A query with fewer than ``k`` candidates
    returns all of them. Scores are exact longs if both sides hold integers, and doubles otherwise.
    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short vectors
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically smallest vector. The
    result is empty if either side is empty. Other columns are ignored.

    Args:
        skip_own_id: Whether to exclude the vector that has the same id as the query.
        block_values: Approximate number of vector components per tree, which bounds task memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    distribute_library(spark)
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, vectors)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    id_expr = column(id_column).cast("long").alias("id")
    vector_expr = column(vector_column).cast(f"array<{score_type}>").alias("vector")
    queries, query_count, query_dim = _get_valid_vectors(
        queries.select(id_expr, vector_expr)
    )
    vectors, vector_count, dim = _get_valid_vectors(
        vectors.select(id_expr, vector_expr)
    )

    dim = max(query_dim, dim, 1)
    num_query_blocks = max(1, math.ceil(query_count * dim / block_values))
    num_data_blocks = max(1, math.ceil(vector_count * dim / block_values))
    query_trees = _build_trees(queries, num_query_blocks, dim)
    data_trees = _build_trees(vectors, num_data_blocks, dim)

    parallelism = spark.sparkContext.defaultParallelism
    num_lanes = max(
        math.ceil(num_data_blocks / _TREES_PER_TASK),
        min(num_data_blocks, math.ceil(parallelism / num_query_blocks)),
    )
    batch_size = max(_QUERY_TREES_PER_WAVE, math.ceil(2 * parallelism / num_lanes))
    grid = _TaskGrid(num_lanes, k, skip_own_id, score_type)
    if num_query_blocks <= batch_size:
        return grid.search(query_trees, range(num_query_blocks), data_trees)

    scratch_dir = create_scratch_dir(spark, "matches")
    query_trees = checkpoint(query_trees)
    data_trees = checkpoint(data_trees)
    for start in range(0, num_query_blocks, batch_size):
        matches_df = grid.search(
            query_trees, range(num_query_blocks)[start : start + batch_size], data_trees
        )
        matches_df.write.parquet(f"{scratch_dir}/{start}")
    return spark.read.parquet(scratch_dir, recursiveFileLookup=True)


@dataclass(frozen=True)
class _TaskGrid:
    """Runs one task per (query tree, lane) pair, where a lane is a partition of the data trees."""

    lanes: int
    k: int
    skip_own_id: bool
    score_type: str

    def search(
        self, query_trees: DataFrame, block_ids: range, data_trees: DataFrame
    ) -> DataFrame:
        """Return the ranked matches for the query blocks in ``block_ids``."""
        query_df = query_trees.where(
            column("block").between(block_ids[0], block_ids[-1])
        ).selectExpr("block", f"explode(sequence(0, {self.lanes - 1})) AS lane", "tree")
        data_df = data_trees.selectExpr(
            f"block % {self.lanes} AS lane", "tree"
        ).selectExpr(
            f"explode(sequence({block_ids[0]}, {block_ids[-1]})) AS block",
            "lane",
            "tree",
        )
        # Set the partition count explicitly, or AQE would coalesce these small but CPU-heavy tasks.
        num_partitions = max(
            get_shuffle_partitions(query_df.sparkSession),
            2 * len(block_ids) * self.lanes,
        )
        query_df, data_df = (
            df.repartition(num_partitions, "block", "lane")
            for df in (query_df, data_df)
        )
        cogrouped = query_df.groupBy("block", "lane").cogroup(
            data_df.groupBy("block", "lane")
        )
        schema = f"query_id long, vec_id long, score {self.score_type}"
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            cogrouped.applyInArrow(
                lambda left, right: self._search_cell(left, right), schema
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(column("rank") <= self.k)
        )

    def _search_cell(self, query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not query_table.num_rows:
            return pa.table({})
        query_tree = CoverTree.from_bytes(query_table["tree"][0].as_py())
        search = DualTreeSearch(query_tree, self.k, self.skip_own_id)
        for tree in data_table["tree"]:
            search.visit(CoverTree.from_bytes(tree.as_py()))
        return pa.table(list(search.matches()), names=["query_id", "vec_id", "score"])


def _get_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their count and their maximum dimension."""
    is_finite = F.forall("vector", lambda x: (x > -math.inf) & (x < math.inf))
    df = df.where(column("id").isNotNull() & is_finite)
    df = df.groupBy("id").agg(F.min("vector").alias("vector"))
    df, metrics = observe_metrics(df, count=F.count("*"), width=F.max(F.size("vector")))
    return stored(df), metrics.get["count"], metrics.get["width"] or 0


def _build_trees(df: DataFrame, num_blocks: int, dim: int) -> DataFrame:
    def build_tree(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        tree = CoverTree.build(block["id"].to_numpy(), _to_matrix(block["vector"], dim))
        return pa.table({"block": list(key), "tree": [tree.to_bytes()]})

    block_id = F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    grouped = df.withColumn("block", block_id).groupBy("block")
    return grouped.applyInArrow(build_tree, "block int, tree binary")


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, downcasting integers because trees are sent to many tasks."""
    list_array = vectors.combine_chunks()
    values = list_array.flatten().to_numpy()
    if np.issubdtype(values.dtype, np.integer):
        signed_bound = min(int(values.min(initial=0)), -int(values.max(initial=0)) - 1)
        values = values.astype(np.min_scalar_type(signed_bound))
    matrix = np.zeros((len(list_array), dim), values.dtype)
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = values
    return matrix
