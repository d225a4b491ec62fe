"""Exact search for the vectors with the largest inner products, by two cover trees.

Every task indexes the vectors it holds in cover trees of bounded size.  The queries are indexed
too, in groups; each group visits all data trees as they stream by, and a node of its tree passes
over every data node that cannot beat its members' k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import staged
from ledgerlake.llm.cover_tree import BestMatches, CoverTree
from ledgerlake.llm.vectors import longest, matrix, read_embeddings, whole_vectors

#: Vectors in a data tree, and about how many queries form a group.
TREE_ROWS = 4096
GROUP_QUERIES = 8192
FIELDS = ("ids", "points", "centre", "radius", "first", "last", "child")
TREE = ", ".join(f"{name} binary" for name in FIELDS)
TYPES = {"centre": np.float64, "radius": np.float64}

Batches = Iterator[pa.RecordBatch]


def _packed(tree: CoverTree) -> list[bytes]:
    return [np.ascontiguousarray(getattr(tree, name), TYPES.get(name, np.int64)).tobytes() for name in FIELDS]


def _unpacked(row, dims: int) -> CoverTree:
    arrays = {name: np.frombuffer(row[name], TYPES.get(name, np.int64)) for name in FIELDS}
    return CoverTree(**arrays | {name: arrays[name].reshape(-1, dims) for name in ("points", "centre")})


def _data_trees(dims: int) -> Callable[[Batches], Batches]:
    """Trees over the vectors of a task, ``TREE_ROWS`` at a time."""
    def tree(ids: list[np.ndarray], points: list[np.ndarray]) -> pa.RecordBatch:
        packed = _packed(CoverTree.build(np.concatenate(ids), np.concatenate(points)))
        return pa.RecordBatch.from_arrays([pa.array([value], pa.binary()) for value in packed], list(FIELDS))

    def run(batches: Batches) -> Batches:
        ids, points, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(at, TREE_ROWS)
                if held and held + part.num_rows > TREE_ROWS:
                    yield tree(ids, points)
                    ids, points, held = [], [], 0
                ids.append(part.column(0).to_numpy(zero_copy_only=False))
                points.append(matrix(part.column(1), dims))
                held += part.num_rows
        if held:
            yield tree(ids, points)

    return run


def _query_tree(dims: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.zeros((len(rows), dims), np.int64)
        for row, x in zip(points, rows["x"], strict=True):
            row[:len(x)] = x
        packed = _packed(CoverTree.build(rows["vec_id"].to_numpy(), points))
        return pd.DataFrame([[rows["group"].iloc[0], *packed]], columns=["group", *FIELDS])

    return run


def _searched(k: int, dims: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The best matches of each query group, whose tree comes first, among the data trees that follow it."""
    def result(best: BestMatches) -> pd.DataFrame:
        return pd.DataFrame({"query_id": best.queries.ids[best.query], "vec_id": best.ids, "score": best.scores})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, group = None, None
        for batch in batches:
            for row in batch.to_dict("records"):
                if not row["is_data"]:
                    if best is not None:
                        yield result(best)
                    best, group = BestMatches(_unpacked(row, dims), k), row["group"]
                elif row["group"] == group:  # a group number may have no queries
                    best.search(_unpacked(row, dims))
        if best is not None:
            yield result(best)

    return run


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query, exactly.

    Entries count as whole numbers, ``floor(scale * entry)``, so scores are whole and exact.  A query
    never matches rows of its own id; ties go to the smaller id; with fewer rows than ``k`` all are
    returned.  Vectors that are null or hold null, infinite or undefined entries take no part, nor do
    rows without an id; missing entries at the end of shorter vectors count as zero.  Repeated rows are
    matches of their own, while an id that is asked for more than once gets one list, for its smallest
    vector.  Without queries or vectors the result is empty.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession
    usable = lambda rows: whole_vectors(rows, scale, id_col, vector_col).where("vec_id IS NOT NULL")
    data = staged(usable(vectors), "search-vectors")
    asked = staged(usable(queries).groupBy("vec_id").agg(F.min("x").alias("x")), "search-queries")
    dims = max(data.agg(longest(F.col("x"))).first()[0], asked.agg(longest(F.col("x"))).first()[0])
    trees = staged(data.mapInArrow(_data_trees(dims), TREE), "search-trees")
    groups = -(-asked.count() // GROUP_QUERIES)
    if not groups or not dims:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    query_trees = (asked.withColumn("group", F.pmod(F.xxhash64("vec_id", "x"), F.lit(groups)).cast("int"))
                   .groupBy("group").applyInPandas(_query_tree(dims), f"group int, {TREE}"))
    # Every group meets every data tree once; the trees are dealt to enough tasks to use all cores.
    parts = -(-4 * spark.sparkContext.defaultParallelism // groups)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = (trees.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
             .select(every(groups).alias("group"), "part", F.lit(True).alias("is_data"), *FIELDS))
    asking = query_trees.select("group", every(parts).alias("part"), F.lit(False).alias("is_data"), *FIELDS)
    found = (dealt.unionByName(asking).repartition(parts * groups, "group", "part").sortWithinPartitions("group", "part", "is_data")
             .mapInPandas(_searched(k, dims), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten best matches, among all ``embeddings``, of each vector whose id is divisible by ``every``."""
    vectors = read_embeddings(spark, tables_dir)
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0))
