"""Exact nearest vectors by inner product, with a table of pivot distances to rule candidates out.

Each vector's distances to a few pivots are worked out once and stored. By the triangle
inequality, the largest difference between a query's and a candidate's distances is a lower
bound on how far apart they are, and so an upper bound on their inner product.
Candidates are looked at from the highest bound down, until no bound reaches the worst of
the results so far. That is exact whatever the pivots are; good ones only save work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchframe.session import written

#: Vectors that pivots are chosen from, which is all that passes through the driver.
SAMPLE = 2_000
#: Candidates and queries that meet in one task at most.
CANDIDATES, QUERIES = 32_768, 32_768
#: Candidates that a query looks at first; the next turns take ever more.
FIRST_LOOK = 512


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists as a matrix; shorter lists are filled up with zeros."""
    lists = lists.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each vector to each pivot."""
    return np.stack([np.sqrt(((vectors - pivot) ** 2).sum(axis=1)) for pivot in pivots], axis=1)


def spread_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Up to ``pivots`` different rows of ``sample``, each the farthest from those before it."""
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < pivots and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def best_candidates(query: np.ndarray, bound: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all ``vectors`` that reach the ``k``-th best score, ties included.

    ``bound`` is at least the score of each vector; those at minus infinity don't take part.
    """
    rest = np.flatnonzero(bound > -np.inf)
    places, scores, worst, look = np.empty(0, dtype=int), np.empty(0, dtype=vectors.dtype), -np.inf, max(FIRST_LOOK, k)
    while len(rest):
        cut = max(len(rest) - look, 0)
        order = np.argpartition(bound[rest], cut) if cut else np.arange(len(rest))
        now, rest = rest[order[cut:]], rest[order[:cut]]
        places, scores = np.append(places, now), np.append(scores, vectors[now] @ query)
        if len(scores) >= k:
            worst = np.partition(scores, len(scores) - k)[len(scores) - k]
            reached = scores >= worst
            places, scores = places[reached], scores[reached]
        rest = rest[bound[rest] >= worst]
        look *= 16
    return places, scores


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 32) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` has vec_id and vector, an array of whole numbers whose products fit a double
    exactly. Rows where ``is_query`` holds are queries, and every row but the query's own is a
    candidate, repeated rows and ids too. Returns query_id, rank (from 1), vec_id and score; ties
    go to the smaller vec_id (null last), and there are fewer rows if there are fewer candidates.
    Null vectors and those with a null component take no part. A shorter vector counts as filled up
    with zeros. Candidates and queries are dealt evenly over a grid of tasks of bounded size.
    """
    spark = vectors.sparkSession
    valid = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.where(valid).select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")).first()
    width = size["width"] or 0
    sample = rows.orderBy(F.xxhash64("vector"), "row").limit(SAMPLE).select("vector").toArrow().column(0)
    chosen = spread_pivots(matrix(sample, width), pivots) if len(sample) else np.zeros((1, width))

    @F.arrow_udf("array<double>")
    def to_pivots(lists: pa.Array) -> pa.Array:
        found = distances(matrix(pa.chunked_array([lists]), width), chosen)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(chosen), found.ravel())

    table = written(rows.withColumn("distances", to_pivots("vector")), "pivot-table")
    shares = max(-(-size["n"] // CANDIDATES), min(spark.sparkContext.defaultParallelism, -(-size["n"] // FIRST_LOOK)), 1)
    groups = max(-(-size["queries"] // QUERIES), 1)
    own = lambda parts: F.pmod(F.xxhash64("row"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    candidates = table.select("*", own(shares).alias("share")).select("*", every(groups).alias("group")).drop("is_query")
    queries = table.where("is_query").select("*", own(groups).alias("group")).select("*", every(shares).alias("share")).drop("is_query")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        asked, asked_distances = matrix(queries.column("vector"), width), matrix(queries.column("distances"), len(chosen))
        given, given_distances = matrix(candidates.column("vector"), width), matrix(candidates.column("distances"), len(chosen)).T.copy()
        squares, rows = (given**2).sum(axis=1), candidates.column("row").to_numpy()
        ids = candidates.column("vec_id").combine_chunks()
        # Null ids come last. Ties are settled by the ids' order, whatever their type.
        ranks = np.empty(len(ids), dtype=np.int64)
        ranks[pa.compute.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
        small = len(squares) and max(squares.max(), (asked**2).sum(axis=1).max(initial=0)) < 1 << 24
        exact = given.astype(np.float32) if small else given  # products this small are exact in single precision
        found = []
        for query, to_pivot, row in zip(asked, asked_distances, queries.column("row").to_numpy(), strict=True):
            apart = np.zeros(len(squares))
            for mine, theirs in zip(to_pivot, given_distances, strict=True):
                np.maximum(apart, np.abs(theirs - mine), out=apart)
            square = (query**2).sum()
            # Half a point and a millionth of a millionth allow for rounding.
            bound = (squares + square) * (0.5 + 1e-12) - apart**2 / 2 + 0.5
            bound[rows == row] = -np.inf
            places, scores = best_candidates(query.astype(exact.dtype), bound, exact, k)
            best = np.lexsort((ranks[places], -scores))[:k]
            found.append((np.full(len(best), row), places[best], scores[best]))
        row, place, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, dtype=int),) * 3
        columns = {"row": row, "candidate": rows[place], "vec_id": ids.take(pa.array(place)), "score": score.astype(np.int64)}
        return pa.table(columns)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    met = queries.groupBy("group", "share").cogroup(candidates.groupBy("group", "share"))
    found = met.applyInArrow(search, f"row long, candidate long, vec_id {kind}, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "candidate")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = table.where("is_query").select("row", F.col("vec_id").alias("query_id"))
    return ranked.join(names, "row").select("query_id", "rank", "vec_id", "score")
