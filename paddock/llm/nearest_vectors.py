"""Exact best matches by inner product: a Voronoi join of queries and vectors.

Queries are grouped by their nearest pivot.  A group's radius, and the scores
that its pivot is sure to reach, bound the score of every query in it; a vector
is sent only to the groups where it may still be among the best.  Large groups
are split by queries and by vectors, solved locally and merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.storage import materialized

#: Pivots at most, and queries that one group holds on average at most.
PIVOTS, GROUP_QUERIES = 256, 4096
#: Vectors of one local solution: the first number while there are few of them, then the second.
FEW_VECTORS, MANY_VECTORS = 20_000, 250_000
SCALE = 256


def integers(column: pa.Array, width: int) -> np.ndarray:
    """floor(256 x) of every component, as whole doubles; short vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * column.flatten().to_numpy().astype(float))
    return out


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` highest scores of each row, earlier columns first among equals."""
    n = scores.shape[1]
    if np.abs(scores).max(initial=0) > 2**62 // max(n, 1):
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    keys = scores * n + np.arange(n - 1, -1, -1)
    top = np.argpartition(keys, n - k, axis=1)[:, n - k:] if k < n else np.tile(np.arange(n), (len(keys), 1))
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(keys, top, axis=1), axis=1), axis=1)


def solve(width: int, k: int):
    """The ``k`` best vectors of every query among those of one group and share."""

    def local(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, query = table["vec_id"].to_numpy(), table["is_query"].to_numpy(zero_copy_only=False)
        values = integers(table["embedding"], width)
        own, (vectors, names) = ids[query], (values[~query], ids[~query])
        found = []
        if len(names) and len(own):
            # rows that share an id count as one, with its best score
            columns = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            for at in range(0, len(own), 64):
                scores = products(values[query][at:at + 64], vectors)
                if len(columns) < len(names):
                    scores = np.maximum.reduceat(scores, columns, axis=1)
                best = best_columns(scores, min(k + 1, len(columns)))
                found.append((np.repeat(own[at:at + 64], best.shape[1]), names[columns][best].ravel(),
                              np.take_along_axis(scores, best, axis=1).ravel()))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        other = query_id != vec_id
        return pa.table({"query_id": query_id[other], "vec_id": vec_id[other], "score": score[other]})

    return local


def best_matches(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` other vectors of highest inner product for every query, exactly.

    ``is_query`` is an SQL condition on the rows.  Components count as
    floor(256 x).  Returns ``query_id, rank, vec_id, score``,
    fewer than ``k`` rows where there are fewer vectors; equal scores go to the
    smaller ``vec_id``.  Rows with a null id, a null vector, or a null or
    non-finite component take no part.  Rows that share a ``vec_id`` count as
    one vector with the better of their scores.  Shorter vectors are filled up
    with zeros.  Other columns are not read.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (vectors.withColumn("is_query", F.coalesce(F.expr(is_query), F.lit(False)))
              .select(F.col("vec_id").cast("bigint"), "embedding", "is_query").where("vec_id is not null").where(finite))
    size = usable.agg(F.count("*").alias("n"), F.count_if("is_query").alias("queries"),
                      F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
    number, width = size["n"], size["width"]
    kind = usable.schema["embedding"].dataType.simpleString()
    wanted = min(PIVOTS, max(1, math.isqrt(size["queries"])))
    sample = usable.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("embedding").toArrow()
    pivots = integers(sample["embedding"], width) if sample.num_rows else np.zeros((1, width))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = integers(batch.column(1), width)
            apart = (pivots**2).sum(axis=1) - 2 * values @ pivots.T + (values**2).sum(axis=1)[:, None]
            cell = apart.argmin(axis=1)
            distance = np.sqrt(((values - pivots[cell])**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cell), pa.array(distance)],
                                             names=["vec_id", "embedding", "cell", "distance"])

    queries = materialized(usable.where("is_query").select("vec_id", "embedding")
                           .mapInArrow(nearest, f"vec_id bigint, embedding {kind}, cell bigint, distance double"))
    cells = sorted(queries.groupBy("cell").agg(F.max("distance"), F.count("*")).collect())  # one row per pivot
    centres = pivots[[c for c, _, _ in cells]]
    radius = np.array([r for _, r, _ in cells])

    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per cell the vectors whose score is highest at least, for any query of the cell."""
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), integers(batch.column(1), width)
            least = values @ centres.T - np.sqrt((values**2).sum(axis=1))[:, None] * radius
            rows = []
            for cell, column in enumerate(least.T):
                picked: dict[int, float] = {}
                for at in np.argsort(-column, kind="stable"):
                    picked.setdefault(int(ids[at]), float(column[at]))
                    if len(picked) > k:
                        break
                rows += [(cell, i, score) for i, score in picked.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["cell", "vec_id", "least"])

    rank = F.row_number().over(Window.partitionBy("cell").orderBy(F.desc("least")))
    reached = (usable.select("vec_id", "embedding").mapInArrow(sure, "cell bigint, vec_id bigint, least double")
               .groupBy("cell", "vec_id").agg(F.max("least").alias("least"))
               .withColumn("rank", rank).where(F.col("rank") == k + 1).select("cell", "least").collect())
    floor = np.full(len(cells), -np.inf)
    for cell, least in reached:
        floor[cell] = least - 1  # room for rounding

    # neighbouring small cells share a group, large ones are split
    splits, first, group, held = [], [], -1, GROUP_QUERIES
    for _, _, count in cells:
        parts = math.ceil(count / GROUP_QUERIES)
        if parts > 1 or held + count > GROUP_QUERIES:
            group, held = group + 1, 0
        first.append(group)
        splits.append(parts)
        group += parts - 1
        held = GROUP_QUERIES if parts > 1 else held + count
    members = [[] for _ in range(group + 1)]
    for cell, (start, parts) in enumerate(zip(first, splits)):
        for g in range(start, start + parts):
            members[g].append(cell)
    shares = max(min(64, math.ceil(number / FEW_VECTORS)), math.ceil(number / MANY_VECTORS), 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = integers(batch.column(1), width)
            most = values @ centres.T + np.sqrt((values**2).sum(axis=1))[:, None] * radius
            for g, own in enumerate(members):
                at = pa.array(np.flatnonzero((most[:, own] >= floor[own]).any(axis=1)))
                yield pa.RecordBatch.from_arrays([*(c.take(at) for c in batch.columns), pa.array(np.full(len(at), g))],
                                                 names=["vec_id", "embedding", "group"])

    share = F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    data = (usable.select("vec_id", "embedding").mapInArrow(route, f"vec_id bigint, embedding {kind}, group bigint")
            .select("vec_id", "embedding", F.lit(False).alias("is_query"), "group", share.alias("share")))
    place = F.create_map(*(F.lit(x) for (cell, _, _), f, s in zip(cells, first, splits) for x in (cell, F.struct(
        F.lit(f).alias("first"), F.lit(s).alias("parts"))))) if cells else F.lit(None).cast("map<bigint,struct<first:int,parts:int>>")
    asked = (queries.withColumn("place", place[F.col("cell")])
             .select("vec_id", "embedding", F.lit(True).alias("is_query"),
                     (F.col("place.first") + F.pmod(F.xxhash64("vec_id"), F.col("place.parts"))).alias("group"),
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))).alias("share")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (data.union(asked).groupBy("group", "share")
            .applyInArrow(solve(width, k), "query_id bigint, vec_id bigint, score bigint")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
