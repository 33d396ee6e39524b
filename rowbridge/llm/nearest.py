"""Exact top-k search by inner product, with cover trees over queries and data.

The top of the tree is shared: every vector, query or not, belongs to the nearest of a few
centres, whose covering radius bounds the scores in its cell.  A group of queries meets only
cells that could hold one of its results.  Where they meet, a task builds a tree over the
queries and one over a part of the data and searches both together: a pair of nodes is left
out when its covering radii allow no score above the worst k-th one of the queries in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowbridge.llm.graph import stage
from rowbridge.sources.tables import load

# Components are compared as whole numbers of 1 / SCALE.
SCALE = 1024.0
TOP = 10
# Cells of the shared top level (one bit each in a long), and vectors that give first k-th scores.
CELLS, SAMPLE = 63, 1024
# Vectors that one task holds on average.
QUERY_ROWS, DATA_ROWS = 1 << 14, 1 << 15
LEAF, FAN = 256, 16
# Scores up to here are exact in double precision with room for a place beside them.
EXACT = 2.0**44
PLACES = 1 << 17


class Node(NamedTuple):
    centre: np.ndarray
    length: float
    radius: float
    begin: int
    end: int
    children: list


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Scaled vectors as rows; missing components at the end count as 0."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (centres * centres).sum(1) - 2 * x @ centres.T, 0))


def cover_tree(x: np.ndarray) -> tuple[Node, np.ndarray]:
    """A tree over the rows of ``x`` and the order in which its nodes hold them.

    Children lie around centres that are more than half the node's radius apart.  Of these,
    at most ``FAN`` are chosen; rows beyond their reach join the nearest one, and every
    node's radius is measured.
    """
    order = []

    def grow(rows: np.ndarray, centre: np.ndarray, far: np.ndarray) -> Node:
        begin, radius, children = len(order), float(far.max()), []
        if len(rows) <= LEAF or radius == 0:
            order.extend(rows.tolist())
        else:
            centres, nearest, owner = [], np.full(len(rows), np.inf), np.zeros(len(rows), int)
            while len(centres) < FAN and (open_ := nearest > radius / 2).any():
                at = rows[np.argmax(open_)]
                d = distances(x[rows], x[at : at + 1])[:, 0]
                closer = d < nearest
                owner[closer], nearest[closer] = len(centres), d[closer]
                centres.append(at)
            children = [grow(rows[owner == i], x[at], nearest[owner == i]) for i, at in enumerate(centres) if (owner == i).any()]
        return Node(centre, float(np.sqrt(centre @ centre)), radius, begin, len(order), children)

    middle = np.round(x.mean(0))
    return grow(np.arange(len(x)), middle, distances(x, middle[None])[:, 0]), np.array(order)


def most(q: Node, d: Node) -> float:
    """No vector of ``q`` has a greater inner product with one of ``d``."""
    return q.centre @ d.centre + q.radius * d.length + d.radius * q.length + q.radius * d.radius


def search_block(queries: np.ndarray, data: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``data`` for every query: query, data row, score.

    Earlier data rows win ties.  ``own`` is each query's own data row or -1, ``floor`` a score
    that its k-th result is known to reach.
    """
    (q_tree, q_order), (d_tree, d_order) = cover_tree(queries), cover_tree(data)
    queries, points, own = queries[q_order], data[d_order], own[q_order]
    # One number holds a score and, below it, how early the row comes.
    early = PLACES - 1 - d_order
    none = np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    worst = floor[q_order].copy()

    def visit(q: Node, d: Node) -> None:
        if most(q, d) + 0.5 < worst[q.begin : q.end].min():
            return
        if q.children and (not d.children or q.radius > d.radius):
            for child in q.children:
                visit(child, d)
        elif d.children:
            for child in sorted(d.children, key=lambda c: -most(q, c)):
                visit(q, child)
        else:
            rows, at = slice(q.begin, q.end), slice(d.begin, d.end)
            keys = (queries[rows] @ points[at].T).astype(np.int64) * PLACES + early[at]
            keys[own[rows][:, None] == d_order[at]] = none
            both = np.concatenate([best[rows], keys], axis=1)
            best[rows] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            kth = best[rows].min(1)
            worst[rows] = np.where(kth == none, worst[rows], np.maximum(worst[rows], kth // PLACES))

    visit(q_tree, d_tree)
    at, place = np.nonzero(best != none)
    found = best[at, place]
    return q_order[at], PLACES - 1 - found % PLACES, found // PLACES


def search_wide(queries: np.ndarray, data: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``search_block`` for components too large for double precision, in whole numbers of any size."""
    whole = np.vectorize(int, otypes=[object])
    top, points = np.iinfo(np.int64), whole(data)
    found = []
    for i, q in enumerate(whole(queries)):
        scores = points @ q
        order = sorted((j for j in range(len(data)) if j != own[i]), key=lambda j: (-scores[j], j))[:k]
        found += [(i, j, min(max(scores[j], top.min), top.max)) for j in order]
    return tuple(np.array(c, np.int64) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _spread(sizes: list[int], rows: int) -> Column:
    """Number of a part of about ``rows`` rows; cells follow one another, large ones take several parts."""
    starts = np.concatenate([[0], np.cumsum(sizes)])
    within = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / (1 << 30)
    start, size = (F.array(*[F.lit(int(v)) for v in values])[F.col("cell")] for values in (starts[:-1], sizes))
    return F.floor((start + within * size) / rows).cast("int")


def top_matches(vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` rows with the greatest inner product for every row marked as query.

    ``vectors`` has ``id``, ``vector`` and ``query``.  Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; ties go to the smaller id.  A query never finds its own row, but
    another one that repeats it.  Vectors that are null or hold null or non-finite components
    take no part; missing components of a shorter vector count as 0.  Scores outside a long's
    range are cut to it.
    """
    usable = F.coalesce(F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    rows = stage(vectors.where(usable & F.col("id").isNotNull()).select(F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), "vector", F.coalesce("query", F.lit(False)).alias("query")))
    kind = rows.schema["vector"].dataType.simpleString()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    size = rows.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return empty
    sample = matrix(pa.array([r["vector"] for r in rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).collect()], pa.list_(pa.float64())), size)
    centres = np.unique(sample[:CELLS], axis=0)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d = distances(matrix(batch.column(2), size), centres)
            cell = d.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(d[np.arange(len(d)), cell])], names=[*batch.schema.names, "cell", "distance"])

    placed = stage(rows.mapInArrow(settle, f"row long, id long, vector {kind}, query boolean, cell int, distance double"))
    stats = {r["cell"]: r for r in placed.groupBy("cell").agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max("distance").alias("radius")).collect()}
    n, queries, radius = ([stats[c][name] if c in stats else 0 for c in range(len(centres))] for name in ("n", "queries", "radius"))
    reach = np.array(radius, float)

    def needs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the cells that can hold a result, and a score its k-th result reaches."""
        for batch in batches:
            x = matrix(batch.column(2), size)
            # One more than k, as a query may itself be in the sample.
            floor = np.sort(x @ sample.T, axis=1)[:, -k - 1] if len(sample) > k else np.full(len(x), -np.inf)
            length = np.sqrt((x * x).sum(1))[:, None]
            bound = x @ centres.T + length * reach
            slack = 0.5 + 1e-9 * length * (np.sqrt((centres * centres).sum(1)) + reach)
            cells = ~(bound + slack < floor[:, None]) @ (np.int64(1) << np.arange(len(centres)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int64)), pa.array(floor)], names=[*batch.schema.names, "cells", "floor"])

    asked = placed.where("query").select("row", "id", "vector", _spread(queries, QUERY_ROWS).alias("part"))
    asked = stage(asked.mapInArrow(needs, f"row long, id long, vector {kind}, part int, cells long, floor double"))
    data = placed.select("row", "id", "vector", "cell", _spread(n, DATA_ROWS).alias("lane"))
    needed = asked.groupBy("part").agg(F.bit_or("cells").alias("cells")).select("part", F.explode(F.expr(f"filter(sequence(0, {len(centres) - 1}), i -> getbit(cells, i) = 1)")).alias("cell"))
    met = data.join(needed, "cell").select(*[F.col(c).alias(c) for c in ("part", "lane", "row", "id", "vector")])
    lanes = data.groupBy("cell", "lane").count().join(needed, "cell").select("part", "lane").distinct()
    sent = asked.drop("cells").join(lanes, "part").select("part", "lane", "row", "id", "vector", "floor")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["row", "query_id", "id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        right = right.sort_by([("id", "ascending"), ("row", "ascending")])
        q, x = (matrix(t["vector"].combine_chunks(), size) for t in (left, right))
        asked_rows, found_rows = left["row"].to_numpy(), right["row"].to_numpy()
        by_row = np.argsort(found_rows)
        at = by_row[np.minimum(np.searchsorted(found_rows, asked_rows, sorter=by_row), len(by_row) - 1)]
        own = np.where(found_rows[at] == asked_rows, at, -1)
        if np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * size < EXACT and len(x) <= PLACES:
            query, match, score = search_block(q, x, own, left["floor"].to_numpy(), k)
        else:
            query, match, score = search_wide(q, x, own, k)
        return pa.table([pa.array(c) for c in (asked_rows[query], left["id"].to_numpy()[query], right["id"].to_numpy()[match], score)], names=names)

    found = sent.groupBy("part", "lane").cogroup(met.groupBy("part", "lane")).applyInArrow(search, "row long, query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = load(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), (F.col("vec_id") % 100 == 0).alias("query"))
    return top_matches(vectors).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


NEAREST_EMBEDDINGS_SQL = """
WITH v AS (SELECT vec_id, row_number() OVER () AS row, list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS v FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NOT NULL AND isfinite(x))) = len(embedding)),
s AS (SELECT q.vec_id AS query_id, q.row, d.vec_id, CAST(list_inner_product(q.v, d.v) AS BIGINT) AS score
      FROM v q JOIN v d ON q.row <> d.row WHERE q.vec_id % 100 = 0)
SELECT query_id, CAST(row_number() OVER (PARTITION BY row ORDER BY score DESC, vec_id) AS INT) AS rank, vec_id, score FROM s QUALIFY rank <= 10
"""
