"""Nearest neighbours by inner product, searched in learned partitions.

Partitions are cut from a neighbour graph, not from space: vectors that are
near each other share one where balance allows. A small classifier then learns
in which partitions a vector's neighbours lie, deals every row to its most
probable partition, and routes a query to as many as it needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written

#: Vectors that the partitions are learned on, at most, and neighbours of each in the graph.
SAMPLE, LINKS = 8_192, 20
#: Share of the true neighbours that routing must reach on held-out vectors of the sample.
WANTED_RECALL = 0.96
#: Groups of partitions that are searched together, and rows and queries that meet in one task, about.
REGIONS, BLOCK_ROWS, BLOCK_QUERIES = 8, 50_000, 4_000


@dataclass(frozen=True)
class Router:
    """A linear classifier from vectors to partitions, and how many of them a query visits."""

    weights: np.ndarray
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _nearest(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    out = np.empty((len(queries), k), np.int64)
    for i in range(0, len(queries), 512):
        scores = queries[i:i + 512] @ rows.T
        scores[np.arange(len(scores)), own[i:i + 512]] = -np.inf
        out[i:i + 512] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, sweeps: int = 8) -> np.ndarray:
    """Cut a neighbour graph into parts of near equal size with few links between them.

    Halving along principal axes gives a balanced start. Then vertices move to
    the part that holds most of their neighbours, largest gains first, while
    there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    for level in range(parts.bit_length() - 1):
        for p in range(1 << level):
            inside = np.flatnonzero(part == p)
            x = vectors[inside] - vectors[inside].mean(0)
            axis = np.linalg.eigh(x.T @ x)[1][:, -1]
            part[inside[np.argsort(x @ axis, kind="stable")[len(inside) // 2:]]] += 1 << level
    most = int(np.ceil(1.05 * len(vectors) / parts))
    held = np.bincount(part, minlength=parts)
    for _ in range(sweeps):
        links = np.zeros((len(vectors), parts))
        np.add.at(links, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        best = links.argmax(1)
        gain = links.max(1) - links[np.arange(len(vectors)), part]
        for i in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if held[best[i]] < most:
                held[part[i]] -= 1
                held[best[i]] += 1
                part[i] = best[i]
    return part


def learn(sample: np.ndarray, parts: int, steps: int = 150) -> Router:
    """Partition a sample's neighbour graph, fit the classifier, and find how many visits reach the wanted recall."""
    k = min(LINKS, len(sample) - 1)
    graph = _nearest(sample, sample, np.arange(len(sample)), k)
    part = balanced_parts(sample, graph, parts)
    held = np.arange(len(sample)) % 8 == 0
    near = np.zeros((len(sample), parts))
    np.add.at(near, (np.repeat(np.arange(len(sample)), k + 1), part[np.column_stack((graph, np.arange(len(sample))))].ravel()),
              1 / (k + 1))
    x = np.column_stack((sample, np.ones(len(sample))))
    w, m, v = (np.zeros((x.shape[1], parts)) for _ in range(3))
    for step in range(1, steps + 1):
        logits = x[~held] @ w
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        slope = x[~held].T @ (chance - near[~held]) / (~held).sum()
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w -= 0.3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    router = Router(w, parts)
    order = router.order(sample)
    place = np.empty_like(order)
    place[np.arange(len(order))[:, None], order] = np.arange(parts)
    turn = place[np.flatnonzero(held)[:, None], order[:, 0][graph[held]]]  # the visit that meets each neighbour
    reached = np.cumsum(np.bincount(turn.ravel(), minlength=parts)) / turn.size
    return Router(w, int(np.searchsorted(reached, WANTED_RECALL) + 1))


def _matrix(column: pa.ChunkedArray, dim: int) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows found with the largest inner product for each query row, itself left out.

    Partitions are learned on at most 8,192 vectors, chosen by a hash of their
    numbers; every row is then indexed. Queries visit as many partitions as
    reach 0.96 of the true neighbours of held-out sample vectors: few where
    vectors form clusters, most where they have no structure. Where these hold too
    few rows, a query visits further ones until it has met ``k`` others. Partitions that lie
    near each other form a region, whose task merges what a query finds in them.
    Large regions are searched in blocks, so many equal vectors don't meet in one
    task.
    Candidates are ranked by inner products of the original vectors in double
    precision, ties by the smaller number.

    Vectors that are null, zero, hold a null or non-finite component, or have
    another length than most, take no part, nor do rows without a number. Rows
    with one number count once, with the least of their vectors.

    Returns query_id, rank (from 1), vec_id and score.
    """
    e = F.col(embedding)
    fine = (F.col(vec_id).isNotNull() & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(e, lambda x: x != 0))
    rows = vectors.where(fine).select(F.col(vec_id).cast("long").alias("vec_id"), e.cast("array<double>").alias("v"),
                                      is_query.alias("is_query"))
    sizes = rows.groupBy(F.size("v").alias("dim")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dim").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None or sizes["n"] < 2:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dim, count = sizes["dim"], sizes["n"]
    rows = rows.where(F.size("v") == dim).groupBy("vec_id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query"))

    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow()
    sample = _matrix(drawn.column("v"), dim)
    parts = 1 << int(np.clip(np.log2(max(1, min(count / 500, len(sample) / 64))), 0, 8))
    router = learn(sample, parts) if parts > 1 else Router(np.zeros((dim + 1, 1)), 1)

    def route(batches):
        for batch in batches:
            v = _matrix(pa.chunked_array([batch.column("v")]), dim)
            order = router.order(v).astype(np.int32)
            asks = batch.column("is_query").to_numpy(zero_copy_only=False).astype(bool)
            orders = [order[i] if asks[i] else None for i in range(len(v))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(order[:, 0]), pa.array(orders, pa.list_(pa.int32()))],
                ["vec_id", "v", "part", "order"])

    routed = written(rows.mapInArrow(route, "vec_id long, v array<double>, part int, order array<int>"))
    region = lambda part: part % F.lit(min(REGIONS, parts))  # the first cuts set the lowest bits
    in_part = {r["part"]: r["n"] for r in routed.groupBy("part").agg(F.count("*").alias("n")).collect()}
    held = {}
    for part, n in in_part.items():
        held[part % min(REGIONS, parts)] = held.get(part % min(REGIONS, parts), 0) + n
    sizes = F.array(*[F.lit(in_part.get(p, 0)).cast("long") for p in range(parts)])
    # rows met and partitions visited; a query meets itself, too
    met = F.aggregate("order", F.struct(F.lit(0).cast("long").alias("rows"), F.lit(0).alias("visits")), lambda so_far, part: F.when(
        (so_far["visits"] < router.visits) | (so_far["rows"] <= k),
        F.struct((so_far["rows"] + F.get(sizes, part)).alias("rows"), (so_far["visits"] + 1).alias("visits"))).otherwise(so_far))
    most = min(BLOCK_ROWS, 2 * sum(held.values()) // len(held))
    blocks = F.array(*[F.lit(held.get(r, 0) // most + 1) for r in range(min(REGIONS, parts))])
    turns = routed.where(F.col("order").isNotNull()).count() // BLOCK_QUERIES + 1
    mark = F.xxhash64("vec_id")
    stored = (routed.select("vec_id", "v", "part", region(F.col("part")).alias("region"))
              .select("*", F.pmod(mark, F.get(blocks, F.col("region"))).cast("int").alias("block"),
                      F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn")))
    asked = (routed.where(F.col("order").isNotNull()).withColumn("visits", F.slice("order", F.lit(1), met["visits"]))
             .select(F.col("vec_id").alias("query_id"), "v", "visits", F.pmod(mark, F.lit(turns)).cast("int").alias("turn"),
                     F.explode(F.array_distinct(F.transform("visits", region))).alias("region"))
             .select("*", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("region")) - 1)).alias("block")))

    def rank(key, found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if found.num_rows and asked.num_rows:
            found = found.sort_by("part")
            ids, v, part = found.column("vec_id").to_numpy(), _matrix(found.column("v"), dim), found.column("part").to_numpy()
            queries, q = asked.column("query_id").to_numpy(), _matrix(asked.column("v"), dim)
            visited = np.zeros((len(q), parts), bool)
            visits = asked.column("visits").combine_chunks()
            visited[np.repeat(np.arange(len(q)), visits.value_lengths().to_numpy()), visits.flatten().to_numpy()] = True
            here = np.unique(part)
            begin, end = np.searchsorted(part, here), np.searchsorted(part, here, "right")
            for i in range(0, len(q), 256):
                rough = np.full((len(q[i:i + 256]), len(v)), -np.inf)
                for p, a, b in zip(here, begin, end, strict=True):
                    come = np.flatnonzero(visited[i:i + 256, p])
                    rough[come, a:b] = q[i + come] @ v[a:b].T
                rough[queries[i:i + 256, None] == ids] = -np.inf
                for row, own, scores in zip(q[i:i + 256], queries[i:i + 256], rough, strict=True):
                    least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                    near = np.flatnonzero((scores >= least - 1e-9 * (1 + abs(least))) & (scores > -np.inf)
                                          if least > -np.inf else scores > -np.inf)
                    exact = (v[near] * row).sum(1)  # equal vectors score the same wherever they lie
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append((np.full(len(best), own), ids[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    cell = ["region", "block", "turn"]
    found = stored.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(rank, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
