"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Rows are stored in blocks along a Hilbert curve, so a block holds vectors near
each other, and the least and greatest value of each component bound every
score between an anchor and a block. An anchor reads only blocks whose bounds
reach into the scores that it looks for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.storage import written

#: Vectors that the curve is laid through, at most; its dimensions, and bits for each.
SAMPLE, DIMENSIONS, BITS = 8_192, 8, 4
#: Blocks at most, and the rows of a block while there are fewer; groups of blocks that are read together.
BLOCKS, ROWS, REGIONS = 256, 1_000, 8
#: Rows and anchors that meet in one task, about.
TASK_ROWS, TASK_ANCHORS = 30_000, 4_000


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of grid cells, given by one row of coordinates below ``2**bits`` each."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    for level in (1 << b for b in range(bits - 1, 0, -1)):
        low = level - 1  # turn and mirror the part of the grid below this level
        for axis in x:
            high = (axis & level) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in (top >> b for b in range(bits - 1)):
        flip ^= np.where(x[-1] & level, level - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> b & 1
    return place


def score_bounds(vectors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that each vector can have with a row of each block."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ least.T + down @ greatest.T, up @ greatest.T + down @ least.T


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256, vec_id: str = "vec_id",
                   embedding: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label: the nearest rows of another label in a window below.

    Components count in whole steps of ``1/scale``, rounded down, so that scores (inner
    products) are whole numbers; they are exact up to 2**53. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Negatives score
    between ``window`` percent of the positive's score. Ties go to the smaller
    number; where there are fewer rows, all are returned.

    Rows without number or label, or whose vector is null, holds a null or
    non-finite component or has another length than most, take no part. Rows with
    one number count once, with the least label and vector.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark, e = vectors.sparkSession, F.col(embedding)
    fine = (F.col(vec_id).isNotNull() & F.col(label).isNotNull() & e.isNotNull()
            & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.where(fine).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), is_anchor.alias("is_anchor"),
        F.transform(e, lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    common = rows.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if common is None or not common["width"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                         "negative_score long")
    width, count = common["width"], common["n"]
    rows = (rows.where(F.size("v") == width).groupBy("vec_id")
            .agg(F.min(F.struct("label", "v")).alias("row"), F.max("is_anchor").alias("is_anchor"))
            .select("vec_id", "row.*", "is_anchor"))

    drawn = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow().column("v"), width)
    axes = np.argsort(-drawn.var(0), kind="stable")[:DIMENSIONS]
    steps = np.quantile(drawn[:, axes], np.arange(1, 1 << BITS) / (1 << BITS), axis=0)

    def curve(v: np.ndarray) -> np.ndarray:
        cells = np.column_stack([np.searchsorted(steps[:, i], v[:, a]) for i, a in enumerate(axes)])
        return hilbert(cells, BITS)

    blocks = int(np.clip(count // ROWS, 1, BLOCKS))
    edges = np.quantile(curve(drawn), np.arange(1, blocks) / blocks)

    def place(batches):
        for batch in batches:
            at = curve(_matrix(batch.column("v"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.searchsorted(edges, at, "right"), pa.int32()), pa.array(at)],
                                             [*batch.schema.names, "block", "at"])

    placed = rows.mapInArrow(place, f"{', '.join(f'{n} {t}' for n, t in rows.dtypes)}, block int, at long")
    stored = written(placed.repartitionByRange("at", F.xxhash64("vec_id")).sortWithinPartitions("at")).drop("at")

    def extremes(batches):
        for batch in batches:
            block, v = batch.column("block").to_numpy(), _matrix(batch.column("v"), width)
            for b in np.unique(block):
                own = v[block == b]
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([own.min(0).tolist()]), pa.array([own.max(0).tolist()])],
                                                 ["block", "least", "greatest"])

    def widest(table: pa.Table) -> pa.Table:
        return pa.table([table.column("block")[:1], [_matrix(table.column("least"), width).min(0).tolist()],
                         [_matrix(table.column("greatest"), width).max(0).tolist()]], ["block", "least", "greatest"])

    zones = "block int, least array<double>, greatest array<double>"
    found = (stored.select("block", "v").mapInArrow(extremes, zones).groupBy("block").applyInArrow(widest, zones)
             .orderBy("block").toArrow())  # one row a block
    known = found.column("block").to_numpy()
    least, greatest = _matrix(found.column("least"), width), _matrix(found.column("greatest"), width)

    # anchors that lie together on the curve read much the same blocks, so they share tasks
    held = {r["block"]: (r["n"], r["anchors"]) for r in stored.groupBy("block").agg(
        F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors")).collect()}
    in_region, turns, before = [0] * REGIONS, [(0, 1)] * blocks, 0
    for b in range(blocks):
        n, anchors = held.get(b, (0, 0))
        in_region[b * REGIONS // blocks] += n
        turns[b] = (before // TASK_ANCHORS, anchors // TASK_ANCHORS + 1)
        before += anchors
    mark = F.xxhash64("vec_id")
    pick = lambda numbers, at: F.get(F.array(*map(F.lit, numbers)), at)
    pieces = [n // TASK_ROWS + 1 for n in in_region]
    region = lambda block: F.floor(block * REGIONS / blocks).cast("int")
    candidates = (stored.select("vec_id", "label", "v", "block", region(F.col("block")).alias("region"))
                  .withColumn("piece", F.pmod(mark, pick(pieces, F.col("region"))).cast("int")))
    anchors = stored.where("is_anchor").withColumn("turn", (
        pick([t for t, _ in turns], F.col("block")) + F.pmod(mark, pick([s for _, s in turns], F.col("block")))).cast("int"))

    def read(asked: DataFrame, choose: Callable, rank: Callable, schema: str) -> DataFrame:
        """Let anchors read the blocks that ``choose`` picks by their bounds, and rank what they find in each region."""
        def visit(batches):
            for batch in batches:
                wanted = choose(batch, *score_bounds(_matrix(batch.column("v"), width), least, greatest))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([known[w] for w in wanted], pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "blocks"])

        visits = written(asked.mapInArrow(visit, f"{', '.join(f'{n} {t}' for n, t in asked.dtypes)}, blocks array<int>"))
        needed = visits.select(F.col("turn").alias("turn"), F.explode("blocks").alias("block")).distinct()
        cell = ["turn", "region", "piece"]
        asks = (visits.withColumn("region", F.explode(F.array_distinct(F.transform("blocks", region))))
                .withColumn("piece", F.explode(F.sequence(F.lit(0), pick(pieces, F.col("region")) - 1))).drop("blocks"))

        def meet(key, rows: pa.Table, asks: pa.Table) -> pa.Table:
            out = []
            if rows.num_rows and asks.num_rows:
                ids, labels, v = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("v"), width)
                q = _matrix(asks.column("v"), width)
                for i in range(0, len(q), 256):
                    part = asks.slice(i, 256).drop_columns(["v"]).to_pylist()
                    for own, scores in zip(part, q[i:i + 256] @ v.T, strict=True):
                        out += rank(own, ids, labels, scores)
            names = [c.split()[0] for c in schema.split(", ")]
            return pa.table([pa.array(c, pa.int64()) for c in (zip(*out, strict=True) if out else [[]] * len(names))], names)

        return (candidates.join(needed, "block").groupBy(*cell).cogroup(asks.groupBy(*cell)).applyInArrow(meet, schema))

    def same_label(own: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        fit = np.flatnonzero((labels == own["label"]) & (ids != own["vec_id"]))
        if len(fit) > positives:
            fit = fit[scores[fit] >= np.partition(scores[fit], -positives)[-positives]]
        fit = fit[np.lexsort((ids[fit], -scores[fit]))[:positives]]
        return [(own["vec_id"], int(ids[i]), int(scores[i])) for i in fit]

    def other_label(own: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[tuple]:
        low, high = (min(p["score"] for p in own["near"]) * window[0], max(p["score"] for p in own["near"]) * window[1])
        fit = np.flatnonzero((labels != own["label"]) & (100 * scores >= low) & (100 * scores <= high))
        fit = fit[np.lexsort((ids[fit], -scores[fit]))]
        out = []
        for p in own["near"]:
            begin = np.searchsorted(-100 * scores[fit], -p["score"] * window[1])
            out += [(own["vec_id"], p["vec_id"], int(ids[i]), p["score"], int(scores[i]))
                    for i in fit[begin:begin + negatives] if 100 * scores[i] >= p["score"] * window[0]]
        return out

    def first(own: str, by: list, most: int, found: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*own.split()).orderBy(*by))
        return found.withColumn("rank", place).where(F.col("rank") <= most)

    pairs, by_score = "anchor_id long, vec_id long, score long", [F.desc("score"), "vec_id"]
    anchors = anchors.select("vec_id", "label", "v", "turn")
    # the most promising block alone tells how high the last positive scores at least
    guess = first("anchor_id", by_score, positives, read(
        anchors, lambda _, low, high: [[int(i)] for i in high.argmax(1)], same_label, pairs))
    floor = guess.where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("floor"))
    near = first("anchor_id", by_score, positives, read(
        anchors.join(floor, "vec_id", "left"), lambda batch, low, high: [
            np.flatnonzero(h >= (-np.inf if f is None else f)) for h, f in zip(high, batch.column("floor").to_pylist(), strict=True)],
        same_label, pairs))
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))

    def in_window(batch: pa.RecordBatch, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        return [np.flatnonzero(np.any([(100 * h >= p["score"] * window[0]) & (100 * b <= p["score"] * window[1]) for p in own], axis=0))
                for own, b, h in zip(batch.column("near").to_pylist(), low, high, strict=True)]

    below = read(anchors.join(near, "vec_id"), in_window, other_label,
                 "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first("anchor_id positive_id", [F.desc("negative_score"), "negative_id"], negatives, below).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
