"""One pass over each customer's rows in order, however many rows a customer has.

Rows are sorted by customer and place and cut into ranges of near equal row
count, so a customer may begin in one range and end in another. A first look
at each range yields a small summary of the customers at its two edges. These
are joined on the driver, and a second pass starts each range with what
came before it and what follows.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerwise.session import stored

#: Rows that one task holds at once, about.
RANGE_ROWS = 250_000
#: Rows of each range, about, that tell where the ranges are cut.
SAMPLED_ROWS = 100


def _in_order(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Places of the rows sorted by ``columns``, NULL first; equal rows keep their order."""
    return pc.sort_indices(table, sort_keys=[(c, "ascending") for c in columns], null_placement="at_start").to_numpy()


def sorted_ranges(rows: DataFrame, key: str, order: list[str], size: int | None = None) -> DataFrame:
    """``rows`` sorted by ``key`` and ``order`` and stored in ranges of near equal row count, at most about ``size``, numbered by ``_range``.

    Repeated rows count each by itself, so even these are spread over ranges.
    Columns that follow from others are best added to the result, not to ``rows``.

    Tasks sort what they read in pieces of bounded size and send each range its share
    as one compressed Arrow table, which takes less than half the space of single rows.
    """
    count, place = rows.count(), [key, *order, "_copy"]
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // (size or RANGE_ROWS) + 1)
    # Spread evenly over all values, however the rows are dealt to tasks, so the sample tells where to cut copies of one row.
    numbered = rows.withColumn("_copy", F.xxhash64(F.monotonically_increasing_id()))
    # The sample is taken of whole rows, as a limit among the steps before may choose other rows when columns are left out.
    sample = numbered.sample(min(1.0, SAMPLED_ROWS * ranges / max(count, 1)), seed=1).mapInArrow(
        lambda batches: (b.select(place) for b in batches), StructType([numbered.schema[c] for c in place])).toArrow()
    cuts = np.unique(np.arange(1, ranges) * sample.num_rows // ranges) if sample.num_rows else np.zeros(0, np.int64)
    bounds, piece_rows = sample.take(pa.array(_in_order(sample, place)[cuts])), RANGE_ROWS

    def shares(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        """One row for each range that has rows in ``held``."""
        table = pa.Table.from_batches(held)
        places = table.select(place)
        at = _in_order(pa.concat_tables([bounds.cast(places.schema), places]), place)
        is_bound = at < bounds.num_rows
        number, first = np.cumsum(is_bound)[~is_bound], table.column("_copy")[0].as_py()
        table = table.drop_columns("_copy").take(pa.array(at[~is_bound] - bounds.num_rows))
        starts = np.flatnonzero(np.diff(number, prepend=-1))
        packed = [_packed(table.slice(i, j - i)) for i, j in zip(starts, np.append(starts[1:], len(number)), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(number[starts], pa.int32()), pa.array([first] * len(starts), pa.int64()),
                                           pa.array(packed, pa.binary())], ["_range", "first", "data"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= piece_rows:
                yield shares(held)
                held = []
        if any(b.num_rows for b in held):
            yield shares(held)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        for share in (r for b in batches for r in b.to_pylist()):
            found[share["_range"]].append((share["first"], share["data"]))
        for number in sorted(found):
            table = pa.concat_tables([pa.ipc.open_stream(data).read_all() for _, data in sorted(found.pop(number))]).combine_chunks()
            table = table.take(pa.array(_in_order(table, place[:-1])))
            yield from table.append_column("_range", pa.array(np.full(table.num_rows, number, np.int32))).to_batches(max_chunksize=50_000)

    dealt = numbered.mapInArrow(deal, "_range int, first long, data binary").repartitionById(ranges, "_range")
    # Files of one row group each, which a later task reads whole and in order.
    return stored(dealt.mapInArrow(gather, StructType([*rows.schema, StructField("_range", IntegerType())])), {"parquet.block.size": 1 << 28})


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


class Runs:
    """Where each customer's rows begin and end in a sorted table."""

    def __init__(self, keys: pa.ChunkedArray):
        codes = keys.combine_chunks().dictionary_encode("encode").indices.to_numpy()
        self.starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
        self.ends = np.append(self.starts[1:], len(codes))
        self.owner = np.repeat(np.arange(len(self.starts)), self.ends - self.starts)
        self.first, self.last = keys[0].as_py(), keys[-1].as_py()


@dataclass
class Edges:
    """A range's summary: its first and last customer, and what is known of each one's rows here."""

    first: Any
    last: Any
    head: Any
    tail: Any
    single: bool


def tables_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The ranges that a task reads, one table each."""
    held, number = [], None
    for batch in batches:
        ranges = batch.column("_range").to_numpy()
        starts = np.flatnonzero(np.diff(ranges, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(ranges)), strict=True):
            if held and ranges[start] != number:
                yield pa.Table.from_batches(held)
                held = []
            number = ranges[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


#: What the first customer of a range had before, and what the last one has afterwards, by range.
Carried = tuple[dict[int, Any], dict[int, Any]]
Apply = Callable[[pa.Table, Runs, Any, Any], pa.Table | None]


def scan_ranges(ranges: DataFrame, key: str, needed: list[str], summary: Callable[[pa.Table, int, int], Any], merge: Callable[[Any, Any], Any],
                apply: Apply, schema: str) -> DataFrame:
    """Run ``apply`` on each range, given what its first customer had before and what its last one has afterwards.

    See :func:`carry_over` for ``summary`` and ``merge``. ``apply`` gets None where nothing comes before or after.
    """
    return pass_over(ranges, key, carry_over(ranges, key, needed, summary, merge), apply, schema)


def carry_over(ranges: DataFrame, key: str, needed: list[str], summary: Callable[[pa.Table, int, int], Any],
               merge: Callable[[Any, Any], Any]) -> Carried:
    """What crosses the cuts between ranges.

    ``summary(table, start, end)`` describes a customer's rows of one range by the ``needed`` columns and
    ``merge`` joins the summaries of consecutive rows; both stay small whatever
    the number of rows. At most two summaries of each range reach the driver.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_of(batches):
            runs = Runs(table.column(key))
            single = len(runs.starts) == 1
            head = summary(table, 0, int(runs.ends[0]))
            tail = head if single else summary(table, int(runs.starts[-1]), table.num_rows)
            edges = pickle.dumps(Edges(runs.first, runs.last, head, tail, single))
            yield pa.RecordBatch.from_arrays([table.column("_range")[:1].combine_chunks(), pa.array([edges], pa.binary())], ["_range", "edges"])

    found = sorted((r["_range"], pickle.loads(r["edges"])) for r in ranges.select(key, "_range", *needed).mapInArrow(look, "_range int, edges binary").collect())
    if len(dict(found)) < len(found):
        raise RuntimeError("a range of the sorted rows was read by several tasks")
    before, after = {}, {}
    for result, order, near, far in ((before, found, "first", "last"), (after, found[::-1], "last", "first")):
        known, held = None, None
        for number, edges in order:
            if held is not None and getattr(edges, near) == known:
                result[number] = held
            own = edges.tail if far == "last" else edges.head
            if edges.single and number in result:
                own = merge(held, own) if far == "last" else merge(own, held)
            known, held = getattr(edges, far), own
    return before, after


def pass_over(ranges: DataFrame, key: str, carried: Carried, apply: Apply, schema: str) -> DataFrame:
    """Run ``apply`` on each range with what :func:`carry_over` found; it may return None for no rows."""
    before, after = carried

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_of(batches):
            number = table.column("_range")[0].as_py()
            out = apply(table, Runs(table.column(key)), before.get(number), after.get(number))
            if out is not None:
                yield from out.to_batches(max_chunksize=50_000)

    return ranges.mapInArrow(run, schema)
