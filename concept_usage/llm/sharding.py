"""Sharing documents out among shards of nearly equal size, equal texts together.

The shards come from Karmarkar-Karp differencing. Every item starts as a partial
partition: all of its bytes in one shard, none in the others. The two partial
partitions with the largest spread are combined, the fullest shard of one with the
emptiest of the other, until a single one is left. This balances far better than
always giving the next item to the emptiest shard.

Items must stay whole, and there are too many texts for one machine. So texts are
first gathered into a fixed number of units by a hash. Equal texts share a unit, and
a text that makes up a third of the corpus simply makes its unit heavy. Only the
sizes of the units are differenced, which costs the same however large the corpus is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from concept_usage.llm.staging import staged

#: Units that texts are gathered into; also the most numbers that reach the driver.
UNITS = 1 << 14


def difference(sizes: Sequence[int], shards: int) -> np.ndarray:
    """The shard of each item, by Karmarkar-Karp differencing."""
    # a partial partition: the sums of its shards, largest first, and how it was combined
    heap = [(-size, i, [size] + [0] * (shards - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    made: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a, most = heapq.heappop(heap)
        _, b, least = heapq.heappop(heap)
        sums = [x + y for x, y in zip(most, reversed(least))]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        low = sums[order[-1]]  # only differences matter from here on
        sums = [sums[k] - low for k in order]
        heapq.heappush(heap, (-sums[0], len(sizes) + len(made), sums))
        made.append((a, b, order))
    # undo the combinations, from the whole partition down to the items
    places = {len(sizes) + len(made) - 1: range(shards)}
    for k in range(len(made) - 1, -1, -1):
        a, b, order = made[k]
        place = places.pop(len(sizes) + k)
        of_a, of_b = [0] * shards, [0] * shards
        for shard, position in zip(place, order):
            of_a[position] = of_b[shards - 1 - position] = shard
        places[a], places[b] = of_a, of_b
    return np.array([places[i][0] for i in range(len(sizes))], np.int32)


def assign_shards(docs: DataFrame, shards: int = 8, keep: Sequence[str] = ("doc_id",), units: int = UNITS) -> DataFrame:
    """Every document with its shard and its place there.

    Reads ``text`` of ``docs``, and returns the columns named in ``keep`` (all of them for
    ``docs.columns``) with ``size`` (UTF-8 bytes and one for the end), ``text_crc32``,
    ``shard`` and ``slot``. A column in ``keep`` with one of these names is replaced.
    A null text is empty. Documents with equal texts share a shard; slots count from 0
    without gaps, in no particular order. Repeated rows get a slot each.

    The texts are read twice, once for the sizes and once to assign them, and never
    shuffled. Each task numbers its own documents per shard; the counts of the tasks
    before it then turn these into slots.
    """
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        *(c for c in keep if c not in ("size", "text_crc32", "shard", "slot", "unit")),
        (F.octet_length(text) + F.lit(1).cast("bigint")).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit"),
    )
    sizes = np.zeros(units, np.int64)
    for row in described.groupBy("unit").agg(F.sum("size").alias("size")).collect():  # at most `units` rows
        sizes[row["unit"]] = row["size"]
    shard_of = difference(sizes.tolist(), shards)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, given = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            shard = shard_of[batch.column("unit").to_numpy()]
            counts = np.bincount(shard, minlength=shards)
            order = np.argsort(shard, kind="stable")
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) + np.repeat(given - np.cumsum(counts) + counts, counts)
            given += counts
            whose = pa.array(np.full(len(shard), task, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(shard), whose, pa.array(place)], out.names)

    out = StructType([f for f in described.schema if f.name != "unit"])
    out = out.add("shard", "integer").add("task", "integer").add("place", "long")
    numbered = staged(described.mapInArrow(number, out), "sharded-documents")
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = numbered.groupBy("shard", "task").agg(F.count("*").alias("n"))
    tasks = tasks.select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = [f.name for f in out if f.name not in ("task", "place")]
    return numbered.join(tasks, ["shard", "task"]).select(*kept, (F.col("before") + F.col("place")).alias("slot"))
