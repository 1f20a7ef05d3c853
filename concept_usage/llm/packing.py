"""Best-fit packing of documents into training sequences of a fixed length.

The number of distinct piece lengths is bounded by the sequence length, however
many documents there are. So the plan is made from the histogram of lengths: a
linear program over configurations (which lengths share a sequence, and how
often), solved by multiplicative weights. Each round prices the lengths that
lack cover and finds the best configuration for those prices by knapsack dynamic
programming. Rounding down leaves a few sequences, which best fit completes.
The plan is a small table; tasks look their pieces up in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concept_usage.llm.byte_text import ragged, slices
from concept_usage.llm.staging import staged
from concept_usage.llm.tokens import bulk_tokenizer

PIECES = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, part int, nth bigint"
#: Configurations priced by multiplicative weights before rounding.
ROUNDS = 250


def cut_pieces(docs: DataFrame, spec: str, length: int, end_id: int) -> DataFrame:
    """Documents as token pieces of at most ``length`` ids, the last id being ``end_id``.

    Only longer documents are cut; all their pieces but the first are full.
    ``part`` and ``nth`` number the pieces of equal length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = bulk_tokenizer(spec), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in slices(batches):
            ids, offsets = tokenizer.encode(batch.column("text"), end_id)
            n_tokens = np.diff(offsets)
            pieces = -(-n_tokens // length)
            doc = np.repeat(np.arange(len(pieces)), pieces)
            piece = ragged(np.zeros(len(pieces), np.int64), pieces)
            first = n_tokens - (pieces - 1) * length
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * length)
            size = np.where(piece == 0, first[doc], length)
            raw = memoryview(ids.astype("<u4").tobytes())
            begins = 4 * (offsets[doc] + start)
            sums = [zlib.crc32(raw[i:j]) for i, j in zip(begins.tolist(), (begins + 4 * size).tolist())]
            order = np.argsort(size, kind="stable")
            nth = np.empty(len(size), np.int64)
            counts = np.bincount(size, minlength=length + 1)
            nth[order] = ragged(seen[counts > 0], counts[counts > 0])
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(start),
                    pa.array(size.astype(np.int32)),
                    pa.array(sums, pa.int64()),
                    pa.array(np.full(len(size), part, np.int32)),
                    pa.array(nth),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size a sequence should hold for the highest total price."""
    value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if k := fitting[room]:
            worth = value[room - sizes[:k]] + prices[:k]
            best = int(worth.argmax())
            if worth[best] > value[room]:
                value[room], choice[room] = worth[best], best
    held, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            held[choice[room]] += 1
            room -= sizes[choice[room]]
    return held


def plan_sequences(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Configurations that hold exactly ``counts[s]`` pieces of each size s, and how often to use each.

    The capacity is ``len(counts) - 1``. Each configuration maps a size to its
    number of pieces in one sequence.
    """
    capacity = len(counts) - 1
    sizes = np.flatnonzero(counts)
    left = counts[sizes].astype(np.int64)
    plan = []

    def use(held: np.ndarray, times: int) -> None:
        left[:] -= held * times
        plan.append(({int(s): int(n) for s, n in zip(sizes, held) if n}, times))

    if len(sizes) and sizes[-1] == capacity:
        use((sizes == capacity).astype(np.int64), int(left[-1]))
    need = left.astype(float)
    open_ = need > 0
    if open_.any():
        goal = float((need * sizes).sum()) / capacity
        cover, amounts = np.zeros(len(sizes)), {}
        worth = sizes**1.02  # long pieces count a little more: they are harder to place later
        for _ in range(rounds):
            lack = np.exp(-3 * np.divide(cover, need, out=np.ones(len(sizes)), where=open_))
            held = best_configuration(sizes, np.where(open_, worth * lack, 0.0), capacity)
            used = held > 0
            amount = min(goal / rounds * 2, float((need[used] / held[used]).min()))
            cover += held * amount
            key = held.tobytes()
            amounts[key] = amounts.get(key, 0.0) + amount
        excess = float(np.max(np.divide(cover, need, out=np.zeros(len(sizes)), where=open_)))
        for key, amount in sorted(amounts.items(), key=lambda x: -x[1]):
            held = np.frombuffer(key, np.int64)
            times = int(min(amount / max(excess, 1.0), (left[held > 0] // held[held > 0]).min()))
            if times:
                use(held, times)
    while left.any():
        held, room = np.zeros(len(sizes), np.int64), capacity
        while True:
            free = np.flatnonzero((left > held) & (sizes <= room))
            if not len(free):
                break
            chosen = free[-1]
            if held.any() and sizes[chosen] != room:
                after = room - sizes[free]
                at = np.searchsorted(sizes[free], after)
                closes = (at < len(free)) & (sizes[free][np.minimum(at, len(free) - 1)] == after)
                if closes.any():
                    chosen = free[np.flatnonzero(closes)[-1]]
            held[chosen] += 1
            room -= sizes[chosen]
        use(held, int((left[held > 0] // held[held > 0]).min()))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per size: the ranks at which its configurations start, and how each places its pieces."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for held, times in plan:
        offset = 0
        for size, n in held.items():
            rows.setdefault(size, []).append((taken.get(size, 0), n, sequence, offset))
            taken[size] = taken.get(size, 0) + n * times
            offset += n * size
        sequence += times
    return {size: tuple(np.array(column, np.int64) for column in zip(*of)) for size, of in rows.items()}


def pack_documents(docs: DataFrame, spec: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Reads ``doc_id`` and ``text``; a null text is an empty document, which still
    has its end id. Repeated rows are packed as often as they occur. Sequences
    are filled from offset 0 without gaps.
    """
    pieces = staged(cut_pieces(docs, spec, length, end_id), "token-pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("held"))
    counts = np.zeros(length + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("held").alias("n")).collect():  # at most `length` rows
        counts[row["length"]] = row["n"]
    places = _places(plan_sequences(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            order = np.argsort(size, kind="stable")
            for here in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(size) else []:
                starts, per_sequence, first, begin = places[int(size[here[0]])]
                at = np.searchsorted(starts, rank[here], side="right") - 1
                copy, k = np.divmod(rank[here] - starts[at], per_sequence[at])
                sequence[here] = first[at] + copy
                offset[here] = begin[at] + k * size[here]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    so_far = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("held").over(so_far), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place,
        "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
