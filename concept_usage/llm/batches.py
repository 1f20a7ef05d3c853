"""Asking a whole corpus about each of its words, windows or phrases.

A corpus has billions of distinct n-grams, far too many to broadcast, and one
row per occurrence would swamp a shuffle. Here documents are kept in batches of
a few megabytes. Each batch sends its n-grams as arrays, split by ranges of their
hash. One task per range sees every occurrence in the corpus, answers for each,
and the answers go back to the batch that asked, in the order it asked.

The batches are a table bucketed by batch number. The documents themselves are
therefore never shuffled, however often answers are joined to them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from concept_usage.llm.byte_text import release_memory, slices

#: Sizes suit executors of a few gigabytes. Each batch sends at most one row to each range, so with
#: larger executors and corpora, larger sizes keep the number of rows down.
BATCH_BYTES = 1 << 20
BUCKET_BYTES = 8 << 20
#: Bytes of text whose n-grams are answered for by one task.
RANGE_BYTES = 8 << 20

Arrays = list[np.ndarray]


@dataclass
class Batches:
    """Documents in numbered batches: ``batch``, and the arrays ``doc_id``, ``text`` and ``role``."""

    rows: DataFrame
    ranges: int  # tasks among which the n-grams of the corpus are shared out


@contextmanager
def batch_documents(docs: DataFrame, role: Column | None = None, carry: list[str] | None = None) -> Iterator[Batches]:
    """``doc_id`` and ``text`` of all rows as a table of batches. A null text becomes empty.

    ``role`` is a number that the operator wants to know of each document;
    ``carry`` names further columns to keep, as structs in the array ``rest``. The
    table is dropped at the end of the ``with`` block, so write results within it.
    """
    spark = docs.sparkSession
    text, role = F.coalesce("text", F.lit("")), F.lit(0) if role is None else role
    rest = F.struct(*carry) if carry else F.struct(F.lit(0).alias("none"))
    docs = docs.select(
        F.col("doc_id").cast("bigint"), text.alias("text"), role.cast("int").alias("role"), rest.alias("rest")
    )
    schema = StructType([StructField("batch", LongType()), *(StructField(f.name, ArrayType(f.dataType)) for f in docs.schema)])
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0

    docs_columns = docs.columns

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, most=BATCH_BYTES)):
            whole = pa.array([0, batch.num_rows], pa.int32())
            columns = [pa.ListArray.from_arrays(whole, batch.column(c)) for c in docs_columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part << 32 | number]), *columns], ["batch", *docs_columns]
            )

    table = f"document_batches_{uuid.uuid4().hex}"
    rows = docs.mapInArrow(gather, schema)
    writer = rows.write.format("parquet").option("compression", "zstd")
    writer.bucketBy(1 + size // BUCKET_BYTES, "batch").saveAsTable(table)
    try:
        yield Batches(spark.table(table), 1 + size // RANGE_BYTES)
    finally:
        spark.sql(f"drop table {table}")


def each_document_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.Array, pa.Array]]:
    """The other columns, document ids and texts of each row of a table of batches."""
    for rows in batches:
        others = [n for n in rows.schema.names if n not in ("doc_id", "text")]
        for i in range(rows.num_rows):
            fields = {n: rows.column(n)[i] for n in others}
            yield fields, rows.column("doc_id")[i].values, rows.column("text")[i].values
    release_memory()


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each value, all first bytes first: similar bytes compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width].T.tobytes()


def from_planes(data: bytes, n: int, width: int, kind: str) -> np.ndarray:
    out = np.zeros((n, np.dtype(kind).itemsize), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, n * width).reshape(width, n).T
    return out.view(kind).ravel()


def _packed(data: bytes) -> bytes:
    """Counts and answers are mostly small; entropy coding halves what Spark's fast codecs leave of them."""
    return zstandard.ZstdCompressor(level=1).compress(data)


def _unpacked(data: pa.Scalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data.as_buffer())


def _routes(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of one hash range together, and how many each range has."""
    route = ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.uint32)
    if ranges <= 1 << 16:
        route = route.astype(np.uint16)
    return np.argsort(route, kind="stable"), np.bincount(route, minlength=ranges)


def ask(
    rows: DataFrame,
    ranges: int,
    send: Callable[[dict, pa.Array, pa.Array], Arrays],
    columns: list[tuple[str, int]],
    answer: Callable[[Arrays], tuple[np.ndarray, list[int]]],
    width: int,
) -> DataFrame:
    """Answers from the whole corpus: ``batch``, ``range``, ``answers`` (binary) and ``totals``.

    ``send`` makes arrays of equal length from a batch. The first holds 64-bit
    keys; equal keys meet in one task. ``columns`` gives each array's type and how
    many low bytes to send. ``answer`` gets the arrays of one range of keys, from
    all batches, and returns one number of ``width`` bytes per entry, with totals
    to add up over ranges.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, ids, texts in each_document_batch(batches):
            arrays = send(fields, ids, texts)
            order, counts = _routes(arrays[0], ranges)
            arrays = [a[order] for a in arrays]
            ends = np.cumsum(counts)
            used = np.flatnonzero(counts)
            data = [
                _packed(b"".join(to_planes(a[ends[r] - counts[r] : ends[r]], w) for a, (_, w) in zip(arrays, columns)))
                for r in used
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used.astype(np.int32)),
                    pa.array(np.full(len(used), fields["batch"].as_py())),
                    pa.array(counts[used]),
                    pa.array(data, pa.binary()),
                ],
                ["range", "batch", "n", "data"],
            )

    def reply(table: pa.Table) -> pa.Table:
        counts = table["n"].to_pylist()
        parts: list[Arrays] = [[] for _ in columns]
        for n, data in zip(counts, table["data"]):
            raw, at = memoryview(_unpacked(data)), 0
            for part, (kind, w) in zip(parts, columns):
                part.append(from_planes(raw[at : at + n * w], n, w, kind))
                at += n * w
        arrays = [np.concatenate(p) for p in parts]
        del parts
        answers, totals = answer(arrays)
        del arrays
        ends = np.cumsum(counts)
        data = [_packed(to_planes(answers[e - n : e], width)) for n, e in zip(counts, ends)]
        release_memory()
        rest = [[0] * len(totals)] * (len(counts) - 1)
        return pa.table(
            {
                "batch": table["batch"],
                "range": table["range"],
                "answers": pa.array(data, pa.binary()),
                "totals": pa.array([totals, *rest], pa.list_(pa.int64())),
            }
        )

    sent = rows.mapInArrow(emit, "range int, batch bigint, n bigint, data binary")
    return sent.groupBy("range").applyInArrow(reply, "batch bigint, range int, answers binary, totals array<bigint>")


def with_answers(rows: DataFrame, **answers: DataFrame) -> DataFrame:
    """``rows`` of batches with a column per set of answers, for ``read_answers``."""
    for name, table in answers.items():
        gathered = table.groupBy("batch").agg(
            F.array_sort(F.collect_list(F.struct("range", "answers"))).alias(name)
        )
        rows = rows.join(gathered.hint("shuffle_hash"), "batch", "left")
    return rows


def read_answers(column: pa.Scalar, keys: np.ndarray, ranges: int, width: int, kind: str) -> np.ndarray:
    """One answer per key, in the order in which the keys were sent."""
    found = np.zeros(len(keys), kind)
    if len(keys):
        order, _ = _routes(keys, ranges)
        parts = [_unpacked(x["answers"]) for x in column]
        found[order] = np.concatenate([from_planes(p, len(p) // width, width, kind) for p in parts])
    return found
