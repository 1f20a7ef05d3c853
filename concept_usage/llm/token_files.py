"""Token ids of a corpus in compact binary files, packed with Simple-8b.

Each 64-bit word starts with a 4-bit selector that says how many ids share the
other 60 bits (from sixty of 1 bit to one of 60 bits). Selector 15 is an escape:
the whole next word is one value that needs more than 60 bits. Every document
is packed in blocks of 1,024 ids, and the first word of each block is kept, so
all blocks of a batch are packed and unpacked side by side.

The files are Parquet: Spark writes them to any store, and a failed task leaves
nothing behind. One row is one document, in ascending document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concept_usage.llm.byte_text import binary_rows, joined_rows, ragged, slices
from concept_usage.llm.tokens import bulk_tokenizer

BLOCK = 1024
#: Values in a word, by selector; each gets 60 // n bits.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
FILE_SCHEMA = (
    "part int, start_in_part bigint, doc_id bigint, n_tokens bigint, words binary, block_starts binary"
)


def _bit_widths(values: np.ndarray) -> np.ndarray:
    """Bits each value needs, at least 1."""
    width = np.ones(len(values), np.uint8)
    for bits in 60 // PER_WORD[1:]:
        np.copyto(width, np.uint8(bits), where=values >> np.uint64(_bits_before(bits)) > 0)
    np.copyto(width, np.uint8(64), where=values >> np.uint64(60) > 0)
    return width


def _bits_before(bits: int) -> int:
    """The next smaller width that a selector offers."""
    offered = 60 // PER_WORD
    return int(offered[np.searchsorted(offered, bits) - 1])


def _selectors(width: np.ndarray) -> np.ndarray:
    """For a word that starts at each value: the selector that packs most values."""
    padded = np.concatenate([width, np.ones(64, np.uint8)])
    longest = {1: padded}
    for size in (1, 2, 4, 8, 16):
        run = longest[size]
        longest[2 * size] = np.maximum(run[:-size], run[size:])
    chosen = np.full(len(width), ESCAPE, np.uint8)
    for selector in range(len(PER_WORD) - 1, -1, -1):
        n = int(PER_WORD[selector])
        size = 1 << (n.bit_length() - 1)
        run = longest[size]
        top = np.maximum(run[: len(width)], run[n - size : n - size + len(width)])
        np.copyto(chosen, np.uint8(selector), where=top <= 60 // n)
    return chosen


def pack(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack runs of values (run i is values[offsets[i]:offsets[i + 1]]) into words.

    Returns the words, each run's first word (one more entry than runs), each
    block's first word within its run, and each run's first block.
    """
    values = values.astype(np.uint64)
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    first_block = np.concatenate([[0], np.cumsum(blocks)])
    run = np.repeat(np.arange(len(lengths)), blocks)
    start = offsets[run] + BLOCK * (np.arange(len(run)) - first_block[run])
    end = np.minimum(start + BLOCK, offsets[run + 1])
    selector = _selectors(_bit_widths(values))
    step = np.append(PER_WORD, [0, 1])[selector]

    at, active, found, owner = start.copy(), np.arange(len(start)), [], []
    while len(active):
        found.append(at[active])
        owner.append(active)
        at[active] += step[at[active]]
        active = active[at[active] < end[active]]
    if not found:
        return np.zeros(0, "<u8"), np.zeros(len(offsets), np.int64), np.zeros(0, np.uint32), first_block
    position, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(position)
    position, owner = position[order], owner[order]

    chosen = selector[position]
    place = np.arange(len(position)) + np.cumsum(chosen == ESCAPE) - (chosen == ESCAPE)
    words = np.zeros(len(position) + int((chosen == ESCAPE).sum()), np.uint64)
    padded = np.append(values, np.zeros(64, np.uint64))
    for s, n in enumerate(PER_WORD.tolist()):
        here = np.flatnonzero(chosen == s)
        word = np.full(len(here), s, np.uint64)
        room = end[owner[here]] - position[here]
        for k in range(n):
            value = padded[position[here] + k]
            if k:
                value = np.where(k < room, value, np.uint64(0))
            word |= value << np.uint64(4 + k * (60 // n))
        words[place[here]] = word
    escaped = chosen == ESCAPE
    words[place[escaped]] = ESCAPE
    words[place[escaped] + 1] = values[position[escaped]]

    block_word = np.append(place, len(words))[np.searchsorted(position, np.append(start, len(values)))]
    first_word = block_word[first_block]
    return words.astype("<u8"), first_word, (block_word[:-1] - first_word[run]).astype("<u4"), first_block


def unpack(words: np.ndarray, block_words: np.ndarray, block_values: np.ndarray) -> np.ndarray:
    """The values of consecutive blocks, given each block's first word and number of values."""
    total = int(block_values.sum())
    if not total:
        return np.zeros(0, np.uint64)
    selector = (words & np.uint64(15)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == ESCAPE).tolist():
        if not raw[at]:
            raw[at + 1] = True
    count = np.append(PER_WORD, [0, 1])[selector]
    count[raw] = 0
    last = np.append(block_words[1:], len(words)) - 1
    last -= raw[last]
    held = np.add.reduceat(count, block_words)
    count[last] -= held - block_values
    start = np.cumsum(count) - count
    values = np.zeros(total, np.uint64)
    for s, n in enumerate(PER_WORD.tolist()):
        here = np.flatnonzero((selector == s) & ~raw)
        mask = np.uint64((1 << (60 // n)) - 1)
        for k in range(n):
            if k:
                here = here[count[here] > k]
            values[start[here] + k] = (words[here] >> np.uint64(4 + k * (60 // n))) & mask
    here = np.flatnonzero((selector == ESCAPE) & ~raw)
    values[start[here]] = words[here + 1]
    return values


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int = 0) -> None:
    """Encode every whole text and write its ids, with ``end_id`` after each document.

    Documents are written in ascending ``doc_id`` order (null ids first, equal
    ids by text); a null text is an empty one. Texts are range-partitioned by
    id, so the order holds across files without one task seeing all of it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, written = bulk_tokenizer(spec), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, offsets = tokenizer.encode(batch.column("text"), end_id)
            words, first_word, block_starts, first_block = pack(ids, offsets)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, part, np.int32)),
                    pa.array(written + offsets[:-1]),
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(offsets)),
                    binary_rows(words, first_word),
                    binary_rows(block_starts, first_block),
                ],
                ["part", "start_in_part", "doc_id", "n_tokens", "words", "block_starts"],
            )
            written += int(offsets[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.parquet(path)


def read_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch of file rows, and each document's offsets into them."""
    words, n_words = joined_rows(batch.column("words"), "<u8")
    blocks, n_blocks = joined_rows(batch.column("block_starts"), "<u4")
    lengths = batch.column("n_tokens").to_numpy()
    run = np.repeat(np.arange(len(lengths)), n_blocks)
    before = BLOCK * ragged(np.zeros(len(n_blocks), np.int64), n_blocks)
    first_word = np.cumsum(n_words) - n_words
    values = unpack(words, blocks.astype(np.int64) + first_word[run], np.minimum(BLOCK, lengths[run] - before))
    return values.astype("<u4"), np.concatenate([[0], np.cumsum(lengths)])


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document of token files: its place among all ids, its number of ids and their CRC-32."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            ids, offsets = read_ids(batch)
            raw = memoryview(ids.tobytes())
            ends = (4 * offsets).tolist()
            sums = [zlib.crc32(raw[i:j]) for i, j in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("part", "start_in_part", "doc_id", "n_tokens")), pa.array(sums, pa.int64())],
                ["part", "start_in_part", "doc_id", "n_tokens", "ids_crc32"],
            )

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    parts = parts.select("part", F.coalesce(F.sum("held").over(so_far), F.lit(0)).alias("before"))
    digests = files.mapInArrow(
        digest, "part int, start_in_part bigint, doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return digests.join(parts, "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )
