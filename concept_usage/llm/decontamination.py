"""Finding benchmark passages in a corpus: a prefix-filtered join of word windows.

Each benchmark item is cut into windows of ten consecutive words. Words are
ordered by how rare they are in the corpus. As a whole window has to occur, its
rarest word is all the prefix that the join needs: only where that word stands
in a document can the window occur. The word's place in the window then bounds
where the window would start and end, and the remaining words are compared.

The benchmark is indexed in blocks of bounded size, and every block is compared
with all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.llm.byte_text import ALPHANUMERIC, BASE, find_words, ragged, slices
from concept_usage.llm.staging import add_columns, staged

WINDOW = 10
#: Characters of benchmark text indexed at once; an index takes about ten times as many bytes.
BLOCK_CHARS = 10_000_000
FOUND = "n_words bigint, n_hit bigint, hit_spans array<struct<first:int,last:int>>, hit_items array<string>"


@dataclass
class WindowIndex:
    """The distinct windows of some items, found by their rarest word."""

    words: np.ndarray  # word hashes of all items, one item after another
    keys: np.ndarray  # distinct rarest words, ascending
    first: np.ndarray  # of each key: its first window; one more entry than keys
    start: np.ndarray  # of each window: where it starts in words
    size: np.ndarray  # and how many words it has
    place: np.ndarray  # and where in it the rarest word stands
    holders: np.ndarray  # and where the items that hold it start in item
    n_holders: np.ndarray  # and how many they are
    item: np.ndarray
    items: list[str]


def count_words(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of an ascending array of word hashes occurs in all documents."""

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC).hash
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        rows = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
        table = rows.toArrow()  # at most one row per word of the vocabulary
        counts[table["word"].to_numpy()] = table["n"].to_numpy()
    return counts


def index_items(items: pa.Table, docs: DataFrame) -> WindowIndex:
    """Index the windows of a table of ``item_id`` and ``text``; ``docs`` say which words are rare."""
    text = items["text"].combine_chunks() if items.num_rows else pa.array([], pa.string())
    found = find_words(text, ALPHANUMERIC)
    n_words = np.diff(found.first)
    n_windows = np.where(n_words > 0, np.maximum(n_words - WINDOW + 1, 1), 0)
    item = np.repeat(np.arange(len(n_words)), n_windows)
    start = ragged(found.first[:-1], n_windows)
    size = np.minimum(n_words, WINDOW)[item]
    vocabulary, word = np.unique(found.hash, return_inverse=True)
    count = np.append(count_words(docs, vocabulary)[word], np.full(WINDOW, np.iinfo(np.int64).max))
    in_window = np.stack([np.where(k < size, count[start + k], np.iinfo(np.int64).max) for k in range(WINDOW)])
    place = in_window.argmin(axis=0) if len(start) else np.zeros(0, np.int64)
    # items often share a template: each distinct window is looked for once, whoever holds it
    words = np.append(found.hash, np.zeros(WINDOW, np.uint64))
    content = size.astype(np.uint64)
    for k in range(WINDOW):
        content = content * BASE + np.where(k < size, words[start + k], np.uint64(0))
    _, pick, window = np.unique(content, return_index=True, return_inverse=True)
    held, item = np.unique(np.stack([window, item]), axis=1)
    n_holders = np.bincount(held, minlength=len(pick))
    start, size, place = start[pick], size[pick], place[pick]
    rarest = found.hash[start + place]
    order = np.argsort(rarest, kind="stable")
    keys, first = np.unique(rarest[order], return_index=True)
    return WindowIndex(
        found.hash,
        keys,
        np.append(first, len(order)),
        start[order],
        size[order],
        place[order],
        (np.cumsum(n_holders) - n_holders)[order],
        n_holders[order],
        item,
        [str(i) for i in items["item_id"].to_pylist()],
    )


def find_windows(index: WindowIndex, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in a batch of word hashes windows occur: the first word and the window of each occurrence."""
    if not len(index.keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = np.minimum(np.searchsorted(index.keys, words), len(index.keys) - 1)
    at = np.flatnonzero(index.keys[key] == words)
    n = np.diff(index.first)[key[at]]
    window = ragged(index.first[key[at]], n)
    start = np.repeat(at, n) - index.place[window]
    text = np.searchsorted(first, np.repeat(at, n), side="right") - 1
    fits = (start >= first[text]) & (start + index.size[window] <= first[text + 1])
    start, window = start[fits], window[fits]
    for k in range(WINDOW):
        inside = k < index.size[window]
        same = ~inside
        same[inside] = words[start[inside] + k] == index.words[index.start[window[inside]] + k]
        start, window = start[same], window[same]
    return start, window


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``FOUND``.

    ``hit_spans`` are the maximal runs of words inside occurrences of benchmark
    windows, by index of their first and last word; ``n_hit`` is how many words
    they hold, and ``hit_items`` the ids of the items, as sorted strings. Reads
    ``text`` of both tables and ``item_id``. Words are runs of letters, digits
    and non-ASCII characters, with A-Z in lower case. A null text has no words;
    items without an id or text are ignored.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(chars) // BLOCK_CHARS
    source = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(index_items(part, source))

        def compute(batch: pa.RecordBatch, shared=shared, later=block > 0) -> list[pa.Array]:
            return _mark(batch, shared.value, later)

        if block:
            docs = staged(docs, "benchmark-hits").withColumnRenamed("hit_spans", "_spans")
            docs = docs.withColumnRenamed("hit_items", "_items")
        docs = add_columns(docs, compute, FOUND).drop("_spans", "_items")
    return docs


def _mark(batch: pa.RecordBatch, index: WindowIndex, later: bool) -> list[pa.Array]:
    found = find_words(batch.column("text"), ALPHANUMERIC)
    n, total = batch.num_rows, len(found.hash)
    start, window = find_windows(index, found.hash, found.first)
    text = np.searchsorted(found.first, start, side="right") - 1
    seen, held = np.unique(np.stack([text, window]), axis=1)
    n_holders = index.n_holders[held]
    pairs = np.unique(np.stack([np.repeat(seen, n_holders), index.item[ragged(index.holders[held], n_holders)]]), axis=1)
    items: list[set[str]] = [set() for _ in range(n)]
    for t, i in pairs.T.tolist():
        items[t].add(index.items[i])
    last = start + index.size[window]
    if later:  # what earlier blocks of the benchmark have found
        for t, (spans, ids) in enumerate(zip(batch.column("_spans").to_pylist(), batch.column("_items").to_pylist())):
            items[t].update(ids)
            if spans:
                start = np.append(start, [found.first[t] + s["first"] for s in spans])
                last = np.append(last, [found.first[t] + s["last"] + 1 for s in spans])
    depth = np.bincount(start, minlength=total + 1) - np.bincount(last, minlength=total + 1)
    hit = np.cumsum(depth[:total]) > 0
    owner = found.text
    before = np.concatenate([[True], owner[1:] != owner[:-1]]) if total else np.zeros(0, bool)
    begins = np.flatnonzero(hit & (before | ~np.concatenate([[False], hit[:-1]])[:total]))
    ends = np.flatnonzero(hit & np.concatenate([before[1:] | ~hit[1:], [True]])[:total])
    base = found.first[owner[begins]]
    spans = pa.StructArray.from_arrays(
        [pa.array((begins - base).astype(np.int32)), pa.array((ends - base).astype(np.int32))], ["first", "last"]
    )
    return [
        pa.array(np.diff(found.first)),
        pa.array(np.bincount(owner[hit], minlength=n).astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, found.first).astype(np.int32)), spans),
        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
    ]
