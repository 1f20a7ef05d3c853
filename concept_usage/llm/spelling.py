"""Grouping the spelling variants of a corpus's words.

A word that differs by one letter from a far more frequent one is probably a
slip of it. Finding such pairs among millions of words must not compare each with
all others. So each word is seen as the multiset of its letters, a binary vector
in which one inserted, deleted or replaced letter changes at most two places. The
letters are shared out among a few parts. Two words within that distance agree in
all parts but two, so each word signs the rest for every choice of two parts to
leave out, and words with an equal signature are compared letter by letter. A
signature also holds the word's first or last letters, of which one letter's
change always spares one. That keeps apart words that merely share their letters.

All joins here are merge joins. Word lists take little room as files, so Spark would
send them to every executor through the driver. Signed or unpacked they are many times
larger, and they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.llm.byte_text import (
    LOWER,
    binary_rows,
    byte_class,
    find_spans,
    mix,
    ragged,
    running_hash,
    slices,
    span_hash,
    text_bytes,
)
from concept_usage.llm.staging import staged

#: Parts among which letters are shared out, by their last byte.
PARTS = 6
#: In UTF-8 the letters from U+00C0 to U+00FF are this byte and one more.
ACCENTED = 0xC3
_ASCII_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_INSIDE = byte_class((1, 1))
_WEIGHT = mix(np.arange(1, 257, dtype=np.uint64))
_WEIGHT[ACCENTED] = 0  # the byte after it tells the letter


def letter_runs(texts: pa.Array, least_length: int) -> tuple[pa.Array, np.ndarray]:
    """The distinct runs of letters in some texts, A-Z in lower case, and how often each occurs."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    accented = data == ACCENTED
    inside = _ASCII_LETTER[data] | accented
    inside[1:] |= accented[:-1]
    start, end, _ = find_spans(inside.view(np.uint8), offsets, _INSIDE)
    two_bytes = np.concatenate([[0], np.cumsum(accented)])
    long_enough = end - start - (two_bytes[end] - two_bytes[start]) >= least_length
    start, end = start[long_enough], end[long_enough]
    _, index, n = np.unique(span_hash(running_hash(data), start, end), return_index=True, return_counts=True)
    start, size = start[index], (end - start)[index]
    words = binary_rows(data[ragged(start, size)], np.concatenate([[0], np.cumsum(size)]))
    return words.cast(pa.string()), n


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for the words of all whole texts.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. A null text has none. Words with fewer than ``least_length`` letters or
    ``least_count`` occurrences are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, n = letter_runs(batch.column("text"), least_length)
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    found = docs.select("text").mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(words: pa.Array, half: int) -> np.ndarray:
    """The signatures of each word, a row per word of at least ``2 * half`` letters."""
    data, offsets = text_bytes(words)
    start, end = offsets[:-1], offsets[1:]
    weight, part = _WEIGHT[data], data % PARTS
    parts = [np.add.reduceat(np.where(part == p, weight, np.uint64(0)), start) for p in range(PARTS)]
    letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first = np.searchsorted(letters, offsets)
    total = running_hash(data)
    head = span_hash(total, start, letters[first[:-1] + half])
    tail = mix(span_hash(total, letters[first[1:] - half], end))
    whole = sum(parts)
    kept = [whole - parts[i] - parts[j] + np.uint64(i * PARTS + j) for i, j in combinations(range(PARTS), 2)]
    return np.stack([mix(mix(k) ^ side) for k in kept for side in (head, tail)], axis=1)


def near_words(words: DataFrame, least_length: int = 6) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter, each pair once.

    ``words`` has distinct ``word`` of at least ``least_length`` letters, and ``n``.
    Columns: ``word_a`` (the smaller one), ``n_a``, ``word_b``, ``n_b``.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            keys = signatures(batch.column("word"), least_length // 2)
            rows = np.repeat(np.arange(len(keys)), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column("word").take(pa.array(rows)), batch.column("n").take(pa.array(rows))],
                ["key", "word", "n"],
            )

    signed = words.select("word", "n").mapInArrow(sign, "key bigint, word string, n bigint")
    return (
        signed.alias("a")
        .join(signed.alias("b").hint("merge"), "key")
        .where("a.word < b.word")
        .where(F.levenshtein("a.word", "b.word", 1) == 1)
        .select(
            F.col("a.word").alias("word_a"), F.col("a.n").alias("n_a"), F.col("b.word").alias("word_b"), F.col("b.n").alias("n_b")
        )
        .distinct()
    )


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms, for words with a ``form``.

    Each round doubles the steps taken. Forms grow in frequency, so chains are short.
    """
    steps = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = staged(
            steps.select("word", "root")
            .join(onward.hint("merge"), "root", "left")
            .select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "spelling-roots",
        )
        if steps.where("moved").isEmpty():
            return steps.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of a corpus, each with the more frequent word that it is probably a variant of.

    Reads ``text`` of ``docs``; other columns don't matter. See ``count_words`` for what
    a word is. A word's ``form`` is the most frequent word near it (the smallest in
    code-point order if several are), if that is at least ``ratio`` times as frequent as
    the word. ``root`` is where forms lead in the end, or the word itself. Columns:
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (words near it), ``form_n``. A corpus
    without words gives no row.
    """
    words = staged(count_words(docs, least_length, least_count), "word-counts")
    pairs = near_words(words, least_length)
    sides = (("word_a", "word_b", "n_b"), ("word_b", "word_a", "n_a"))
    each = F.array(*(F.struct(F.col(w).alias("word"), F.col(o).alias("near"), F.col(k).alias("near_n")) for w, o, k in sides))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"), F.col("near_n").alias("n")))
    near = pairs.select(F.inline(each)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    judged = staged(
        words.join(near.hint("merge"), "word", "left").select(
            "word", found["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), found["n"].alias("form_n")
        ),
        "spelling-forms",
    )
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
