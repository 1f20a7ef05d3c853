"""Removing passages that an earlier document holds too, with a sampled suffix array.

A byte is removed if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Sorting the suffix at every byte of a corpus would
multiply its size by the length compared. But most suffixes are unlike all others,
and neighbouring ones hardly differ, so suffixes are sampled by content: of the
short phrases in each string of ``LENGTH`` bytes, the one with the smallest hash is
its anchor. Equal strings have equal anchors, wherever they stand.

1. Anchors are compared by hash across the corpus. Where an earlier document has an
   anchor with the same surroundings, all its strings are repeats. Where no other
   document has the anchor, none is. Only the rest is sorted.
2. Suffixes at those anchors are range-partitioned by their leading bytes, with
   splitters that Spark samples. Each range is sorted locally, eight bytes at a
   time and only among ties (multikey sorting), and equal neighbours are compared.
   Ranges are cut between different anchors, so no run of equals crosses a cut.
3. A phrase that very many suffixes start with would fill one range alone. Its strings are cut
   out and range-partitioned whole. A run of equal strings may then fill several
   ranges: each also reports its two ends, and these are compared across the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from concept_usage.llm.batches import (
    Arrays,
    Batches,
    ask,
    each_document_batch,
    read_answers,
    with_answers,
)
from concept_usage.llm.byte_text import (
    binary_rows,
    joined_rows,
    mix,
    ragged,
    running_hash,
    span_hash,
    text_bytes,
)
from concept_usage.llm.staging import staged

LENGTH = 50
PHRASE = 24
#: Bytes of suffixes that a task sorts at once.
SORT_BYTES = 1 << 20
#: Suffixes at one phrase that are compared in one task; beyond, their strings are shared out.
PHRASE_SUFFIXES = 2000
#: Shared-out strings that one task sorts, and suffixes that are cut into strings at once.
SORTED_STRINGS = 500_000
ROWS_AT_ONCE = 4096
UNIQUE, REPEATED, UNSURE = 0, 1, 2
NO_ID = np.iinfo(np.int64).min


class _Anchors:
    """Runs of strings of ``LENGTH`` bytes that share an anchor, in a batch of texts."""

    def __init__(self, texts: pa.Array, ids: pa.Array):
        self.data, self.offsets = text_bytes(texts)
        total = running_hash(self.data)
        n = max(len(self.data) - LENGTH + 1, 0)
        at = np.arange(n + LENGTH - PHRASE if n else 0)
        least = phrases = span_hash(total, at, at + PHRASE)
        place = np.zeros(len(at), np.uint8)
        for shift in (1, 2, 4, 8, LENGTH - PHRASE + 1 - 16) if n else ():
            later = least[shift:] < least[:-shift]
            place = np.where(later, place[shift:] + np.uint8(shift), place[:-shift])
            least = np.minimum(least[shift:], least[:-shift])
        anchor = np.arange(n) + place[:n]
        # strings that end beyond their own text don't count
        room = np.zeros(n + 1, np.int32)
        size = np.diff(self.offsets)
        long = size >= LENGTH
        room[self.offsets[:-1][long]] += 1
        np.subtract.at(room, self.offsets[1:][long] - LENGTH + 1, 1)
        inside = np.cumsum(room[:n]) > 0
        new = np.ones(n, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
        starts = self.offsets[:-1][long]
        new[starts] = True
        self.first = np.flatnonzero(new & inside)
        last = np.ones(n, bool)
        last[:-1] = new[1:] | ~inside[1:]
        self.last = np.flatnonzero(last & inside)
        self.anchor = anchor[self.first]
        around = span_hash(total, self.first, self.last + LENGTH)
        text = np.searchsorted(self.offsets, self.first, side="right") - 1
        # anchors have small hashes, so they are hashed again to spread evenly over ranges
        self._combine(mix(phrases[self.anchor]), around, ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)[text])

    def _combine(self, phrase: np.ndarray, around: np.ndarray, doc: np.ndarray) -> None:
        """Ask once for anchors with the same surroundings, on behalf of the earliest document.

        Monotonous texts and passages that many documents share would otherwise
        send very many equal questions to one task.
        """
        coded = pa.array(mix(phrase ^ mix(around))).dictionary_encode()
        self.question, n = coded.indices.to_numpy(), len(coded.dictionary)
        earliest = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(earliest, self.question, doc)
        self.later = doc > earliest[self.question]
        self.example = np.zeros(n, np.int64)
        self.example[self.question] = np.arange(len(doc))
        self.phrase, self.around, self.doc = phrase[self.example], around[self.example], earliest


def _send_anchors(fields: dict, ids: pa.Array, texts: pa.Array) -> Arrays:
    found = _Anchors(texts, ids)
    return [found.phrase, found.around, found.doc]


def _compare_anchors(arrays: Arrays) -> tuple[np.ndarray, list[int]]:
    """UNIQUE, REPEATED or UNSURE for each anchor, from its phrase, surroundings and document."""
    order = np.lexsort(arrays[::-1])
    phrase, around, doc = (a[order] for a in arrays)
    new_phrase = np.ones(len(order), bool)
    new_phrase[1:] = phrase[1:] != phrase[:-1]
    new_around = new_phrase.copy()
    new_around[1:] |= around[1:] != around[:-1]
    group = np.cumsum(new_around) - 1
    whole = np.cumsum(new_phrase) - 1
    starts = np.flatnonzero(new_phrase)
    several = np.add.reduceat(new_around.astype(np.int64), starts) > 1
    several &= np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
    found = np.where(doc[new_around][group] < doc, REPEATED, np.where(several[whole], UNSURE, UNIQUE))
    answers = np.empty(len(order), np.uint8)
    answers[order] = found
    return answers, []


def multikey_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their columns, and which sorted rows differ from the row before.

    Later columns are looked at only where all earlier ones tie.
    """
    order = np.argsort(keys[:, 0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:], 0] != keys[order[:-1], 0]
    for column in range(1, keys.shape[1]):
        tied = ~new
        tied[:-1] |= ~new[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        run, value = np.cumsum(new)[at], keys[order[at], column]
        inner = np.lexsort((value, run))
        order[at] = order[at][inner]
        value = value[inner]
        differs = np.ones(len(at), bool)
        differs[1:] = (run[1:] != run[:-1]) | (value[1:] != value[:-1])
        new[at] |= differs
    return order, new


def _compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each suffix: which of its strings an earlier document has, as bits.

    Rows arrive sorted by phrase and document. So the first document seen with a
    string is its earliest, and only the distinct strings of the phrase at hand
    need to be remembered from one batch to the next.
    """
    known = np.zeros((0, 7), np.uint64)
    known_doc, known_phrase = np.zeros(0, np.int64), None
    for whole in batches:
        for begin in range(0, whole.num_rows, SORT_BYTES // LENGTH):
            rows = whole.slice(begin, SORT_BYTES // LENGTH)
            data, size = joined_rows(rows.column("around"), "u1")
            doc = rows.column("order_id").to_numpy()
            n = size - LENGTH + 1
            row, place = np.repeat(np.arange(len(n)), n), ragged(np.zeros(len(n), np.int64), n)
            starts = (np.cumsum(size) - size)[row] + place
            windows = np.zeros((len(starts), 56), np.uint8)
            windows[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts]
            if known_phrase != rows.column("phrase")[0].as_py():
                known, known_doc = known[:0], known_doc[:0]
            keys = np.concatenate([known, windows.view(">u8").astype(np.uint64)])
            docs = np.concatenate([known_doc, doc[row]])
            order, new = multikey_order(keys)
            group = np.cumsum(new) - 1
            earliest = np.minimum.reduceat(docs[order], np.flatnonzero(new))
            repeated = np.empty(len(order), bool)
            repeated[order] = earliest[group] < docs[order]
            bits = np.zeros(len(n), np.int64)
            np.add.at(bits, row, repeated[len(known) :].astype(np.int64) << place)
            yield pa.RecordBatch.from_arrays(
                [rows.column("batch"), rows.column("entry"), pa.array(bits)], ["batch", "entry", "bits"]
            )
            known_phrase = rows.column("phrase")[rows.num_rows - 1].as_py()
            phrases = rows.column("phrase").to_pylist()
            current = np.array([p == known_phrase for p in phrases])
            if phrases[0] == known_phrase:
                member = np.concatenate([np.ones(len(known), bool), current[row]])
            else:
                member = np.concatenate([np.zeros(len(known), bool), current[row]])
            example = order[new]
            chosen = member[example]
            known, known_doc = keys[example[chosen]], earliest[chosen]


def _cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of ``LENGTH`` bytes in the undecided surroundings, with its place there."""
    for whole in batches:
        for begin in range(0, whole.num_rows, ROWS_AT_ONCE):
            rows = whole.slice(begin, ROWS_AT_ONCE)
            data, size = joined_rows(rows.column("around"), "u1")
            n = size - LENGTH + 1
            row, place = np.repeat(np.arange(len(n)), n), ragged(np.zeros(len(n), np.int64), n)
            starts = (np.cumsum(size) - size)[row] + place
            strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts]
            others = rows.select(["order_id", "batch", "entry"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [binary_rows(strings.ravel(), LENGTH * np.arange(len(row) + 1)), *others.columns, pa.array(place)],
                ["string", "order_id", "batch", "entry", "place"],
            )


def _compare_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the strings of one range and find those that an earlier document has.

    A string may go on in the next range. So the last string is reported with its
    earliest document here, without a batch, and the first string with the places for which this range
    holds nothing earlier. Both carry the string in ``edge``.
    """
    rows = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if not rows:
        return
    data, size = joined_rows(rows["string"].combine_chunks(), "u1")
    padded = np.zeros((len(size), -(-LENGTH // 8) * 8), np.uint8)
    padded[:, :LENGTH] = data.reshape(-1, LENGTH)
    order, new = multikey_order(padded.view(">u8").astype(np.uint64))
    doc, batch, entry, place = (rows[c].to_numpy()[order] for c in ("order_id", "batch", "entry", "place"))
    group = np.cumsum(new) - 1
    earliest = np.minimum.reduceat(doc, np.flatnonzero(new))
    repeated = earliest[group] < doc
    opened = (group == 0) & ~repeated
    told = np.flatnonzero(repeated | opened)
    first, last = (padded[order[i], :LENGTH].tobytes() for i in (0, -1))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([*batch[told].tolist(), None], pa.int64()),
            pa.array(np.append(entry[told], 0).astype(np.int32)),
            pa.array(np.append(np.int64(1) << place[told], 0)),
            pa.array(np.append(doc[told], earliest[-1])),
            pa.array([*(first if x else None for x in opened[told]), last], pa.binary()),
        ],
        ["batch", "entry", "bits", "order_id", "edge"],
    )


def _strings_of_earlier_documents(unsure: DataFrame) -> DataFrame:
    """``batch``, ``entry`` and ``bits`` for suffixes at very frequent phrases.

    Ranges are cut by string and document, so a string that very many documents
    hold is spread over as many ranges as it fills.
    """
    n_strings = unsure.agg(F.sum(F.octet_length("around") - (LENGTH - 1))).first()[0] or 0
    strings = unsure.mapInArrow(_cut_strings, "string binary, order_id bigint, batch bigint, entry int, place bigint")
    ranges = strings.repartitionByRange(1 + n_strings // SORTED_STRINGS, "string", "order_id")
    found = ranges.mapInArrow(_compare_strings, "batch bigint, entry int, bits bigint, order_id bigint, edge binary")
    found = staged(found, "repeated-strings")
    ends = found.where("batch is null").groupBy("edge").agg(F.min("order_id").alias("earliest"))
    opened = found.where("batch is not null and edge is not null").join(ends, "edge").where("earliest < order_id")
    result = ["batch", "entry", "bits"]
    return found.where("edge is null").select(*result).unionByName(opened.select(*result))


def whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone``, extended to every byte of a UTF-8 character that would lose one."""
    character = np.cumsum((data & 0xC0) != 0x80)
    return (np.bincount(character, gone, minlength=1) > 0)[character] if len(data) else gone


def remove_repeats(corpus: Batches, characters: bool = False) -> DataFrame:
    """Every document without the bytes that repeat an earlier document.

    Columns: ``doc_id``, ``kept`` (the remaining bytes, joined), ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``rest``, the columns the
    batches carry. Overlapping repeats count as one run, and all strings are
    compared as they stand in the input. Rows with equal ids are not earlier than
    each other; a missing id is earlier than any other. With ``characters``, a
    character that loses a byte goes as a whole, so ``kept`` stays readable text.
    """
    ranges = corpus.ranges
    columns = [("<u8", 5), ("<u8", 8), ("<i8", 8)]
    anchors = staged(ask(corpus.rows, ranges, _send_anchors, columns, _compare_anchors, 1), "anchors")
    compared = with_answers(corpus.rows, anchors=anchors)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, ids, texts in each_document_batch(batches):
            found = _Anchors(texts, ids)
            entry = np.flatnonzero(read_answers(fields["anchors"], found.phrase, ranges, 1, "u1") == UNSURE)
            example = found.example[entry]
            first, size = found.first[example], found.last[example] + LENGTH - found.first[example]
            anchor, fixed = found.anchor[example], np.full(len(entry), PHRASE)
            phrase, around = (
                binary_rows(found.data[ragged(s, n)], np.concatenate([[0], np.cumsum(n)]))
                for s, n in ((anchor, fixed), (first, size))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    phrase,
                    pa.array(found.doc[entry]),
                    pa.array(np.full(len(entry), fields["batch"].as_py())),
                    pa.array(entry.astype(np.int32)),
                    around,
                ],
                ["phrase", "order_id", "batch", "entry", "around"],
            )

    unsure = staged(
        compared.mapInArrow(suffixes, "phrase binary, order_id bigint, batch bigint, entry int, around binary"),
        "suffixes",
    )
    frequent = unsure.groupBy("phrase").count().where(F.col("count") > PHRASE_SUFFIXES).select("phrase")
    frequent = staged(frequent, "frequent-phrases")
    ordered = unsure.join(frequent, "phrase", "left_anti").repartitionByRange("phrase")
    ordered = ordered.sortWithinPartitions("phrase", "order_id")
    sorted_out = ordered.select("phrase", "order_id", "batch", "entry", "around").mapInArrow(
        _compare_suffixes, "batch bigint, entry int, bits bigint"
    )
    shared_out = _strings_of_earlier_documents(unsure.join(frequent, "phrase", "left_semi").drop("phrase"))
    repeats = (
        sorted_out.where("bits <> 0")
        .unionByName(shared_out)
        .groupBy("batch")
        .agg(F.collect_list(F.struct("entry", "bits")).alias("repeats"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, ids, texts in each_document_batch(batches):
            found = _Anchors(texts, ids)
            answers = read_answers(fields["anchors"], found.phrase, ranges, 1, "u1")
            certain = found.later | (answers[found.question] == REPEATED)
            begins, ends = [found.first[certain]], [found.last[certain] + LENGTH]
            if fields["repeats"].is_valid:
                parts = fields["repeats"].values.flatten()
                entry, found_bits = (x.to_numpy() for x in parts)
                bits = np.zeros(len(answers), np.int64)
                np.bitwise_or.at(bits, entry, found_bits)
                bits = np.where(certain, 0, bits[found.question])
                for place in range(LENGTH - PHRASE + 1):
                    here = found.first[(bits >> place) & 1 == 1] + place
                    begins.append(here)
                    ends.append(here + LENGTH)
            n = len(found.data)
            depth = np.bincount(np.concatenate(begins), minlength=n + 1)
            depth -= np.bincount(np.concatenate(ends), minlength=n + 1)
            gone = np.cumsum(depth[:n]) > 0
            gone = whole_characters(found.data, gone) if characters else gone
            run = gone.copy()
            run[1:] &= ~gone[:-1]
            starts = found.offsets[:-1][np.diff(found.offsets) > 0]
            run[starts] = gone[starts]
            before = [np.concatenate([[0], np.cumsum(x)])[found.offsets] for x in (gone, run)]
            n_bytes = np.diff(found.offsets)
            n_removed, n_spans = (np.diff(x) for x in before)
            kept = binary_rows(found.data[~gone], found.offsets - before[0])
            yield pa.RecordBatch.from_arrays(
                [ids, kept, *map(pa.array, (n_bytes, n_removed, n_spans)), fields["rest"].values],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "rest"],
            )

    out = StructType.fromDDL("doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    out.add("rest", corpus.rows.schema["rest"].dataType.elementType)
    return compared.join(repeats.hint("shuffle_hash"), "batch", "left").mapInArrow(cut, out)
