"""Quality rules with thresholds that follow each language and source.

Fixed cutoffs suit one language and one kind of site. Here every document is
measured, the measures of each (language, source) go into mergeable KLL
quantile sketches, and a document fails where it lies far outside the range
that is usual among its own kind. The limits of the whole language can widen
those of a source with few documents, and no language is measured by others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concept_usage.llm.byte_text import (
    NOT_SPACE,
    byte_class,
    find_spans,
    mix,
    running_hash,
    span_hash,
    text_bytes,
    window_hash,
)
from concept_usage.llm.staging import add_columns, staged

METRICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
_SYMBOL = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_IN_LINE = ~byte_class((10, 10))
_STARTS_CHARACTER = ~byte_class((0x80, 0xBF))

#: When the language's limits are wider, they count as much as so many documents of the source.
LANGUAGE_WEIGHT = 50
#: Limits lie this many interquartile ranges beyond the quartiles.
REACH = 3.0


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] if len(codes) else codes


def _measure(batch: pa.RecordBatch) -> list[pa.Array]:
    data, offsets = text_bytes(batch.column("text"))
    n = len(offsets) - 1
    total = running_hash(data)
    start, end, first = find_spans(data, offsets, NOT_SPACE)
    n_words = np.diff(first)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    line_start, line_end, line_first = find_spans(data, offsets, _IN_LINE)
    worded = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_text = np.repeat(np.arange(n), np.diff(line_first))[worded]
    keys = span_hash(total, line_start[worded], line_end[worded]) ^ mix(line_text.astype(np.uint64))
    distinct = np.unique(keys, return_index=True)[1]
    dup_lines = np.bincount(line_text, minlength=n) - np.bincount(line_text[distinct], minlength=n)

    text = np.repeat(np.arange(n), n_words)
    windows = window_hash(span_hash(total, start, end), 3)
    whole = text[: len(windows)] == text[2:]
    keys = windows[whole] ^ mix(text[: len(windows)][whole].astype(np.uint64))
    again = np.flatnonzero(whole)[_repeats(keys) > 1]
    repeated = np.zeros(len(text) + 2, bool)
    for k in range(3):
        repeated[again + k] = True
    columns = [
        n_words,
        per_text(NOT_SPACE[data] & _STARTS_CHARACTER[data]),
        per_text(_SYMBOL[data]),
        dup_lines,
        np.bincount(text[repeated[: len(text)]], minlength=n),
    ]
    return [pa.array(c.astype(np.int64)) for c in columns]


def measure_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the five counts of ``METRICS``; a null text counts as one without words."""
    return add_columns(docs, _measure, METRICS)


def _rates() -> dict[str, Column]:
    """What is compared among documents of one kind: measures that don't depend on length."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return {
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / words,
        "repeats": F.col("n_repeat_words") / words,
    }


#: Least width of the usual range, so that a kind whose documents are all alike still has room.
_LEAST_RANGE = {"word_length": 0.5, "symbols": 0.02, "dup_lines": 0.01, "repeats": 0.05}


def usual_ranges(measured: DataFrame) -> DataFrame:
    """Per language and source: the lowest and highest usual value of each rate.

    Sketches are built once per (lang, source) and merged for the languages, so the
    documents are read once. The quartiles of few documents say little, so limits
    move towards wider ones of the language, the less the more documents there are.
    A document that is alone in its source is judged by its language. A null language
    or source is a kind of its own.
    """
    rates = _rates()
    usable = measured.where("n_words > 0").select(
        "lang", "source", *(value.alias(name) for name, value in rates.items())
    )
    kinds = staged(
        usable.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in rates)
        ),
        "quality-sketches",
    )
    merged = [F.kll_merge_agg_double(name).alias(name) for name in rates]

    def limits(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(high - low, F.lit(_LEAST_RANGE[name])) * REACH
        return F.struct((low - reach).alias("low"), (high + reach).alias("high"))

    def with_limits(groups: DataFrame, name: str, *others: str) -> DataFrame:
        return groups.select(*others, F.struct(*(limits(rate).alias(rate) for rate in rates)).alias(name))

    own = with_limits(kinds, "own", "lang", "source", "n")
    by_lang = with_limits(kinds.groupBy("lang").agg(*merged), "wider", "lang")
    joined = own.join(by_lang, own["lang"].eqNullSafe(by_lang["lang"])).drop(by_lang["lang"])
    share = LANGUAGE_WEIGHT / (LANGUAGE_WEIGHT + F.col("n"))

    def widened(rate: str) -> Column:
        low, high = F.col(f"own.{rate}.low"), F.col(f"own.{rate}.high")
        below = F.greatest(low - F.col(f"wider.{rate}.low"), F.lit(0.0))
        above = F.greatest(F.col(f"wider.{rate}.high") - high, F.lit(0.0))
        own_and_wider = F.struct((low - share * below).alias("low"), (high + share * above).alias("high"))
        # a document can't be the only evidence for what is usual
        return F.when(F.col("n") == 1, F.col(f"wider.{rate}")).otherwise(own_and_wider)

    return joined.select("lang", "source", F.struct(*(widened(rate).alias(rate) for rate in rates)).alias("usual"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every document's measures, ``base_failed`` and ``kept``; texts are not returned.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``. ``base_failed`` marks
    texts of under 50 words, or with more than half of their words in repeated
    phrases. Other documents are kept unless a rate lies outside the usual range.
    """
    measured = staged(measure_quality(docs.select("doc_id", "lang", "source", "text")).drop("text"), "quality-measures")
    ranges = usual_ranges(measured).withColumnsRenamed({"lang": "kind_lang", "source": "kind_source"})
    same = F.col("lang").eqNullSafe(F.col("kind_lang")) & F.col("source").eqNullSafe(F.col("kind_source"))
    joined = measured.join(ranges, same, "left")
    unusual = F.lit(False)
    for name, value in _rates().items():
        unusual |= (value < F.col(f"usual.{name}.low")) | (value > F.col(f"usual.{name}.high"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return joined.withColumn("base_failed", failed).select(
        *measured.columns, "base_failed", (~failed & ~F.coalesce(unusual, F.lit(False))).alias("kept")
    )
