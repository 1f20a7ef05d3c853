"""Language identification by compression.

For each language, a sample of labelled text becomes a raw-content dictionary
for Zstandard. A new text is compressed once with each dictionary; the language
whose dictionary leaves the fewest bytes wins. Texts are cut into short chunks,
so that the dictionary, and not the text's own repetitions, decides throughout.
A narrow margin between the best two languages means that neither fits.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concept_usage.llm.staging import add_columns

#: Passages sampled per language, each of another text, and the characters of one: the bound of what is learned from.
SAMPLE_PASSAGES = 1_000
PASSAGE_CHARS = 1_000
CHUNK_BYTES = 512
LEVEL = 3
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_compressors: dict[int, list[zstandard.ZstdCompressor]] = {}


def letters(text: str) -> bytes:
    """Lower-case words of letters, separated by single spaces."""
    return _NOT_LETTERS.sub(" ", text.lower()).encode("utf-8", "ignore")


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of sample text per value of ``lang``.

    Reads ``text`` and ``lang``; rows that lack either are ignored. Of each language about
    ``SAMPLE_PASSAGES`` distinct texts are drawn by their hash, or all if it has fewer, and
    of each text one passage from anywhere in it. Copies count once, so a language
    is learned however many copies it has. The driver receives a bounded amount at any
    size of the table.
    """
    longest = F.greatest(F.char_length("text") - PASSAGE_CHARS + 1, F.lit(1))
    begin = (F.pmod(F.xxhash64(F.lit("begin"), "text"), longest) + 1).cast("int")
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", F.xxhash64("text").alias("draw"), F.substring("text", begin, F.lit(PASSAGE_CHARS)).alias("sample")
    )
    texts = F.approx_count_distinct("draw")
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(SAMPLE_PASSAGES) / texts).alias("share"))
    # one row per language, each of which gets a dictionary anyway; the texts stay where they are
    drawn = rows.join(F.broadcast(share), "lang").where(F.shiftrightunsigned("draw", 1) < F.col("share") * 2.0**63)
    samples: dict[str, list[bytes]] = {}
    for row in sorted(drawn.select("lang", "draw", "sample").distinct().collect()):
        samples.setdefault(row["lang"], []).append(letters(row["sample"]))
    return {lang: b" ".join(of) for lang, of in samples.items()}


def _ready(dictionaries: dict[str, bytes]) -> list[zstandard.ZstdCompressor]:
    key = hash(tuple(dictionaries.items()))
    if key not in _compressors:
        _compressors.clear()
        made = []
        for content in dictionaries.values():
            data = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False))
        _compressors[key] = made
    return _compressors[key]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_margin`` and ``lang_clear``.

    The margin is the share of bytes that the best dictionary saves against the
    second best, from 0 to 1 (1 with a single language). ``lang_clear`` is false
    where it is below ``least_margin``. A text that is null or has no letter gets
    ``und``, margin 0, and is not clear; so does every text if nothing was learned.
    Of languages that fit equally well, the first in the order of ``dictionaries`` wins.
    """
    languages = list(dictionaries)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        compressors = _ready(dictionaries)
        texts = batch.column("text").fill_null("")
        lettered = pc.match_substring_regex(texts, r"\pL").to_pylist()
        found, margins = [], np.zeros(len(texts))
        for i, (text, has_letter) in enumerate(zip(texts.to_pylist(), lettered)):
            if not has_letter or not languages:
                found.append(UNKNOWN)
                continue
            words = letters(text)
            chunks = [words[k : k + CHUNK_BYTES] for k in range(0, len(words), CHUNK_BYTES)]
            sizes = [sum(len(c.compress(x)) for x in chunks) for c in compressors]
            best = min(range(len(sizes)), key=sizes.__getitem__)
            others = sizes[:best] + sizes[best + 1 :]
            margins[i] = 1 - sizes[best] / min(others) if others else 1.0
            found.append(languages[best])
        clear = (margins >= least_margin) & np.array([x != UNKNOWN for x in found], bool)
        return [pa.array(found, pa.string()), pa.array(margins), pa.array(clear)]

    return add_columns(docs, compute, "lang_pred string, lang_margin double, lang_clear boolean")
