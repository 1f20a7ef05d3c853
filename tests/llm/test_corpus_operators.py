"""Corpus operators against brute-force versions, on small invented rows with odd cases."""

from __future__ import annotations

import hashlib
import tempfile
from pathlib import Path

import numpy as np
import pytest

from concept_usage.llm import repeated_passages, warc
from concept_usage.llm.batches import batch_documents
from concept_usage.llm.decontamination import find_contamination
from concept_usage.llm.language_id import identify_languages, learn_languages
from concept_usage.llm.lm_scoring import score_documents
from concept_usage.llm.ngram_join import near_duplicates
from concept_usage.llm.packing import pack_documents, plan_sequences
from concept_usage.llm.quality import judge_quality
from concept_usage.llm.repeated_passages import remove_repeats
from concept_usage.llm.token_files import pack, read_token_digests, unpack, write_token_files
from concept_usage.llm.tokens import BulkTokenizer, tokenizer_spec
from concept_usage.llm.warc import read_pages, write_archives

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"
#: Invented texts: a passage that two documents share, equal texts, white space of all kinds.
PASSAGE = " ".join(f"word{i * 7 % 31}" for i in range(60))
TEXTS = [
    None, "", "  \n\t ", "One.", PASSAGE, PASSAGE, f"Before it {PASSAGE} after it", "é ñ  don't\n\nstop here",
    "la " * 300, "x" * 30_000, PASSAGE.replace("word0", "other"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", None, "clash") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bulk_tokens_equal_the_library(docs):
    import pyarrow as pa
    from tokenizers import Tokenizer

    end = "<|endoftext|>"  # made-up texts that spell out the token, whole, cut off, or across two texts
    texts = [*TEXTS, end, f"One. {end}two  {end}{end}\n\n{end} é", f" a{end}b  ", "three <|endof", "text|> four", f"x <{end}>"]
    library = Tokenizer.from_str(tokenizer_spec())
    ids, ends = BulkTokenizer(tokenizer_spec()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("top", [2, 50_000, 1 << 63])
def test_packed_words_round_trip(top):
    values = (np.random.default_rng(1).random(5000) ** 4 * top).astype(np.uint64)
    words, _, starts, _ = pack(values, np.array([0, 5000]))
    sizes = np.full(len(starts), 1024)
    sizes[-1] = 5000 - 1024 * (len(starts) - 1)
    assert (unpack(words, starts.astype(np.int64), sizes) == values).all()


def test_token_files_keep_every_document_in_order(spark, docs, empty):
    for table, n in ((docs, len(TEXTS)), (empty, 0)):
        path = f"{tempfile.mkdtemp()}/tokens"
        write_token_files(table, path, tokenizer_spec())
        rows = read_token_digests(spark, path).orderBy("doc_id").collect()
        assert len(rows) == n
        assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_sequence_plan_places_every_piece():
    counts = np.bincount(np.random.default_rng(2).integers(1, 101, 4000), minlength=101)
    placed = np.zeros(101, int)
    plan = plan_sequences(counts)
    for held, times in plan:
        assert sum(size * n for size, n in held.items()) <= 100
        for size, n in held.items():
            placed[size] += n * times
    assert (placed == counts).all()
    assert sum(times for _, times in plan) <= 1.02 * np.dot(counts, np.arange(101)) / 100


def test_packed_documents_fill_sequences_without_gaps(docs, empty):
    filled: dict[int, list] = {}
    for row in pack_documents(docs, tokenizer_spec(), length=64).collect():
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in filled.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    assert pack_documents(empty, tokenizer_spec()).count() == 0


@pytest.mark.parametrize("at_a_phrase", [0, repeated_passages.PHRASE_SUFFIXES])
def test_repeated_passages_match_brute_force(docs, empty, monkeypatch, at_a_phrase):
    monkeypatch.setattr(repeated_passages, "PHRASE_SUFFIXES", at_a_phrase)
    seen: dict[bytes, int] = {}
    expected = {}
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k : k + 50], i) < i:
                gone[k : k + 50] = b"1" * 50
        expected[i] = bytes(c for c, g in zip(raw, gone) if not g)
    with batch_documents(docs) as corpus:
        assert {r.doc_id: bytes(r.kept) for r in remove_repeats(corpus).collect()} == expected
    with batch_documents(empty) as corpus:
        assert remove_repeats(corpus).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets = [grams(t.lower() if t else t) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 70 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, size=3, percent=70).collect()}
    assert found == dict(enumerate(group))
    assert near_duplicates(empty).count() == 0


def test_benchmark_passages_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, PASSAGE[:200]), (2, "one"), (3, None)], "item_id int, text string")
    found = {r.doc_id: r.hit_items for r in find_contamination(docs, items).collect()}
    assert {i for i, hits in found.items() if "1" in hits} == {4, 5, 6, 10}
    assert {i for i, hits in found.items() if "2" in hits} == {3}
    assert find_contamination(empty, items).count() == 0
    assert find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_scores_are_log_probabilities(docs, empty):
    from pyspark.sql import functions as F

    rows = score_documents(docs, F.col("doc_id") != 6).collect()
    assert len(rows) == len(TEXTS) and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert score_documents(empty, F.lit(True)).count() == 0


def test_copies_of_any_training_text_score_alike(spark):
    from pyspark.sql import functions as F

    # made-up words, no two texts share one; every text stands in a training and in a held-out document
    rows = [(i, " ".join(f"w{i % 100}x{k}" for k in range(20))) for start in (100, 300) for i in range(start, start + 64)]
    scores = score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 300)
    held_out = [r.score for r in scores.where("doc_id >= 300").collect()]
    assert held_out == pytest.approx([held_out[0]] * 64)


def test_languages_are_told_apart(spark, docs, empty):
    # invented sentences of two made-up vocabularies
    rows = [(f"{a} {b} {a}{b}", lang) for lang, ws in (("aa", ["mola", "keru", "tasi"]), ("bb", ["strix", "vund", "grolz"]))
            for a in ws for b in ws]
    learned = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([("keru tasi mola mola keru",), ("vund grolz strix vund",), ("12 34",), (None,)], "text string")
    assert [r.lang_pred for r in identify_languages(asked, learned).collect()] == ["aa", "bb", "und", "und"]
    assert identify_languages(empty, {}).count() == 0


def test_quality_counts(docs, empty):
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert (rows[8].n_words, rows[8].n_repeat_words, rows[8].base_failed) == (300, 300, True)
    assert rows[0].n_words == 0 and not rows[0].kept
    assert judge_quality(empty).count() == 0


def test_quality_is_judged_among_few_of_the_same_kind(spark):
    def text(length, seed):
        return " ".join(f"{seed * 100 + i:0{length}d}" for i in range(60))  # made-up words of equal length

    kinds = [("aa", "web", 4, 60), ("aa", "chemistry", 11, 8), ("bb", "web", 14, 8), ("aa", "web", 30, 1)]
    rows = [(lang, source, text(n, k)) for lang, source, n, times in kinds for k in range(times)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, lang string, source string, text string")
    assert [r.doc_id for r in judge_quality(docs).where("not kept").collect()] == [len(rows) - 1]


def test_archives_give_back_every_page(spark):
    html = [None, "", "short", "<p>é</p>" * 20_000, "<p>é</p>" * 20_000, "a\r\n\r\nWARC/1.1\r\n" * 30]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    path = f"{tempfile.mkdtemp()}/archives"
    write_archives(pages, path)
    rows = {r.page_id: r for r in read_pages(spark, path).collect()}
    for i, page in enumerate(html):
        raw = (page or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    assert (rows[4].record_type, rows[4].refers_to, rows[3].refers_to) == ("revisit", 3, None)


@pytest.mark.parametrize("in_a_range", [40, 1_000_000])
def test_strings_are_compared_across_ranges(spark, monkeypatch, in_a_range):
    monkeypatch.setattr(repeated_passages, "SORTED_STRINGS", in_a_range)
    draw = np.random.default_rng(4)
    # one very common string with varying surroundings, and some that few documents share
    common = b"c" * 50
    arounds = [bytes(draw.integers(97, 99, 3).tolist()) + common + b"z" * int(draw.integers(0, 5)) for _ in range(300)]
    arounds += [b"%02d" % draw.integers(0, 20) * 26 for _ in range(60)]
    rows = [(int(draw.integers(0, 250)), i % 7, i, a) for i, a in enumerate(arounds)]
    earliest: dict[bytes, int] = {}
    for doc, _, _, a in rows:
        for k in range(len(a) - 49):
            earliest[a[k : k + 50]] = min(earliest.get(a[k : k + 50], doc), doc)
    expected = {
        (batch, entry): sum(1 << k for k in range(len(a) - 49) if earliest[a[k : k + 50]] < doc) for doc, batch, entry, a in rows
    }
    unsure = spark.createDataFrame(rows, "order_id bigint, batch bigint, entry int, around binary")
    found = dict.fromkeys(expected, 0)
    for r in repeated_passages._strings_of_earlier_documents(unsure).collect():
        assert not found[r.batch, r.entry] & r.bits
        found[r.batch, r.entry] |= r.bits
    assert found == expected


def test_segments_are_joined_in_any_order_and_missed(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_RECORDS", 3)
    html = {1: "<p>short", 2: "".join(f"<p>line {i}" for i in range(12_000)), 3: "é" * 100_000, 4: None}
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", t) for i, t in html.items()], "page_id bigint, url string, html string")
    path = f"{tempfile.mkdtemp()}/archives"
    write_archives(pages.coalesce(1), path)
    assert len(list(Path(path).glob("*.gz"))) > 3
    assert {r.page_id: bytes(r.payload).decode() for r in read_pages(spark, path).collect()} == {i: t or "" for i, t in html.items()}

    records = warc.read_records(spark, path).collect()
    schema = warc.read_records(spark, path).schema
    again = [r for r in records if r.record_type == "continuation"][:2]
    mixed = spark.createDataFrame(records[::-1] + again, schema).repartition(5)
    whole = {r.record_id: bytes(warc.http_payload(r.block)[0]).decode() for r in warc.reassemble(mixed).collect() if r.complete}
    assert sorted(whole.values()) == sorted(t or "" for t in html.values())

    last = max(r.segment for r in records if r.origin_id and ":2:" in r.origin_id)
    for lost in (2, last):
        left = [r for r in records if not (r.segment == lost and r.origin_id and ":2:" in r.origin_id)]
        found = {r.record_id.split(":")[2]: r.complete for r in warc.reassemble(spark.createDataFrame(left, schema)).collect()}
        assert found == {"1": True, "2": False, "3": True, "4": True}
