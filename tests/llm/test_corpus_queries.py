"""The ready-made corpus queries over a small snapshot, against plain versions in Python."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from concept_usage.llm import queries
from concept_usage.llm.tokens import tokenizer_spec


def lower(text: str | None) -> str:
    """A-Z in lower case and nothing else."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in queries.documents(spark, odd).select("doc_id", "text").collect()}


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    library = Tokenizer.from_str(tokenizer_spec())
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_token_files_hold_all_ids_in_order(spark, odd, token_ids):
    want, start = {}, 0
    for i in sorted(token_ids):
        ids = [*token_ids[i], 0]
        want[i] = (start, len(ids), crc(ids))
        start += len(ids)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_file_digests(spark, odd).collect()}
    assert got == want


def test_packed_pieces_hold_all_ids_without_gaps(spark, odd, token_ids):
    pieces, filled = collections.defaultdict(list), collections.defaultdict(list)
    for r in queries.packed_sequences(spark, odd).collect():
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        filled[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(token_ids)
    for i, found in pieces.items():
        ids, at = [*token_ids[i], 2], 0
        assert len(found) == -(-len(ids) // 1024)
        for k, piece in enumerate(sorted(found)):
            assert piece == (k, at, piece[2], crc(ids[at : at + piece[2]]))
            at += piece[2]
        assert at == len(ids)
    for held in filled.values():
        ends = [0, *(o + n for o, n in sorted(held))]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 1024


def test_contaminated_documents(spark, odd, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = word.findall(lower(r.text))
        for k in range(max(len(words) - 9, 1) if words and r.item_id is not None else 0):
            windows[tuple(words[k : k + 10])].add(str(r.item_id))
    sizes = sorted({len(w) for w in windows})
    want = {}
    for i, text in texts.items():
        words = word.findall(lower(text))
        hit, items = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if holders := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= holders
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[i] = (len(words), len(hit), len(items), digest, bool(hit))
    got = {r.doc_id: tuple(r)[1:6] for r in queries.contaminated_documents(spark, odd).collect()}
    assert got == want and any(w[1] for w in want.values())


def test_base_scores(spark, odd, texts):
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    seen = collections.Counter(t for i, ts in tokens.items() if not held_out[i] for t in ts)
    total = sum(seen.values())
    for r in queries.document_scores(spark, odd).collect():
        mine = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(mine), total)
        assert r.n_known == sum(seen[t] > 0 for t in mine)
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in mine)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_quality_measures(spark, odd, texts):
    for r in queries.judged_documents(spark, odd).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        counts = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_alone_in_a_source_is_judged_by_the_language(spark):
    from concept_usage.llm.quality import judge_quality

    def text(symbol: str, seed: int) -> str:
        return " ".join(f"{symbol}w{seed * 100 + i:05d}" for i in range(60))  # made-up words

    rows = [("en", "web", text("", k)) for k in range(60)]
    rows += [("en", "junk.example", text("#$%", 70)), ("en", "fine.example", text("", 71)), ("xx", "only.example", text("#$%", 72))]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, lang string, source string, text string")
    assert [r.source for r in judge_quality(docs).where("not kept").collect()] == ["junk.example"]
