"""Spelling variants, the conversation tree and balanced shards against brute-force versions.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from concept_usage.llm.conversation_trie import conversation_trie, leaf_conversations
from concept_usage.llm.sharding import assign_shards, difference
from concept_usage.llm.spelling import near_words, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether exactly one letter is inserted, deleted or replaced."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def variants(texts: list[str | None], least_length: int, least_count: int, ratio: int) -> dict:
    runs = collections.Counter()
    for text in texts:
        runs.update(re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: k for w, k in runs.items() if len(w) >= least_length and k >= least_count}
    found = {}
    for w in n:
        close = [v for v in n if near(w, v)]
        best = min(close, key=lambda v: (-n[v], v), default=None)
        form = best if best and n[best] >= ratio * n[w] else None
        found[w] = (form, n[w], len(close), n[form] if form else None)
    result = {}
    for w, (form, *rest) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        result[w] = (form, root, *rest)
    return result


@pytest.mark.parametrize("least_length", [4, 6, 7])
def test_spelling_variants_equal_brute_force(spark, least_length):
    draw = random.Random(least_length)
    stems = ["".join(draw.choice("abcdeéÉß×") for _ in range(draw.randint(4, 11))) for _ in range(40)] + ["colour", "color"]
    words = []
    for stem in stems:
        for _ in range(6):
            k = draw.randrange(len(stem))
            changed = draw.choice([stem, stem[:k] + stem[k + 1 :], stem[:k] + draw.choice("abxé") + stem[k:], stem[:k] + "é" + stem[k + 1 :]])
            words += [changed.upper() if draw.random() < 0.1 else changed] * draw.choice([1, 2, 3, 12, 80])
    draw.shuffle(words)
    texts = [draw.choice([" ", "1", "日", "\n", "ā", "'"]).join(words[i::30]) for i in range(30)] + [None, "", "x" * 3_000_000, "é" * 9]
    rows = spark.createDataFrame([(t, 1, "clash") for t in texts], "text string, n int, word string")
    got = spelling_variants(rows.repartition(3), least_length, 2, 5)
    assert {r.word: tuple(r)[1:] for r in got.collect()} == variants(texts, least_length, 2, 5)


def test_word_lists_never_pass_through_the_driver(spark, scratch, capsys):
    spark.createDataFrame([("colour", 90), ("color", 8), ("colours", 9)], "word string, n bigint").write.parquet(f"{scratch}/words")
    near_words(spark.read.parquet(f"{scratch}/words"), 4).explain()
    spelling_variants(spark.createDataFrame([("colour " * 50 + "colours " * 6,)], "text string")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2
    assert "Broadcast" not in plans


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set:
    members = collections.defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(k) == len(m) + 1 and k[: len(m)] == m for k in members)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_conversation_trie_equals_brute_force(spark):
    draw = random.Random(8)
    said = [("user", "hé"), ("bot", "hé"), ("", ""), ("user", "日本語?"), ("user", "")]
    conversations = {c: [draw.choice(said) for _ in range(draw.choice([0, 1, 1, 2, 3, 5]))] for c in range(0, 120)}
    conversations[7] = [said[0]] * 3_000  # a very long one
    conversations |= {c: conversations[3] for c in range(200, 300)}  # copies
    rows = []
    for c, turns in conversations.items():
        for k, (role, text) in enumerate(turns):
            rows.append((c, None if k == 0 else k * 10, role or None, text or None, 5))
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no id", 5)], "conv_id bigint, turn bigint, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id bigint")
    small = {c: t for c, t in conversations.items() if c != 7}
    found = conversation_trie(turns.where("conv_id is null or conv_id <> 7"), ids.where("conv_id <> 7"))
    assert {tuple(r) for r in found.collect()} == trie(small)
    whole = conversation_trie(turns, ids)
    assert whole.where("depth = 3000").count() == 1
    last = {r.conv_id for r in leaf_conversations(turns, whole).select("conv_id").distinct().collect()}
    ended = {tuple(t) for t in conversations.values()}
    begun = {tuple(t[:d]) for t in conversations.values() for d in range(len(t))}
    assert {tuple(conversations[c]) for c in last} == ended - begun and len(last) == len(ended - begun)


def test_no_conversations_give_no_nodes(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0


def test_differencing_known_partitions():
    sums = np.bincount(difference([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4])
    assert sorted(sums) == [14, 16]  # as in the textbook example
    sizes = np.random.default_rng(1).integers(1, 1_000_000, 5_000)
    sums = np.bincount(difference(sizes.tolist(), 8), sizes)
    assert sums.max() - sums.min() < 100
    assert difference([5], 3).tolist() == [0]
    heavy = [10_000, *[7] * 700]  # one item outweighs all others together
    sums = np.bincount(difference(heavy, 8), heavy, minlength=8)
    assert sums.max() == 10_000 and np.ptp(np.sort(sums)[:7]) <= 7


def test_shards_keep_equal_texts_together_and_number_every_row(spark):
    draw = random.Random(4)
    texts = [draw.choice("abé日") * draw.randint(1, 400) + str(i % 300) for i in range(900)] + [None, "", "z" * 3_000_000] + ["copy"] * 400
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot string").repartition(5)
    got = assign_shards(docs, shards=4, keep=docs.columns).collect()
    assert len(got) == len(rows)
    together = collections.defaultdict(set)
    for r in got:
        assert (r.size, r.text_crc32) == (len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode()))
        together[r.text or ""].add(r.shard)
    assert all(len(s) == 1 for s in together.values())
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    light = sorted(sum(r.size for r in got if r.shard == s) for s in range(4))[:3]  # the fourth holds the long text
    assert light[2] - light[0] < 0.01 * light[2]


def test_shards_of_nothing(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
