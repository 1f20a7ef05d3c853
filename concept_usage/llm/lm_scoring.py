"""Scoring texts with an interpolated bigram language model.

The probability of a word after another is a mixture of its maximum-likelihood
estimate in that context, its frequency in the corpus, and a smoothed frequency
that no word lacks. How far a context can be trusted depends on how often it was
seen. So contexts are put in buckets by frequency, and each bucket has mixture
weights of its own, learned by expectation maximisation on documents that are
left out of the counts while it learns (deleted interpolation).

Scores rest on counts of the whole training corpus. These are never gathered in one
place: each batch of documents asks for the counts of the words and word pairs it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concept_usage.llm.batches import (
    Arrays,
    Batches,
    ask,
    batch_documents,
    each_document_batch,
    read_answers,
    with_answers,
)
from concept_usage.llm.byte_text import BASE, NOT_SPACE, find_words, mix
from concept_usage.llm.staging import staged

#: The token that ends every text, and the context of its first word.
END = np.uint64(0x5CA1AB1E0DDBA11)
TRAIN, TUNE, SCORE = 0, 1, 2
BUCKETS = 32
#: Cells per axis in which tuning tokens are counted, by the logarithms of their estimates.
CELLS = 64
ROUNDS = 60
_LOWER = np.uint64(0xFFFFFFFF)


class _Tokens:
    """Distinct words and word pairs of a batch, and where each token finds its own."""

    def __init__(self, texts: pa.Array, roles: np.ndarray):
        words = find_words(texts, NOT_SPACE)
        self.n_tokens = np.diff(words.first) + 1
        self.ends = np.cumsum(self.n_tokens)
        tokens = np.insert(words.hash, words.first[1:], END)
        before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
        self.roles = np.repeat(roles, self.n_tokens)
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * BASE + tokens), return_inverse=True)
        self.context = np.concatenate([self.word[-1:], self.word[:-1]])

    def counts(self, index: np.ndarray, n: int, role: int) -> np.ndarray:
        return np.bincount(index[self.roles == role], minlength=n).astype(np.uint32)


def _total(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """For each entry, the sum of each count over all entries with the same key."""
    distinct, index = np.unique(keys, return_inverse=True)
    return [np.bincount(index, c, len(distinct)).astype(np.uint64)[index] for c in counts]


def _answer_words(arrays: Arrays) -> tuple[np.ndarray, list[int]]:
    keys, train, tune = arrays
    answers, _ = _answer_pairs(arrays)
    known, tuned_without = (len(np.unique(keys[seen])) for seen in (answers > 0, answers & _LOWER > 0))
    return answers, [int(train.sum()), int(tune.sum()), known, tuned_without]


def _answer_pairs(arrays: Arrays) -> tuple[np.ndarray, list[int]]:
    """Counts in documents that don't tune in the lower half, counts in those that do in the upper."""
    main, extra = _total(*arrays)
    return main | extra << np.uint64(32), []


def _all(answers: np.ndarray) -> np.ndarray:
    return (answers & _LOWER) + (answers >> np.uint64(32))


def learn_weights(cells: pa.Table) -> np.ndarray:
    """Mixture weights per context bucket from counted estimates of tuning tokens.

    ``cells`` has ``bucket``, ``n`` and the mean estimates ``pair``, ``word`` and ``floor``.
    """
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy().astype(float)
    estimates = np.stack([cells[c].to_numpy() for c in ("pair", "word", "floor")], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = (0, 0.5, 0.5)  # a context never seen says nothing
    for _ in range(ROUNDS):
        share = weights[bucket] * estimates
        share *= (n / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        # a tenth of a token each keeps every weight above zero
        got = np.stack([np.bincount(bucket, s, BUCKETS) for s in share.T], axis=1) + 0.1
        got[0, 0] = 0
        weights = got / got.sum(axis=1, keepdims=True)
    return weights


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """The log10 probability of every whole text under a model of the training documents.

    Reads ``doc_id`` and ``text``; ``is_training`` is a condition on ``doc_id``. One
    training document in sixteen, by a hash of its id, tunes the weights, and counts like
    any other once they are learned. Returns ``doc_id``, ``n_tokens`` (with the end of the
    text), ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (add-one
    unigrams) and ``score``, both over all training documents.
    A null text is empty: its only token is the end.
    """
    tunes = F.pmod(F.xxhash64("doc_id"), F.lit(16)) == 0
    role = F.when(~F.coalesce(is_training, F.lit(True)), SCORE).when(tunes, TUNE).otherwise(TRAIN)
    with batch_documents(docs, role) as corpus:
        return staged(_score(corpus), "scores")


def _score(corpus: Batches) -> DataFrame:
    ranges = corpus.ranges

    def send_words(fields: dict, ids: pa.Array, texts: pa.Array) -> Arrays:
        t = _Tokens(texts, fields["role"].values.to_numpy())
        return [t.words, *(t.counts(t.word, len(t.words), r) for r in (TRAIN, TUNE))]

    def send_pairs(fields: dict, ids: pa.Array, texts: pa.Array) -> Arrays:
        t = _Tokens(texts, fields["role"].values.to_numpy())
        return [t.pairs, *(t.counts(t.pair, len(t.pairs), r) for r in (TRAIN, TUNE))]

    counts = [("<u4", 4), ("<u4", 4)]
    words = staged(ask(corpus.rows, ranges, send_words, [("<u8", 8), *counts], _answer_words, 8), "words")
    # Hashes hardly compress. Five bytes tell the pairs of one range apart but for one in a million.
    pairs = staged(ask(corpus.rows, ranges, send_pairs, [("<u8", 5), *counts], _answer_pairs, 8), "word-pairs")
    sums = words.select(*(F.sum(F.col("totals")[k]) for k in range(4))).first()
    main_tokens, extra_tokens, n_known, main_known = (int(x or 0) for x in sums)
    all_tokens = main_tokens + extra_tokens
    answered = with_answers(corpus.rows, words=words, pairs=pairs)

    def estimates(fields: dict, texts: pa.Array, whole: bool) -> tuple[_Tokens, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens, their training counts, their contexts' buckets and the three estimates of each.

        The estimates leave out the tuning documents unless ``whole``.
        """
        t = _Tokens(texts, fields["role"].values.to_numpy())
        word = read_answers(fields["words"], t.words, ranges, 8, "<u8")
        pair = read_answers(fields["pairs"], t.pairs, ranges, 8, "<u8")
        word, pair = (_all(word), _all(pair)) if whole else (word & _LOWER, pair & _LOWER)
        context, known = word[t.context], word[t.word]
        n_counted, n_distinct = (all_tokens, n_known) if whole else (main_tokens, main_known)
        three = np.stack(
            [
                pair[t.pair] / np.maximum(context, 1),
                known / max(n_counted, 1),
                (known + 1.0) / (n_counted + n_distinct + 1),
            ]
        )
        return t, known, np.minimum(np.ceil(np.log2(context + 1.0)), BUCKETS - 1).astype(np.int64), three

    def tune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, _, texts in each_document_batch(batches):
            chosen = fields["role"].values.to_numpy() == TUNE
            t, _, bucket, three = estimates(fields, texts, whole=False)
            held = np.repeat(chosen, t.n_tokens)
            bucket, three = bucket[held], three[:, held]
            cell = np.minimum(-2 * np.log2(np.maximum(three[:2], 2.0**-31)), CELLS - 1).astype(np.int64)
            code, index = np.unique((bucket * CELLS + cell[0]) * CELLS + cell[1], return_inverse=True)
            columns = [np.bincount(index, minlength=len(code)), *(np.bincount(index, e, len(code)) for e in three)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(code), *(pa.array(c.astype(float)) for c in columns)], ["cell", "n", "pair", "word", "floor"]
            )

    cells = answered.mapInArrow(tune, "cell bigint, n double, pair double, word double, floor double")
    means = [(F.sum(c) / F.sum("n")).alias(c) for c in ("pair", "word", "floor")]
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n"), *means)
    bucket = F.floor(F.col("cell") / (CELLS * CELLS)).alias("bucket")
    weights = learn_weights(cells.select(bucket, "n", "pair", "word", "floor").toArrow())  # a bounded grid of cells

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, ids, texts in each_document_batch(batches):
            t, known, bucket, three = estimates(fields, texts, whole=True)
            model = np.log10((weights[bucket].T * three).sum(axis=0))
            starts = t.ends - t.n_tokens
            columns = [t.n_tokens, np.add.reduceat((known > 0).astype(np.int64), starts)]
            sums = [np.add.reduceat(x, starts) for x in (np.log10(three[2]), model)]
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, columns), pa.array(np.full(len(ids), all_tokens)), *map(pa.array, sums)],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return answered.mapInArrow(
        score,
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
