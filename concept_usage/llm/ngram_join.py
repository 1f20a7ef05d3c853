"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams.

Two documents are linked if their sets of n-grams are similar enough, and the
result is each document's group of linked documents.

The global order of n-grams is cut into fragments, by ranges of their hash, and
every fragment is looked at on its own (vertical partitioning):

1. Each fragment counts in how many documents its n-grams occur. Summed over the
   fragments, this is how much of a document can overlap with any other. Most
   documents fall short of the threshold and are done.
2. For the others, n-grams are ordered from rare to frequent. Two similar sets must
   share one of their rarest few. Documents that do are gathered in clusters.
3. Within a cluster, the overlap of a document with all others is counted fragment by
   fragment and summed per pair, so that no pair is ever written down. Only the
   links that join groups are returned.

Equal sets are compared once. Clusters that are too large for one task are cut into
blocks, and every two blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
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
from concept_usage.llm.byte_text import (
    NOT_SPACE,
    binary_rows,
    find_words,
    joined_rows,
    mix,
    ragged,
    window_hash,
)
from concept_usage.llm.components import connected_components
from concept_usage.llm.staging import staged

#: N-grams of the sets that one task compares.
BLOCK_NGRAMS = 2_000_000
#: Low bytes of an n-gram's hash kept for comparing sets.
KEPT_BYTES = 6
#: Occurrences of a set's n-grams in other sets that are counted at once, in hash order.
FRAGMENT_ENTRIES = 500_000


class _Sets:
    """The distinct word n-grams of each text of a batch."""

    def __init__(self, texts: pa.Array, size: int):
        words = find_words(texts, NOT_SPACE)
        n_words = np.diff(words.first)
        grams = np.concatenate([window_hash(words.hash, size), np.zeros(min(size - 1, len(words.hash)), np.uint64)])
        text = words.text
        whole = np.arange(len(grams)) + size <= words.first[1:][text] if len(grams) else np.zeros(0, bool)
        grams, text = grams[whole], text[whole]
        short = np.flatnonzero((n_words > 0) & (n_words < size))
        alone = [window_hash(words.hash[words.first[t] : words.first[t + 1]], int(n_words[t]))[0] for t in short]
        grams = np.concatenate([grams, mix(np.array(alone, np.uint64) + np.uint64(1))])
        text = np.concatenate([text, short])
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        self.grams, self.text = grams[new], text[new]
        self.size = np.bincount(self.text, minlength=len(n_words))
        self.first = np.concatenate([[0], np.cumsum(self.size)])


def _count_documents(arrays: Arrays) -> tuple[np.ndarray, list[int]]:
    """How many sets hold each n-gram, as 1 + 8 log2: fine enough to order by."""
    distinct, index = np.unique(arrays[0], return_inverse=True)
    count = np.bincount(index, minlength=len(distinct))
    return (8 * np.log2(np.maximum(count, 1))).astype(np.uint8)[index], []


def _candidates(corpus: Batches, size: int, percent: int) -> DataFrame:
    """Every document's number of n-grams, and the sets of those that may have a similar one."""
    ranges = corpus.ranges

    def send(fields: dict, ids: pa.Array, texts: pa.Array) -> Arrays:
        return [_Sets(texts, size).grams]

    counts = staged(ask(corpus.rows, ranges, send, [("<u8", 5)], _count_documents, 1), "ngram-counts")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fields, ids, texts in each_document_batch(batches):
            sets = _Sets(texts, size)
            frequency = read_answers(fields["counts"], sets.grams, ranges, 1, "u1")
            shared = np.bincount(sets.text[frequency > 0], minlength=len(sets.size))
            may = (100 * shared >= percent * sets.size) & (sets.size > 0) & ids.is_valid().to_numpy(False)
            # two similar sets share at least `percent` of the larger, so one of the rest and one more
            prefix = sets.size - -(-percent * sets.size // 100) + 1
            order = np.lexsort((sets.grams, frequency, sets.text))
            rank = ragged(np.zeros(len(sets.size), np.int64), sets.size)
            rare = order[may[sets.text] & (rank < prefix[sets.text]) & (frequency[order] > 0)]
            n_rare = np.bincount(sets.text[rare], minlength=len(may))
            kept = np.where(may, sets.size, 0)
            grams = sets.grams[may[sets.text]]
            low = np.ascontiguousarray(grams.view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES]).ravel()
            sums = [
                np.add.reduceat(np.append(x, 0).astype(np.uint64), sets.first[:-1])
                for x in (sets.grams, mix(sets.grams))
            ]
            same = np.stack(sums, axis=1).astype("<u8").ravel()
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)),
                pa.array(sets.grams[rare].view(np.int64)),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array(sets.size),
                    lists,
                    binary_rows(same, 2 * np.arange(len(may) + 1)),
                    binary_rows(low, KEPT_BYTES * np.concatenate([[0], np.cumsum(kept)])),
                ],
                ["doc_id", "n_ngrams", "rare", "same", "grams"],
            )

    return with_answers(corpus.rows, counts=counts).mapInArrow(
        select, "doc_id bigint, n_ngrams bigint, rare array<bigint>, same binary, grams binary"
    )


def group_similar(sets: np.ndarray, first: np.ndarray, cluster: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index that stands for its group of linked sets.

    Set i is sets[first[i]:first[i + 1]]; only sets of one cluster are compared.
    """
    n, size = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(n), size)
    keys = mix(sets + mix(cluster.astype(np.uint64))[owner])
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    starts = np.flatnonzero(new)
    length = np.diff(np.append(starts, len(keys)))
    gram = np.empty(len(keys), np.int64)
    gram[order] = np.cumsum(new) - 1
    _, leader, of = np.unique(cluster, return_index=True, return_inverse=True)
    leader, root = leader[of], np.arange(n)
    # sets by cluster, and each set's place among its own: a set is never held against other clusters
    by_cluster, n_members = np.argsort(of, kind="stable"), np.bincount(of)
    begin = np.cumsum(n_members) - n_members
    place = np.empty(n, np.int64)
    place[by_cluster] = ragged(np.zeros(len(begin), np.int64), n_members)
    holders = place[owner[order]]
    for i in range(n):
        if i != leader[i] and root[i] == root[leader[i]]:
            continue  # whoever is not in the leader's group will be compared with this set
        mine = np.sort(gram[first[i] : first[i + 1]])
        mine = mine[length[mine] > 1]
        members = by_cluster[begin[of[i]] : begin[of[i]] + n_members[of[i]]]
        overlap = np.zeros(len(members), np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(length[mine]) // FRAGMENT_ENTRIES)) + 1
        for fragment in np.split(mine, cuts):
            overlap += np.bincount(holders[ragged(starts[fragment], length[fragment])], minlength=len(members))
        alike = (100 * overlap >= percent * (size[i] + size[members] - overlap)) & (overlap > 0)
        groups = np.unique(np.append(root[members[alike]], root[i]))
        if len(groups) > 1:
            root[members[np.isin(root[members], groups)]] = groups[0]
    return root


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        low, counts = joined_rows(table["grams"].combine_chunks(), "u1")
        counts = counts // KEPT_BYTES
        grams = np.zeros((int(counts.sum()), 8), np.uint8)
        grams[:, :KEPT_BYTES] = low.reshape(-1, KEPT_BYTES)
        first = np.concatenate([[0], np.cumsum(counts)])
        root = group_similar(grams.view(np.uint64).ravel(), first, table["task"].to_numpy(), percent)
        nodes = table["node"].to_numpy()
        far = root != np.arange(len(root))
        return pa.table({"a": nodes[far], "b": nodes[root[far]]})

    return compare


def _similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Components of linked nodes; ``sets`` has ``node``, ``n_ngrams``, ``rare`` and ``grams``."""
    entries = sets.select("node", F.explode("rare").alias("gram"))
    lowest = entries.groupBy("gram").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = entries.join(lowest, "gram").where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    clusters = connected_components(shared.distinct())
    members = sets.join(clusters, "node")
    sizes = members.groupBy("component").agg(F.sum("n_ngrams").alias("held"))
    sizes = staged(sizes.withColumn("blocks", 1 + F.floor(F.col("held") / BLOCK_NGRAMS)), "cluster-sizes")
    work = sizes.agg(F.sum(F.col("held") * F.col("blocks"))).first()[0] or 0
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = members.join(sizes, "component").withColumn("block", block)
    pairs = pairs.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    tasks = pairs.select("node", "grams", task.alias("task"))
    slot = F.pmod(F.xxhash64("task"), F.lit(1 + int(work) // BLOCK_NGRAMS)).alias("slot")
    return connected_components(tasks.groupBy(slot).applyInArrow(_compare(percent), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_ngrams`` and ``component_id`` of every document.

    Documents are linked if their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100. ``component_id`` is the smallest id that
    links lead to. Words are separated by white space, with A-Z in lower case. A text
    of fewer words is one n-gram; one without words, or null, has none and is linked
    to nothing. Rows with equal ids count as one document in links; a row without
    an id is linked to nothing and has no component.
    """
    with batch_documents(docs) as corpus:
        rows = staged(_candidates(corpus, size, percent), "ngram-sets")
    candidates = rows.where(F.size("rare") > 0)
    firsts = candidates.groupBy("same").agg(F.min("doc_id").alias("node"))
    sets = candidates.join(firsts, "same").where("doc_id = node")
    linked = _similar_sets(sets, percent).withColumnRenamed("component", "linked_to")
    groups = firsts.join(linked, "node", "left").select(
        F.col("same").alias("group"), F.coalesce("linked_to", "node").alias("first_id")
    )
    own = F.when(F.size("rare") > 0, F.col("same"))
    joined = rows.select("doc_id", "n_ngrams", own.alias("own")).join(groups, F.col("own") == F.col("group"), "left")
    return joined.select("doc_id", "n_ngrams", F.coalesce("first_id", "doc_id").alias("component_id"))
