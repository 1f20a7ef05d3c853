"""The tree of shared beginnings of conversations.

Many conversations start alike: with the same system prompt, the same first
question, or as branches of one conversation. Seen as a tree of their prefixes,
this shows what training on each shared turn only once would save.

Whole conversations are collapsed first: equal ones become one weighted sequence
with the list of those that end there, so thousands of copies cost as much as one.
Sequences that others continue are told apart from leaves by an anti-join. Then each
node sums the weights of the sequences through it.

Texts stay where they are. Each turn is known by a digest, and each prefix by a
digest of the one before it and its last turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concept_usage.llm.staging import staged

NOTHING = hashlib.sha256(b"").hexdigest()
_ROWS = 10_000


def _emit(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_PREFIX = pa.schema(
    [("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("chars", pa.int64()), ("is_end", pa.bool_())]
)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every prefix of every conversation, from turns in order; one turn at a time is held."""
    rows: list[tuple] = []
    conv = node = None
    depth = chars = 0
    for batch in batches:
        for next_conv, digest, next_chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
            if next_conv != conv:
                if conv is not None:
                    rows.append((conv, depth, node, chars, True))
                conv, depth, node, chars = next_conv, 0, b"", 0
            if digest is None:  # names a conversation, whether or not it has turns
                continue
            rows.append((conv, depth, node, chars, False))
            depth, chars = depth + 1, next_chars
            node = hashlib.blake2b(node + digest, digest_size=16).digest()
        if len(rows) >= _ROWS:
            yield _emit(rows, _PREFIX)
            rows = []
    if conv is not None:
        rows.append((conv, depth, node, chars, True))
    if rows:
        yield _emit(rows, _PREFIX)


_SEQUENCE = pa.schema(
    [("node", pa.binary()), ("conv_id", pa.int64()), ("copies", pa.int64()), ("ends_sha256", pa.string())]
)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal conversations as one, with a digest of their ids, from ids in order."""
    rows: list[tuple] = []
    node = first = digest = None
    copies = 0
    for batch in batches:
        for next_node, conv in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if next_node != node:
                if node is not None:
                    rows.append((node, first, copies, digest.hexdigest()))
                node, first, copies, digest = next_node, conv, 1, hashlib.sha256(str(conv).encode())
            else:
                copies += 1
                digest.update(b",%d" % conv)
        if len(rows) >= _ROWS:
            yield _emit(rows, _SEQUENCE)
            rows = []
    if node is not None:
        rows.append((node, first, copies, digest.hexdigest()))
    if rows:
        yield _emit(rows, _SEQUENCE)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't
    matter. Turns go by ``turn``, null first, and where it is equal by role and a digest of
    the text. A null role or text is empty. Rows without a ``conv_id`` are left out.
    ``conversations`` may list ids (``conv_id``) of all conversations, so that those without
    turns count too. Without any conversation there is no row.

    Columns: ``conv_id`` (the smallest id of those that begin so), ``depth`` (turns),
    ``parent_conv_id`` (that of the beginning without the last turn), ``n_convs``,
    ``n_children`` (ways in which it goes on), ``n_leaves`` (sequences below that nothing
    continues, itself included), ``saved_chars`` (characters below that would not have to be
    repeated, its own last text included) and ``ends_sha256`` (of the ids, in order and
    joined by commas, of conversations that end there).

    A turn that all conversations start with is summed up in each task before it is
    shuffled. The ids of equal conversations pass through one task, because one digest
    runs over them all, but as a sorted stream that is never held.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.char_length(text).cast("bigint").alias("chars"),
    )
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"))
        known = known.unionByName(listed, allowMissingColumns=True)
    in_order = known.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), "digest"
    )
    prefixes = staged(
        in_order.mapInArrow(_prefixes, "conv_id bigint, depth bigint, node binary, chars bigint, is_end boolean"),
        "conversation-prefixes",
    )

    ends = prefixes.where("is_end").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    sequences = staged(
        ends.mapInArrow(_sequences, "node binary, conv_id bigint, copies bigint, ends_sha256 string"), "conversation-sequences"
    )
    through = prefixes.join(sequences.select("conv_id", "copies"), "conv_id")
    continued = through.where("not is_end").select("node").distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    # each node belongs to the smallest conversation through it, so that it is counted once
    owners = through.groupBy("node").agg(F.min("conv_id").alias("owner"))
    from_end = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    so_far = from_end.rowsBetween(Window.unboundedPreceding, 0)
    owned = F.col("owner") == F.col("conv_id")
    below = F.col("copies") * F.sum("chars").over(so_far) - F.sum(F.when(owned, F.col("chars")).otherwise(0)).over(so_far)
    return (
        through.join(owners, "node")
        .join(leaves, "conv_id", "left")
        .select(
            "node",
            "depth",
            "owner",
            "copies",
            F.coalesce("leaf", F.lit(0)).alias("leaf"),
            F.lead("owner").over(from_end).alias("parent"),
            F.coalesce(F.lag(owned.cast("int")).over(from_end), F.lit(0)).alias("child"),
            below.alias("saved"),
        )
        .groupBy("node")
        .agg(
            F.min("owner").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.min("parent").alias("parent_conv_id"),
            *(
                F.sum(c).cast("bigint").alias(name)
                for c, name in (("copies", "n_convs"), ("child", "n_children"), ("leaf", "n_leaves"), ("saved", "saved_chars"))
            ),
        )
        .join(sequences.select("node", "ends_sha256"), "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING)))
        .drop("node")
    )


def leaf_conversations(turns: DataFrame, trie: DataFrame) -> DataFrame:
    """The turns of one conversation per leaf of the tree: nothing that another one repeats whole."""
    return turns.join(trie.where("n_children = 0").select("conv_id"), "conv_id", "left_semi")
