"""Merkle manifest of a document table: one root digest for a version of the data.

Every document is a leaf.  Within a group (a language), the leaves in id order
are joined eight at a time into parents until one digest is left, and the digests
of the groups are joined in the same way into the root.  A document's proof holds
the digests beside its path to the root, so whoever knows the root can check a
document without the rest of the data.

A leaf's rank within its group, written in base eight, is its path.  Leaves are
gathered in blocks of 8**4, and each digit column is grouped away in turn, which
nests the children inside their parent.  A block is one row of bounded size, and
the blocks of a large group are the leaves of the next floor.  On the way down,
each block is opened into its children and their proofs; no leaf is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportforge.llm.words import stored, with_value

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
# Digits grouped away within one block.
LEVELS = 4
BLOCK = FAN_OUT**LEVELS
DIGEST_CHARS = 64


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, ``:`` and the value, or ``-`` if null."""

    def framed(value: Column) -> Column:
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        return F.when(value.isNull(), F.lit("-")).otherwise(sized)

    return F.sha2(F.concat(*[with_value(field.cast("string"), framed) for field in fields]), 256)


def proof_digest(proof: Column) -> Column:
    """Digest of all digests in a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the digests of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _ranked(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``rank`` (from 0) and ``n`` within each ``tree`` to ``nodes(tree, digest, item, ...)``.

    The rows are sorted over all tasks; a row's place in its task and the counts of
    the tasks before give its rank, so no group has to fit in one task.
    """
    sort = ["tree", *order]
    in_order = nodes.repartitionByRange(*sort).sortWithinPartitions(*sort)
    placed = stored(in_order.select("tree", "digest", "item", F.monotonically_increasing_id().alias("place")), "manifest-order")
    task = F.shiftright("place", 33)
    runs = placed.groupBy(F.col("tree").alias("_tree"), task.alias("_task")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("place").alias("_first")
    )
    tree = Window.partitionBy("_tree")
    runs = runs.select(
        "_tree",
        "_task",
        (F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows") - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(tree).alias("n"),
    )
    found = placed.join(stored(runs, "manifest-runs"), F.col("tree").eqNullSafe(F.col("_tree")) & (task == F.col("_task")))
    return found.select("tree", "digest", "item", (F.col("place") + F.col("_shift")).alias("rank"), "n")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest ``nodes(tree, rank, n, digest, item)`` into one row per block with its digest.

    A level of a tree that has only one node is already its top, so the node is
    passed on as it is.
    """
    digits = [f"digit_{level}" for level in range(LEVELS)]
    ranks = [F.shiftright("rank", 3 * level).bitwiseAND(FAN_OUT - 1).alias(digit) for level, digit in enumerate(digits)]
    block = F.shiftright("rank", 3 * LEVELS).alias("block")
    # All rows of a block are in one task from here on, so the groupings need no further shuffle.
    rows = nodes.select("tree", "n", block, *ranks, "digest", F.col("item").alias("inner")).repartition("tree", "block")
    for level, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "digest", "inner")))
        rows = rows.groupBy("tree", "n", "block", *digits[level + 1 :]).agg(children.alias("inner"))
        joined = F.sha2(F.array_join("inner.digest", ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("n") > FAN_OUT**level, joined).otherwise(F.col("inner")[0]["digest"]))
    return rows


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the ranked ``nodes``, blocks of these blocks, and so on up to one per tree."""
    floors = []
    while True:
        floors.append(stored(_blocks(nodes), "manifest-blocks"))
        if (floors[-1].agg(F.max("n")).first()[0] or 0) <= BLOCK:
            return floors
        above = F.ceil(F.col("n") / BLOCK).alias("n")
        nodes = floors[-1].select("tree", F.col("block").alias("rank"), above, "digest", F.struct("tree", "block").alias("item"))


def _opened(blocks: DataFrame, *carried: str) -> DataFrame:
    """One row per node of ``blocks``: its ``item``, its ``proof`` and the ``carried`` columns."""
    for level in reversed(range(LEVELS)):
        run = blocks.select("n", "proof", *carried, F.array_join("inner.digest", "").alias("_run"), F.posexplode("inner").alias("_at", "_child"))
        before = F.substring("_run", F.lit(1), F.col("_at") * DIGEST_CHARS)
        after = F.substring("_run", (F.col("_at") + 1) * DIGEST_CHARS + 1, F.lit(FAN_OUT * DIGEST_CHARS))
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        proof = F.when(F.col("n") > FAN_OUT**level, F.concat(step, "proof")).otherwise(F.col("proof"))
        blocks = run.select("n", proof.alias("proof"), *carried, F.col("_child.inner").alias("inner"))
    return blocks.select("proof", *carried, F.col("inner").alias("item"))


def _below(opened: DataFrame, floor: DataFrame, *carried: str) -> DataFrame:
    """The blocks of ``floor`` with the proofs that ``opened`` found for them."""
    above = opened.select(F.col("item.tree").alias("_tree"), F.col("item.block").alias("_block"), "proof", *carried)
    return floor.join(above, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))


def merkle_proofs(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Build the manifest of ``docs(doc_id, source, lang, n_chars, text)``; one row per input row.

    Returns ``doc_id, leaf, subroot`` (of the document's language), ``root``,
    ``proof`` (an array of the digests ``before`` and ``after`` the path, from the
    leaf upwards) and the ``carried`` columns.  Languages come in byte order, null
    first, and so do rows without an id within theirs.  Rows that repeat an id are
    ordered by their leaves.  An empty text differs from a null.  Other columns are
    ignored; an empty table gives an empty result.
    """
    leaf = leaf_digest([F.col(name) for name in FIELDS])
    item = F.struct("doc_id", *carried)
    leaves = stored(docs.select(F.col("lang").alias("tree"), "doc_id", leaf.alias("digest"), item.alias("item")), "manifest-leaves")
    # The digest goes along as part of the item, since opened blocks only hand on items.
    leaves = leaves.withColumn("item", F.struct(F.col("digest").alias("leaf"), F.col("item").alias("row")))
    groups = _floors(_ranked(leaves, "doc_id", "digest"))

    tops = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("lang"), "digest", F.struct("tree", "block").alias("item"))
    whole = _floors(_ranked(tops, "lang"))
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    opened = _opened(whole[-1].select("*", F.col("digest").alias("root"), no_steps.alias("proof")), "root")
    for floor in reversed(whole[:-1]):
        opened = _opened(_below(opened, floor, "root"), "root")
    known = ("root", "subroot")
    opened = _opened(_below(opened, groups[-1], "root").withColumn("subroot", F.col("digest")), *known)
    for floor in reversed(groups[:-1]):
        opened = _opened(_below(opened, floor, *known), *known)
    row = [F.col(f"item.row.{name}").alias(name) for name in ("doc_id", *carried)]
    return opened.select(row[0], F.col("item.leaf").alias("leaf"), "subroot", "root", "proof", *row[1:])


def verify_received(docs: DataFrame, received: str) -> DataFrame:
    """Check texts that were received somewhere else against the manifest of ``docs``.

    The column ``received`` holds each document's text as it arrived.  Returns
    ``doc_id, leaf, subroot, root, proof_sha256`` of the documents themselves,
    ``folded_root`` (where the received text leads with the document's proof) and
    ``verified``, whether that is the root.  Nulls and repeated rows are handled as
    in :func:`merkle_proofs`.
    """
    arrived = [F.col(received if name == "text" else name) for name in FIELDS]
    proofs = merkle_proofs(docs.withColumn("_received_leaf", leaf_digest(arrived)), ["_received_leaf"])
    found = proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.col("_received_leaf"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
