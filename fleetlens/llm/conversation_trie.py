"""Trie of conversations that begin alike, built by cutting them at half depth."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import stored

#: Tries of this depth are built in one step; deeper ones are cut.
BLOCK = 8
#: Turn numbers, and conversation ids, are first gathered by ranges of this width.
RANGE = 1 << 16

NODE = ["block", "start", "path"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, at, role, text): each conversation's turns, numbered from 0 in the order of `turn`.

    A NULL turn comes first; equal ones are ordered by role and text.  NULL roles and texts become empty.
    Rows without conv_id are left out and repeated rows are turns of their own.  Ranges of turn numbers
    are sorted apart from each other, so that no task has to hold a very long conversation.
    """
    nowhere = F.lit(-(1 << 62))  # the range of NULL turns, before all others
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / RANGE), nowhere).alias("range"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    before = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = filled.groupBy("conv_id", "range").agg(F.count("*").alias("rows"))
    offsets = ranges.select("conv_id", "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy("turn", "role", "text"))
    placed = filled.withColumn("own", own).join(offsets, ["conv_id", "range"])
    return placed.select("conv_id", (F.col("own") - 1 + F.col("offset")).cast("int").alias("at"), "role", "text")


def _blocks(turns: DataFrame) -> DataFrame:
    """(conv_id, block, path, sizes, last): digests and UTF-8 lengths of up to `BLOCK` turns each."""
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    steps = turns.select(
        "conv_id", F.floor(F.col("at") / BLOCK).cast("int").alias("block"), F.struct("at", digest.alias("digest"), F.octet_length("text").alias("size")).alias("step")
    )
    gathered = steps.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("step")).alias("steps"))
    last = turns.groupBy("conv_id").agg(F.floor(F.max("at") / BLOCK).cast("int").alias("last_block"))
    return gathered.join(last, "conv_id").select(
        "conv_id", "block", F.col("steps.digest").alias("path"), F.col("steps.size").alias("sizes"), (F.col("block") == F.col("last_block")).alias("last")
    )


def _cut_names(blocks: DataFrame, root: int, depth: int) -> DataFrame:
    """(conv_id, block, start): the smallest conversation that is the same up to where each block begins.

    Conversations are cut at half depth.  Those with the same upper half get one name there, which stands
    for that half in all lower tries; upper and lower halves are cut again in the same way.  The halves of
    one size are all named in one step, so there are as many steps as the depth can be halved.
    """
    whole = blocks.where(F.size("path") == BLOCK)
    halves = [whole.select("conv_id", F.col("block").alias("part"), F.md5(F.array_join(F.transform("path", F.hex), "").cast("binary")).alias("digest"))]
    while 2 ** len(halves) < depth:
        even = F.col("part") % 2 == 0
        both = halves[-1].groupBy("conv_id", F.floor(F.col("part") / 2).cast("int").alias("part")).agg(
            F.max(F.when(even, F.col("digest"))).alias("upper"), F.max(F.when(~even, F.col("digest"))).alias("lower")
        )
        digest = F.md5(F.concat("upper", "lower").cast("binary")).alias("digest")
        halves.append(stored(both.where("upper is not null and lower is not null").select("conv_id", "part", digest), "halves"))
    names = blocks.where("block = 0").select("conv_id", "block", F.lit(root).cast("long").alias("start"))
    for level in reversed(range(len(halves))):
        width = 1 << level
        upper = halves[level].where("part % 2 = 0").withColumn("block", F.col("part") * width)
        placed = upper.join(names, ["conv_id", "block"])
        firsts = placed.groupBy("start", "block", "digest").agg(F.min("conv_id").alias("first"))
        named = placed.join(firsts, ["start", "block", "digest"])
        named = named.select("conv_id", (F.col("block") + width).alias("block"), F.col("first").alias("start"))
        names = names.union(stored(named, "cut-names"))
    return names


def _grafted(forests: DataFrame, names: DataFrame, depth: int) -> DataFrame:
    """Totals of the forests below each cut, with all that hangs below them; each step reaches twice as far up."""
    reach = 1
    while reach < depth:
        above = names.select(F.col("conv_id").alias("start"), (F.col("block") + reach).alias("block"), F.col("start").alias("above"))
        lifted = forests.join(above, ["start", "block"]).where(F.col("block") > reach)
        lifted = lifted.select((F.col("block") - reach).alias("block"), F.col("above").alias("start"), "leaves", "saved")
        sums = forests.union(lifted).groupBy("block", "start").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        forests, reach = stored(sums, "forests"), reach * 2
    return forests


def _id_hashes(ends: DataFrame) -> DataFrame:
    """(block, start, path, ends_sha256): hash of the conversation ids of each node, ascending, joined by commas.

    Ids are first joined by ranges; a task then hashes one range after another and holds one at a time.
    """
    ids = F.array_join(F.array_sort(F.collect_set("conv_id")), ",").alias("ids")
    texts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / RANGE).alias("range")).agg(ids)
    schema = texts.select(*NODE, F.lit("").alias("ends_sha256")).schema

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, hashlib.sha256()

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**node, "ends_sha256": found.hexdigest()}], kinds)

        for batch in batches:
            kinds = pa.schema([*(batch.schema.field(name) for name in NODE), ("ends_sha256", pa.string())])
            done = []
            for *key, text in zip(*(batch[name].to_pylist() for name in [*NODE, "ids"]), strict=True):
                key = dict(zip(NODE, key, strict=True))
                if key == node:
                    found.update(b"," + text.encode())
                    continue
                if node:
                    done.append({**node, "ends_sha256": found.hexdigest()})
                node, found = key, hashlib.sha256(text.encode())
            yield pa.RecordBatch.from_pylist(done, kinds)
        if node:
            yield row()

    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(hashes, schema)


def _prefix(path: str, length: Column) -> Column:
    return F.slice(path, F.lit(1), length)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    `turns` has conv_id, turn, role and text (see `numbered_turns` for their order and for NULLs);
    `conversations` may name further conv_ids, of conversations without a turn.  A node is a sequence of
    turns, equal in role and text, and its members are the conversations that begin with it.  Returns
    conv_id (the smallest member), depth (turns), parent_conv_id (the smallest member of the node one turn
    shorter, NULL for the root), n_convs (members), n_children, n_leaves (childless nodes below it, or
    itself), saved_tokens (over the node and all below it: UTF-8 bytes of the last text for each member but
    one, what keeping it once saves) and ends_sha256 (over the ids of members that end here, ascending,
    joined by commas).  conv_id and depth name a node.  Without any conversation there is no row.
    """
    numbered = stored(numbered_turns(turns), "turns")
    ids = numbered.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = ids.distinct()
    root, members = ids.agg(F.min("conv_id"), F.count("*")).first()
    blocks = stored(_blocks(numbered), "blocks")
    depth = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    names = _cut_names(blocks, root, depth) if depth > 1 else None
    placed = blocks.join(names, ["conv_id", "block"]) if names else blocks.withColumn("start", F.lit(root).cast("long"))

    steps = placed.select("conv_id", "block", "start", "path", "last", F.posexplode("sizes").alias("step", "size"))
    begun = steps.select("conv_id", "block", "start", _prefix("path", F.col("step") + 1).alias("path"), "size")
    nodes = begun.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size")
    )
    nodes = stored(nodes.withColumn("depth", F.col("block") * BLOCK + F.size("path")), "nodes")
    above = nodes.select("block", "start", F.col("path").alias("up"), F.col("conv_id").alias("above"))
    shorter = nodes.withColumn("up", _prefix("path", F.size("path") - 1)).join(above, ["block", "start", "up"], "left")
    linked = shorter.drop("up").withColumn("parent_conv_id", F.coalesce("above", "start")).drop("above")
    children = linked.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    linked = linked.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    own = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves")
    saved = ((F.col("n_convs") - 1) * F.col("size")).alias("saved")
    linked = stored(linked.select("*", own, saved), "linked-nodes")

    worth = linked.select(*NODE, "conv_id", "depth", "leaves", "saved")
    if names:
        forests = linked.where("block > 0").groupBy("block", "start").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        below = _grafted(forests, names, depth).select(
            F.col("start").alias("conv_id"), (F.col("block") * BLOCK).alias("depth"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved")
        )
        worth = worth.join(below, ["conv_id", "depth"], "left").withColumns({
            "leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0)),
        })
    lifted = worth.select("block", "start", "leaves", "saved", F.explode(F.transform("path", lambda _, i: _prefix("path", i + 1))).alias("path"))
    totals = lifted.groupBy(*NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _id_hashes(placed.where("last").select("conv_id", *NODE))
    nothing = hashlib.sha256().hexdigest()
    found = linked.drop("leaves", "saved").join(totals, NODE).join(ends, NODE, "left").fillna(nothing, ["ends_sha256"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = stored(found.select(*(F.col(c).cast("string" if c == "ends_sha256" else "long").alias(c) for c in columns)), "trie")
    if root is None:
        return found

    silent = ids.join(numbered.select("conv_id").distinct(), "conv_id", "left_anti")
    silent = _id_hashes(silent.select("conv_id", F.lit(0).alias("block"), F.lit(0).cast("long").alias("start"), F.array(F.lit(b"")).alias("path")))
    top = found.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    top = top.select(
        F.lit(root).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), F.lit(members).cast("long").alias("n_convs"),
        "n_children", F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
    )
    hashed = silent.agg(F.coalesce(F.max("ends_sha256"), F.lit(nothing)).alias("ends_sha256"))
    return found.union(top.join(F.broadcast(hashed), F.lit(True)).select(columns))
