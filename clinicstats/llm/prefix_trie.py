"""The trie of all conversations' beginnings, with totals of every subtree.

A node is a distinct sequence of first turns, named by a hash of the sequence.  Subtree
totals come from parallel tree contraction: each round adds all leaves to their parents
(rake) and takes every other node out of chains of only children (compress), so the rounds
grow with the logarithm of the tree, not with its depth.  Then the compressed nodes are
put back, last round first, and get their totals from the node below.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.ranges import in_ranges, join_groups, running
from clinicstats.sources.tables import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
TOTALS = ("leaves", "tokens")
NODE = "node struct<a:bigint,b:bigint>"


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn and the sequence up to it: (conv_id, depth, node, parent, words)."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    narrow = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("said_a"), F.xxhash64(F.lit(2), *said).alias("said_b"),
        F.regexp_count(said[1], F.lit(WORD)).cast("bigint").alias("words"),
    )
    order = ["turn", "said_a", "said_b"]
    steps = running(in_ranges(narrow, ["conv_id"], order), ["conv_id"], order, F.lit(1).cast("bigint"), F.sum, "depth")
    # Turns are hashed with their place, so the exclusive or of a sequence's hashes names it.
    for name in ("a", "b"):
        hashed = F.xxhash64(F.lit(name), "depth", "said_a", "said_b")
        steps = running(steps, ["conv_id"], ["depth"], hashed, F.bit_xor, name).withColumn(f"from_{name}", F.col(name).bitwiseXOR(hashed))
    return steps.select("conv_id", "depth", F.struct("a", "b").alias("node"), F.struct(F.col("from_a").alias("a"), F.col("from_b").alias("b")).alias("parent"), "words")


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): hash of the ascending ids of the conversations that end at each node.

    Ids are joined to pieces of text in parallel; the task of a node reads them in order
    and holds one at a time.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
            starts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(starts, pa.int64())), batch.column("conv_id").take(pa.array(starts, pa.int64())), pa.array(texts, pa.string())], names=["node", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, schema = None, None, pa.schema([("node", pa.struct([("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append({"node": node, "ends_sha256": state.hexdigest()})
                node, state = name, sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema=schema)

    ordered = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    packed = ordered.mapInArrow(pieces, f"{NODE}, first bigint, ids string")
    return packed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, f"{NODE}, ends_sha256 string")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """(node, leaves, tokens): sums over each node's subtree, by rake and compress.

    ``nodes`` has rows (node, parent, leaves, tokens, inner) of one tree: ``inner`` nodes
    have children, and the root has no parent.
    """
    # ``over_*``: what compressed nodes between a node and its parent add to its total.
    live = cut_lineage(nodes.select("node", "parent", "inner", *TOTALS, *[F.lit(0).cast("bigint").alias(f"over_{t}") for t in TOTALS]), "tree")
    raked, compressed = [], []
    while not live.where("parent IS NOT NULL").isEmpty():
        heads = lambda node: F.xxhash64(F.lit(len(raked)), node) % 2 == 0
        raked.append(live.where("NOT inner AND parent IS NOT NULL").select("node", *TOTALS))
        below = live.groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.when(~F.col("inner"), F.col(t) + F.col(f"over_{t}")).otherwise(0)).alias(f"more_{t}") for t in TOTALS],
            F.count_if("inner").alias("inner_children"), F.max(F.when(F.col("inner"), F.col("node"))).alias("only"),
        )
        rest = live.where("inner").join(below, "node").withColumns({t: F.col(t) + F.col(f"more_{t}") for t in TOTALS})
        # Of two neighbours in a chain never both go: the lower one takes the upper one's place.
        goes = F.col("parent").isNotNull() & (F.col("inner_children") == 1) & heads(F.col("node")) & ~heads(F.col("only"))
        rest = cut_lineage(rest.withColumn("goes", goes), "raked")
        above = rest.where("goes").select(F.col("only").alias("node"), F.struct("node", "parent", *TOTALS, *[f"over_{t}" for t in TOTALS]).alias("above"))
        joined = rest.where("NOT goes").join(above, "node", "left")
        live = cut_lineage(joined.select(
            "node", F.when(F.col("above").isNull(), F.col("parent")).otherwise(F.col("above.parent")).alias("parent"), (F.col("inner_children") > 0).alias("inner"), *TOTALS,
            *[(F.col(f"over_{t}") + F.coalesce(F.col(f"above.{t}") + F.col(f"above.over_{t}"), F.lit(0))).alias(f"over_{t}") for t in TOTALS],
            F.col("above.node").alias("gone"), *[(F.col(f"above.{t}") + F.col(f"over_{t}")).alias(f"gone_{t}") for t in TOTALS],
        ), "tree")
        # The total of a node that went is this much more than that of the node below it.
        compressed.append(live.where("gone IS NOT NULL").select(F.col("node").alias("below"), F.col("gone").alias("node"), *[f"gone_{t}" for t in TOTALS]))
    known = live.select("node", *TOTALS)
    for leaves, gone in zip(reversed(raked), reversed(compressed)):
        back = gone.join(known.withColumnRenamed("node", "below"), "below").select("node", *[(F.col(t) + F.col(f"gone_{t}")).alias(t) for t in TOTALS])
        known = known.unionByName(cut_lineage(back, "expanded")).unionByName(leaves)
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has rows (conv_id, turn, role, text), ordered by turn, null first, equal turns
    in a fixed order; a null role or text is empty.  ``conversations`` names conversations
    (conv_id) that count even without turns.  Rows without a conversation are left out,
    repeated ones are turns of their own, and other columns are ignored.  Without
    conversations there is no row.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``,
    conversations that begin so; ``n_children``; ``n_leaves``; ``saved_tokens``, words that
    copies of the subtree's turns repeat; ``ends_sha256`` of the ids that end here.
    """
    steps = cut_lineage(_beginnings(turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")), "beginnings")
    named = steps.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.select(F.col("conv_id").cast("bigint")).where("conv_id IS NOT NULL"))
    top = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = cut_lineage(named.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", top).alias("node")), "ends")
    root = ends.agg(F.min("conv_id").alias("first"), F.count("conv_id").alias("members")).where("members > 0")
    root = root.select(top.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("words"), "first", "members")
    shared = steps.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("first"), F.count("conv_id").alias("members"))
    nodes = cut_lineage(shared.unionByName(root), "nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("first").alias("children"))
    nodes = cut_lineage(nodes.join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0))), "nodes")
    inner = F.col("children") > 0
    totals = subtree_totals(nodes.select("node", "parent", inner.alias("inner"), F.when(inner, 0).otherwise(1).cast("bigint").alias("leaves"), ((F.col("members") - 1) * F.col("words")).alias("tokens")))
    parents = nodes.where(inner).select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"), F.col("children").alias("siblings"))
    below = join_groups(nodes.where("parent IS NOT NULL"), parents, "parent", "siblings").drop("siblings")
    named = below.unionByName(nodes.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
    full = named.join(totals, "node").join(_end_digests(ends), "node", "left")
    return full.select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", F.col("members").alias("n_convs"), F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("tokens").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
