"""Mixing sources to target weights.

A source's documents fall into permuted blocks by a hash.  Its target says how many times
all blocks are drawn and how far one more draw goes; the last block is cut between two
documents, and one more document fills the gap that the cut leaves.  The sources' block
quotas are then split over the output shards by a tree: each node hands half of its blocks,
drawn without replacement, to its left half.  A source's share of every node is therefore
multivariate-hypergeometric, the quotas stay exact, and each shard takes the next blocks of
each source's sequence.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.sources.tables import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024  # of each source
TREE_LEVELS = 4  # 2 ** 4 output shards
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target size of every source, from rows (source, source_size).

    Sources in order of their names by code point, null last, have the weights in turn
    and share the total.  None gets more than ``most`` times its size: what is over goes
    to the others by weight, again and again until none is above.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(w) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double"))
    # Sources fill up in order of how much they can take for their weight.
    cap = F.lit(most) * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    so_far, to_come = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(so_far), F.lit(0))
    full = weighed.withColumn("full", cap * F.sum("weight").over(to_come) <= left * F.col("weight"))
    spare = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), cap)).over(everything), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.select("source", "source_size", "weight", F.when(F.col("full"), cap.cast("double")).otherwise(spare * F.col("weight") / open_weight).alias("target"))


# One hypergeometric draw by inversion: of {left} blocks {own} are the source's and {draw}
# are drawn; {u} is uniform.  Counts further than nine deviations from the mean are left out.
_DRAW = """
transform(array(named_struct(
    'mean', {draw} * {own} / greatest({left}, 1),
    'wide', 9 * sqrt({draw} * {own} / greatest({left}, 1) * (1 - {own} / greatest({left}, 1))) + 2)), b ->
transform(array(sequence(
    cast(greatest(0, {draw} + {own} - {left}, floor(b.mean - b.wide)) as bigint),
    cast(least({own}, {draw}, ceil(b.mean + b.wide)) as bigint))), ks ->
transform(array(aggregate(ks, named_struct('w', 1D, 'sum', 0D), (s, k) -> named_struct(
    'w', s.w * ({own} - k) * ({draw} - k) / ((k + 1D) * greatest({left} - {own} - {draw} + k + 1D, 1D)), 'sum', s.sum + s.w))), total ->
aggregate(ks, named_struct('w', 1D, 'sum', 0D, 'got', ks[0]), (s, k) -> named_struct(
    'w', s.w * ({own} - k) * ({draw} - k) / ((k + 1D) * greatest({left} - {own} - {draw} + k + 1D, 1D)),
    'sum', s.sum + s.w,
    'got', if(s.sum <= {u} * total.sum, k, s.got))).got)[0])[0])[0]
"""


def _left_half(seed: int) -> Column:
    """Blocks of each source that a node's left half gets, as an array."""
    uniform = f"pmod(xxhash64({seed}L, node, size(a.out)), 9007199254740992L) / 9007199254740992D"
    draw = _DRAW.format(left="a.left", own="q", draw="a.draw", u=uniform)
    return F.expr(f"""
        aggregate(quotas, named_struct('left', cast(aggregate(quotas, 0L, (s, q) -> s + q) as double),
                                       'draw', floor(aggregate(quotas, 0L, (s, q) -> s + q) / 2) * 1D,
                                       'out', cast(array() as array<bigint>)),
            (a, q) -> transform(array({draw}), got -> named_struct(
                'left', a.left - q, 'draw', a.draw - got, 'out', array_append(a.out, got)))[0]).out""")


def split_over_shards(quotas: DataFrame, levels: int = TREE_LEVELS, seed: int = 0) -> DataFrame:
    """Blocks of every source for each of ``2 ** levels`` shards: rows (source, by_shard).

    ``quotas`` has rows (source, blocks); the blocks of each source over all shards add up
    to its quota exactly, and the shards' sizes differ by at most one block a level.
    """
    order = F.array_sort(F.collect_list(F.struct(F.col("source").isNull().alias("none"), "source", "blocks")))
    tree = quotas.agg(order.alias("sources")).select("sources", F.expr("transform(sources, s -> s.blocks)").alias("quotas"), F.lit(1).alias("node"))
    for _ in range(levels):
        halves = tree.withColumn("half", F.explode(F.array(_left_half(seed)))).withColumn(
            "side", F.explode(F.array(F.lit(0), F.lit(1)))
        )
        rest = F.expr("if(side = 0, half, zip_with(quotas, half, (q, h) -> q - h))")
        tree = halves.select("sources", rest.alias("quotas"), (F.col("node") * 2 + F.col("side")).alias("node"))
    leaves = tree.select("node", F.explode(F.arrays_zip("sources", "quotas")).alias("x"))
    shards = F.expr("transform(array_sort(collect_list(struct(node, x.quotas as blocks))), n -> n.blocks)")
    return leaves.groupBy(F.col("x.sources.source").alias("source")).agg(shards.alias("by_shard"))


def _placed(docs: DataFrame, id_column: str, text_column: str, seed: int) -> DataFrame:
    place = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    return docs.withColumn("_place", place).withColumn("_block", F.pmod(F.col("_place"), F.lit(BLOCKS)).cast("int"))


def plan_mix(docs: DataFrame, levels: int = TREE_LEVELS, seed: int = 0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents, and for each source what the mix takes of it.

    Returns the rows (id, source, size, _place, _block) and the plan (source, source_size,
    target, draws, cut_block, cut_place, fill_place, ends).  Sizes are words; a null text has none.
    """
    rows = _placed(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(text_column).alias("text")), "id", "text", seed)
    sizes = cut_lineage(rows.select("id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"), "_place", "_block"), "sizes")
    blocks = sizes.groupBy("source", "_block").agg(F.sum("size").alias("size"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("size").alias("source_size")))
    draws = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("draws", draws.cast("int")).withColumn("rest", F.col("target") - F.col("draws") * F.col("source_size"))
    in_turn = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        blocks.withColumn("before", F.coalesce(F.sum("size").over(in_turn), F.lit(0)))
        .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
        .select("s", F.col("_block").alias("cut_block"), (F.col("rest") - F.col("before")).alias("need"))
    )
    # Inside the block that is cut, documents are taken while they fit.
    inside = Window.partitionBy("s").orderBy("_place")
    places = sizes.groupBy("source", "_block", "_place").agg(F.sum("size").alias("size"))
    taken = (
        places.join(cut, F.col("source").eqNullSafe(F.col("s")) & (F.col("_block") == F.col("cut_block")))
        .withColumn("upto", F.sum("size").over(inside))
        .groupBy("s", "cut_block", "need")
        .agg(F.max(F.when(F.col("upto") <= F.col("need"), F.struct("upto", "_place"))).alias("last"))
        .select("s", "cut_block", F.col("last._place").alias("cut_place"), (F.col("need") - F.coalesce("last.upto", F.lit(0))).alias("gap"))
    )
    plan = targets.join(taken, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest", "weight")
    plan = cut_lineage(plan, "mix-cut")
    # The document that fills the gap best is taken once more, if it may be.
    behind = (F.col("_block") > F.col("cut_block")) | ((F.col("_block") == F.col("cut_block")) & (F.coalesce(F.col("_place") > F.col("cut_place"), F.lit(True))))
    misfit = F.abs(F.col("size") - F.col("gap"))
    filler = (
        places.join(plan.select(F.col("source").alias("s"), "draws", "cut_block", "cut_place", "gap"), F.col("source").eqNullSafe(F.col("s")))
        .where((behind | (F.col("draws") + 2 <= MOST_COPIES)) & (misfit < F.col("gap")))
        .groupBy("s").agg(F.min(F.struct(misfit, "_place")).alias("best")).select("s", F.col("best._place").alias("fill_place"))
    )
    plan = plan.join(filler, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "gap")
    plan = cut_lineage(plan, "mix-plan")
    quota = F.col("draws") * BLOCKS + F.coalesce(F.col("cut_block") + 1, F.lit(0))
    shards = split_over_shards(plan.select("source", quota.cast("bigint").alias("blocks")), levels, seed)
    # Where each shard's blocks end in the source's sequence of blocks.
    ends = F.expr("transform(sequence(1, size(by_shard)), i -> aggregate(slice(by_shard, 1, i), 0L, (s, b) -> s + b))")
    shards = shards.select(F.col("source").alias("s"), ends.alias("ends"))
    plan = plan.join(shards, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    return sizes, cut_lineage(plan, "mix-shards")


def _with_shards(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with ``_plan`` of their source and ``_shards``: the output shard of each copy taken."""
    joined = rows.join(plan.select(F.struct("*").alias("_plan")), F.col("source").eqNullSafe(F.col("_plan.source")))
    copies = """_plan.draws + if(_block < _plan.cut_block or (_block = _plan.cut_block and _place <= _plan.cut_place), 1, 0)
                            + if(_place = _plan.fill_place, 1, 0)"""
    # Copy c of block b is number c * BLOCKS + b in the source's sequence; shards take it in turn.
    shards = F.expr(f"""
        transform(slice(sequence(0, {MOST_COPIES}), 1, {copies}),
            c -> least(size(filter(_plan.ends, e -> e <= c * {BLOCKS}L + _block)), size(_plan.ends) - 1))""")
    return joined.withColumn("_shards", shards)


def mix_report(docs: DataFrame, levels: int = TREE_LEVELS, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """What the mix takes of every document.

    Columns: the id, ``size`` in words, ``source_size`` and ``target`` of its source,
    ``taken`` (words taken, repeats counted) and ``shards`` (one for each copy).  The
    same rows give the same mix.  Rows alike in id and text are taken alike.
    """
    sizes, plan = plan_mix(docs, levels, seed, id_column)
    taken = (F.size("_shards") * F.col("size")).cast("bigint")
    return _with_shards(sizes, plan).select(F.col("id").alias(id_column), "size", "_plan.source_size", "_plan.target", taken.alias("taken"), F.col("_shards").alias("shards"))


def mixed_documents(docs: DataFrame, levels: int = TREE_LEVELS, seed: int = 0) -> DataFrame:
    """The mix itself: every copy of every document taken, shard by shard and shuffled inside each.

    The columns are those of ``docs``, whatever their names; it needs ``doc_id``, ``text``
    and ``source``.  A null source is a source, and documents without words are left out
    or taken as their place in the mix has it.  An empty table gives an empty mix.
    """
    _, plan = plan_mix(docs, levels, seed)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("doc_id").alias("id"), "text", "source")
    copies = _with_shards(_placed(rows, "id", "text", seed), plan).select("doc", "_place", F.posexplode("_shards").alias("_copy", "_shard"))
    # Each shard is written in as many files as the session's number of partitions allows.
    files = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2**levels)
    turn = F.xxhash64("_place", "_copy")
    dealt = copies.repartitionById(2**levels * files, (F.col("_shard") * files + F.pmod(turn, F.lit(files))).cast("int"))
    return dealt.sortWithinPartitions(turn).select("doc.*")
