"""Exact near-duplicate join on word shingles in the Jaccard metric.

1. Equal shingle sets become one.  A set with a partner shares three quarters of its
   shingles or more with it, so some of its first ones, in any order, recur in other
   sets; sets of which too few do drop out.
2. Pivots and regions: the distance from a set to a single shingle is smallest if the set
   holds it, so a set lies in the regions of its shingles.  By the triangle inequality a
   partner lies in the region of one of its rarest quarter of them: only those are used.
   Sets that meet in no region, not even over others, are never compared.
3. A group of sets that is still large is divided again by the distance to one of its own
   sets.  Partners differ by no more than the join's distance, so each ring of sets meets
   the rings near to it only, in blocks of bounded size, which are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicstats.llm.components import connected_components
from clinicstats.llm.ranges import join_groups
from clinicstats.llm.text_batches import mixed, text_slices
from clinicstats.llm.word_hashes import CELL_BITS, recurrence, recurrence_sketch, run_hashes, word_hashes
from clinicstats.sources.tables import cut_lineage

SHINGLE_WORDS = 5
# Two sets are linked if 100 * common >= PERCENT * together.
PERCENT = 75
BLOCK_SETS = 4096  # of a large group; each two blocks meet in one task, so fewer blocks need fewer copies
BLOCK_SHINGLES = 1 << 21  # 16 MB: blocks of long texts hold fewer sets
TILE_SETS = 256  # sets whose shingles are compared at a time
SHARE_SETS = 4096  # sets of a large group that meet their pivot in one task
RINGS = 8  # of distance 1 / 8; linked sets are two rings apart at most
COLUMNS = 8192  # shingles compared at a time
FIRST_SHARE = 7  # one in so many shingles is looked at beyond those that a partner may lack
MAP_BITS = 27  # 16 MB: a hundred million sets with possible partners
TEXT_BYTES = 1 << 20  # text whose shingles are in memory at a time
SHINGLES, SIZES = 0, 1  # kinds of packets
_ITEM = np.dtype([("shingle", "<u4"), ("low", "<u4"), ("high", "<u2")])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, ascending; a text with fewer words has one for all of them."""
    words, counts = word_hashes(texts, lower=True)
    shingles = run_hashes(words, SHINGLE_WORDS)
    end = 0
    for count in counts.tolist():
        start, end = end, end + count
        if count >= SHINGLE_WORDS:
            yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
        else:
            yield run_hashes(words[start:end], count) ^ np.uint64(count) if count else np.empty(0, np.uint64)


def _needed(size: int) -> int:
    """Shingles that a set of this size shares with every partner, at least."""
    return -(-PERCENT * size // 100)


def _shared(size: int) -> int:
    """Shingles that must recur among the first ones of a set of this size; see ``_first``."""
    return 1 + size // FIRST_SHARE


def _first(shingles: np.ndarray) -> np.ndarray:
    """The smallest hashes of a set, of which it shares some with every partner.

    Of all shingles a partner may lack those beyond ``_needed``, so with ``_shared`` more
    than these both sets hold the same ``_shared`` smallest common ones, by the smaller set.
    """
    size = len(shingles)
    return shingles[: size - _needed(size) + _shared(size)]


def _tag(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two hashes of a whole set."""
    return mixed(shingles).sum(), mixed(shingles * np.uint64(3) + np.uint64(len(shingles))).sum()


def _places(tags: np.ndarray) -> np.ndarray:
    """Bit of each set in the map of sets with possible partners."""
    return (tags & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)


def _partner_map(docs: DataFrame, segments: int) -> np.ndarray:
    """One bit for each set that shares enough of its first shingles with other sets.

    Tasks send (shingle, set) to the segment that counts the shingle's different sets.  The
    segments name each set once for every shingle that recurs, and these are counted by set.
    Only the map of sets comes to the driver: a corpus has few of them beside its shingles,
    and sets that share a bit by chance are merely looked at again.
    """
    segments = min(1 << (segments - 1).bit_length(), 1 << 14)
    # A shingle is told by 32 bits and its segment, a set by 48 bits.
    sent, low_tag = np.uint64((segments << 32) - 1), np.uint64((1 << 48) - 1)

    def packets(to: np.ndarray, items: np.ndarray, kind: int) -> pa.RecordBatch:
        order = np.argsort(to.astype(np.uint16), kind="stable")
        names, first = np.unique(to[order], return_index=True)
        items = items[order]
        packed = [items[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(items)))]
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array([kind] * len(names), pa.int32()), pa.array(packed, pa.binary())], names=["segment", "kind", "packed"])

    def by_set(tags: np.ndarray) -> np.ndarray:
        return (_places(tags) * segments) >> MAP_BITS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=TEXT_BYTES):
            sets = [s for s in shingle_sets(batch.column("text")) if len(s)]
            if not sets:
                continue
            tags = np.array([_tag(s)[0] for s in sets], np.uint64) & low_tag
            firsts = [np.unique(mixed(_first(s)) & sent) for s in sets]
            values, owners = np.concatenate(firsts), np.repeat(tags, [len(f) for f in firsts])
            items = np.empty(len(values), _ITEM)
            items["shingle"] = values.astype(np.uint32)
            items["low"], items["high"] = owners.astype(np.uint32), (owners >> np.uint64(32)).astype(np.uint16)
            yield packets((values >> np.uint64(32)).astype(np.int64), items, SHINGLES)
            # What a set has to share follows from its size; shingles that look alike here count once.
            least = [_shared(_needed(len(s))) - len(_first(s)) + len(f) for s, f in zip(sets, firsts)]
            yield packets(by_set(tags), np.stack([tags.astype(np.int64), least], 1), SIZES)

    def recurring(part: pd.DataFrame) -> pd.DataFrame:
        if part["kind"].iloc[0] == SIZES:
            return part
        items = np.frombuffer(b"".join(part["packed"]), _ITEM)
        tags = items["low"].astype(np.uint64) | items["high"].astype(np.uint64) << np.uint64(32)
        order = np.lexsort((tags, items["shingle"]))
        tags, shingles = tags[order], items["shingle"][order]
        same = shingles[1:] == shingles[:-1]
        fresh = np.append(True, ~same | (tags[1:] != tags[:-1]))  # copies of a set count once
        tags, shingles = tags[fresh], shingles[fresh]
        same = shingles[1:] == shingles[:-1]
        tags = tags[np.append(False, same) | np.append(same, False)]
        return packets(by_set(tags), tags, SHINGLES).to_pandas()

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        sizes = np.frombuffer(b"".join(part.loc[part["kind"] == SIZES, "packed"]), np.int64).reshape(-1, 2)
        sets, first = np.unique(sizes[:, 0], return_index=True)
        shared = np.frombuffer(b"".join(part.loc[part["kind"] == SHINGLES, "packed"]), np.int64)
        times = np.bincount(np.searchsorted(sets, shared), minlength=len(sets))
        found = _places(sets[times >= sizes[first, 1]].astype(np.uint64)).astype(np.uint32)
        return pd.DataFrame({"segment": part["segment"].iloc[:1], "kind": SIZES, "packed": [found.tobytes()]})

    schema = "segment int, kind int, packed binary"
    counted = docs.mapInArrow(deal, schema).groupBy("segment", "kind").applyInPandas(recurring, schema)
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in cut_lineage(counted.groupBy("segment").applyInPandas(mark, schema), "possible-partners").toLocalIterator():
        places = np.frombuffer(row.packed, np.uint32)
        np.bitwise_or.at(out, places >> 3, np.left_shift(1, places & 7).astype(np.uint8))
    return out


def _sets(docs: DataFrame, segments: int) -> DataFrame:
    """Stored rows (id, n, key, shingles): shingles only where a set may have partners."""
    shared = docs.sparkSession.sparkContext.broadcast(_partner_map(docs, segments))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=TEXT_BYTES):
            sizes, keys, kept = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                tags = np.array(_tag(shingles), np.uint64)
                place = int(_places(tags[:1])[0])
                sizes.append(len(shingles))
                keys.append(tags.astype(">u8").tobytes() if len(shingles) else None)
                kept.append(shingles.view(np.int64) if len(shingles) and shared.value[place >> 3] >> (place & 7) & 1 else None)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(kept, pa.list_(pa.int64()))], names=["id", "n", "key", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = cut_lineage(docs.mapInArrow(run, f"id {kind}, n bigint, key binary, shingles array<bigint>"), "shingle-sets")
    shared.destroy()
    return sets


def _hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    column = batch.column("shingles")
    values, ends = column.flatten().to_numpy().view(np.uint64), np.cumsum(pc.list_value_length(column).to_numpy())
    return iter(np.split(values, ends[:-1]))


def _row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(start, TILE_SETS) for start in range(0, batch.num_rows, TILE_SETS))


def _with_regions(sets: DataFrame, segments: int, cell_bits: int) -> DataFrame:
    """Stored rows (key, n, copies, shingles, rare), one for equal ``sets`` (key, n, shingles) that may have partners.

    Shingles are ordered by how many sets share them, as far as the sketch can tell.  Any
    order that is the same for all sets finds all partners; this one keeps regions small.
    """
    sketch = recurrence_sketch(sets.select("shingles"), _hashes, segments, cell_bits, _row_slices)
    shared = sets.sparkSession.sparkContext.broadcast(sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _row_slices(batches):
            chosen, kept, rare = [], [], []
            for row, (size, shingles) in enumerate(zip(batch.column("n").to_pylist(), _hashes(batch))):
                often = recurrence(shared.value, shingles)
                common = shingles[often > 0]
                if len(common) < _needed(size):
                    continue
                order = np.argsort(often[often > 0], kind="stable")
                chosen.append(row)
                kept.append(common.view(np.int64))
                # The rarest come first; those that nobody shares need no region.
                rare.append(common[order][: size - _needed(size) + 1 - (size - len(common))].view(np.int64))
            left = batch.select(["key", "n", "copies"]).take(pa.array(chosen, pa.int64()))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*left.columns, pa.array(kept, lists), pa.array(rare, lists)], names=["key", "n", "copies", "shingles", "rare"])

    different = sets.groupBy("key").agg(F.first("n").alias("n"), F.count("n").alias("copies"), F.first("shingles").alias("shingles"))
    found = cut_lineage(different.mapInArrow(run, "key binary, n bigint, copies bigint, shingles array<bigint>, rare array<bigint>"), "candidates")
    shared.destroy()
    return found


def _blocks(members: DataFrame) -> DataFrame:
    """``members`` (root, key, n, copies, shingles) once for each pair of blocks they are compared in.

    Adds ``task``, ``own`` and ``other``: the set's block and the one it meets.
    """
    blocks_needed = F.ceil(F.greatest(F.count("key") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    counts = cut_lineage(members.groupBy("root").agg(F.count("key").alias("sets"), blocks_needed.alias("blocks")), "group-sizes")
    packs = F.lit(-(-members.count() // (8 * TILE_SETS)) or 1)
    placed = join_groups(members, counts, "root", "sets")
    small = placed.where("blocks = 1").select(*members.columns, F.pmod(F.xxhash64("root"), packs).cast("string").alias("task"), F.lit("").alias("own"), F.lit("").alias("other"))
    shares = F.ceil(F.col("sets") / SHARE_SETS)
    large = placed.where("blocks > 1").withColumn("share", F.pmod(F.xxhash64("key"), shares))
    # A group's root is one of its sets and serves as the pivot; every share of the group gets a copy.
    pivots = large.where("key = root").select("root", F.col("shingles").alias("pivot"), F.col("n").alias("pivot_n"), F.explode(F.sequence(F.lit(0).cast("bigint"), shares - 1)).alias("share"))
    common = F.size(F.array_intersect("shingles", "pivot"))
    ringed = large.join(pivots, ["root", "share"]).withColumn("ring", F.floor(RINGS * (1 - common / (F.col("n") + F.col("pivot_n") - common))).cast("int"))
    ringed = cut_lineage(ringed.select(*members.columns, "ring"), "rings")
    slots = ringed.groupBy("root", "ring").agg(F.count("key").alias("sets"), blocks_needed.alias("slots"))
    rings = cut_lineage(slots.groupBy("root").agg(F.collect_list(F.struct("ring", "slots")).alias("rings"), F.sum("sets").alias("sets")), "ring-sizes")
    reach = -(-RINGS * (100 - PERCENT) // 100)
    near = F.filter("rings", lambda r: F.abs(r["ring"] - F.col("ring")) <= reach)
    blocks = F.flatten(F.transform(near, lambda r: F.transform(F.sequence(F.lit(1), r["slots"]), lambda s: F.format_string("%d.%06d", r["ring"], s))))
    own_slots = F.get(F.filter("rings", lambda r: r["ring"] == F.col("ring")), F.lit(0))["slots"]
    met = (
        join_groups(ringed, rings, "root", "sets")
        .withColumn("own", F.format_string("%d.%06d", "ring", (F.pmod(F.xxhash64("key"), own_slots) + 1).cast("int")))
        .withColumn("other", F.explode(blocks))
    )
    task = F.concat_ws("|", F.hex("root"), F.least("own", "other"), F.greatest("own", "other"))
    return small.unionByName(met.select(*members.columns, task.alias("task"), "own", "other"))


def _common(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each of ``sets`` shares with each of ``others``."""
    both = [*sets, *others]
    owner = np.repeat(np.arange(len(both)), [len(s) for s in both])
    _, column, times = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    again = times[column] > 1
    number = np.cumsum(times > 1) - 1
    owner, column = owner[again], number[column[again]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(others)), np.float64)
    for start in range(0, int(number[-1]) + 1, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(both), min(COLUMNS, int(number[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held[: len(sets)] @ held[len(sets) :].T
    return out


def _linked(sets: list[np.ndarray], sizes: np.ndarray, block: np.ndarray, meet: bool) -> np.ndarray:
    """Whether each two sets are linked.  Where two blocks ``meet``, sets of one block aren't compared."""
    linked = np.zeros((len(sets), len(sets)), bool)
    edges = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist() + [len(sets)]
    tiles = [slice(x, min(x + TILE_SETS, end)) for start, end in zip(edges, edges[1:]) for x in range(start, end, TILE_SETS)]
    for number, a in enumerate(tiles):
        for b in tiles[number:]:
            if not meet or block[a.start] != block[b.start]:
                common = _common(sets[a], sets[b])
                linked[a, b] = 100 * common >= PERCENT * (sizes[a, None] + sizes[b] - common)
                linked[b, a] = linked[a, b].T
    np.fill_diagonal(linked, False)
    return linked


def _compare(part: pd.DataFrame) -> pd.DataFrame:
    """Links inside one task: each set with the first set it is connected to, and its number of linked documents."""
    out = []
    for _, group in part.groupby("root", sort=False):
        group = group.sort_values("own", kind="stable")
        own, copies, keys = group["own"].to_numpy(), group["copies"].to_numpy(np.int64), group["key"].to_numpy()
        linked = _linked(list(group["shingles"]), group["n"].to_numpy(float), own, (own != group["other"].to_numpy()).any())
        tiles = [linked[x : x + TILE_SETS] for x in range(0, len(linked), TILE_SETS)]
        label = np.arange(len(group), dtype=np.int32)
        while True:  # smallest label over links, until none changes
            new = np.minimum(label, np.concatenate([np.where(t, label, np.int32(len(label))).min(axis=1) for t in tiles]))
            new = new[new]
            if (new == label).all():
                break
            label = new
        out.append(pd.DataFrame({"a": keys, "b": keys[label], "links": np.concatenate([t @ copies for t in tiles])}))
    return pd.concat(out)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", cell_bits: int = CELL_BITS) -> DataFrame:
    """Component of every document under "shares at least three quarters of all shingles".

    Columns: the id, ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``n_links`` (documents linked directly).  Equal texts are linked.  A text without words,
    or null, has no shingles and no links.  Repeated rows stay repeated and are linked with
    each other; null ids never name a component if another id can.  Other columns are ignored.
    """
    segments = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _sets(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), segments)
    sets = rows.where("n > 0").groupBy("key").agg(F.min("id").alias("first_id"), F.count("n").alias("copies"))
    candidates = _with_regions(rows.where("shingles IS NOT NULL"), segments, cell_bits)
    # Every set of a region is tied to the region's first set.
    regions = cut_lineage(candidates.select("key", F.explode("rare").alias("region")), "regions")
    firsts = cut_lineage(regions.groupBy("region").agg(F.min("key").alias("first"), F.count("key").alias("sets")).where("sets > 1"), "shared-regions")
    groups = connected_components(join_groups(regions, firsts, "region", "sets").select(F.col("key").alias("a"), F.col("first").alias("b")))
    members = cut_lineage(groups.select(F.col("node").alias("key"), "root").join(candidates.drop("rare"), "key").select("root", "key", "n", "copies", "shingles"), "members")
    compared = cut_lineage(_blocks(members).groupBy("task").applyInPandas(_compare, "a binary, b binary, links bigint"), "compared")
    roots = connected_components(compared)
    linked = sets.join(roots.select(F.col("node").alias("key"), "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    links = compared.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").join(links, "key", "left").select("key", "copies", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    some = join_groups(rows.where("n > 0").select("key", "id", "n"), cut_lineage(named, "components"), "key", "copies").select("id", "n", "component_id", "n_links")
    none = rows.where("n = 0").select("id", "n", F.col("id").alias("component_id"), F.lit(0).cast("bigint").alias("n_links"))
    return some.unionByName(none).withColumnsRenamed({"id": id_column, "n": "n_shingles"})
