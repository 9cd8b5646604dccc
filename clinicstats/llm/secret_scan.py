"""Secrets in texts, with how widely each one is copied.

Patterns find candidates in every text, in one pass.  Over the whole corpus each candidate
value's distinct owners and repositories are counted, by its hash.  A value that many owners
carry is a copied example.  One that few do, or that stands almost only in the repositories
of a single owner, looks like a live credential, in however many texts it stands.  Long
opaque strings, which no pattern names, count as secrets only if they look live.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicstats.llm.ranges import join_groups
from clinicstats.sources.tables import cut_lineage

# Kind, pattern, group that holds the value.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    ("access", r"AKIA[A-Z0-9]{16,}", 0),
    ("hex", r"[0-9a-f]{24,}", 0),
    ("opaque", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}", 0),
)
OPAQUE = 3
LEAST_VALUE = 6  # characters of an assigned value; the other patterns ask for more themselves
# Owners that may carry a live value: these many, or this share of all owners if that is more.
LIVE_OWNERS = 3
LIVE_SHARE = 0.001
# A value with this share of its repositories at one owner is that owner's, whoever copied it.
OWN_SHARE = 0.9
PLACEHOLDER = "[secret]"
_MATCHES = "array<struct<kind:int,number:int,step:int,width:int,hash:bigint>>"


def _matches(text: Column, kind: int) -> Column:
    """Matches of one kind, leftmost first and not overlapping; ``hash`` is null for values that don't count.

    ``step`` is the distance from the end of the match before to the end of this one.
    """
    _, pattern, group = KINDS[kind]
    flags, bare = ("(?i)", pattern.removeprefix("(?i)")) if pattern.startswith("(?i)") else ("", pattern)
    # Each match is taken together with the text since the match before it.
    whole = F.lit(rf"\G((?s:.*?)){flags}({bare})")
    parts = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(0)).alias("reach"), F.regexp_extract_all(text, whole, F.lit(2)).alias("match"))

    def part(found: Column, number: Column) -> Column:
        value = F.regexp_extract(found["match"], pattern, group) if group else found["match"]
        counts = F.length(value) >= LEAST_VALUE
        if kind == OPAQUE:
            counts = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
        return F.struct(
            F.lit(kind).alias("kind"), number.alias("number"), F.length(found["reach"]).alias("step"),
            F.length(found["match"]).alias("width"), F.when(counts, F.xxhash64(value)).alias("hash"),
        )

    return F.when(F.rlike(text, F.lit(pattern)), F.transform(parts, part)).otherwise(F.array().cast(_MATCHES))


def _spans(hits: DataFrame) -> DataFrame:
    """One row (row, owner, repository, kind, start, end, hash) for each match that counts.

    Opaque strings that overlap a match of a named kind are left out.
    """
    parts = hits.select("row", "owner", "repository", F.inline("matches")).repartition("row")
    so_far = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    ended = parts.withColumn("end", F.sum("step").over(so_far).cast("int"))
    placed = ended.withColumn("start", F.col("end") - F.col("width")).where("hash IS NOT NULL")
    named = placed.withColumn("named_start", F.when(F.col("kind") != OPAQUE, F.col("start"))).withColumn("named_end", F.when(F.col("kind") != OPAQUE, F.col("end")))
    in_text = Window.partitionBy("row").orderBy("start", "kind")
    near = named.withColumn("before", F.max("named_end").over(in_text.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "after", F.expr("lead(named_start) IGNORE NULLS OVER (PARTITION BY row ORDER BY start, kind)")
    )
    apart = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", "end") >= F.col("end"))
    return near.where((F.col("kind") != OPAQUE) | apart).select("row", "owner", "repository", "kind", "start", "end", "hash")


def _judged_values(spans: DataFrame, live_owners: float) -> DataFrame:
    """For each value whether it is a copied example, and how often it occurs."""
    held = spans.groupBy("hash", "owner").agg(F.count_distinct("repository").alias("repositories"), F.count("kind").alias("times"))
    values = held.groupBy("hash").agg(
        F.count("owner").alias("owners"), F.max("repositories").alias("most"), F.sum("repositories").alias("repositories"), F.sum("times").alias("times")
    )
    copied = (F.col("owners") > live_owners) & (F.col("most") < OWN_SHARE * F.col("repositories"))
    return values.select("hash", copied.alias("copied"), "times")


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    columns: list[str] | None = None,
    live_owners: int = LIVE_OWNERS,
    live_share: float = LIVE_SHARE,
) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, kind, end, copied), by start, then kind.

    Places are characters from 0, the end exclusive; ``kind`` is a place in KINDS.  Copied
    examples of the named kinds stay in the list, marked ``copied``.  Where texts don't come
    from repositories, each document is one.  A null text has no secrets, null owners count
    as one owner and null repositories as one, repeated rows stay repeated, and a column
    named ``secrets`` is replaced.  ``columns`` names those to keep: all, unless given.
    """
    kept = [F.col(f"`{c}`") for c in columns or docs.columns if c != "secrets"]
    text = F.coalesce(F.col(text_column), F.lit(""))
    name = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*kept).alias("doc"), name(owner_column).alias("owner"), name(repository_column).alias("repository"),
        F.concat(*[_matches(text, kind) for kind in range(len(KINDS))]).alias("matches"), F.monotonically_increasing_id().alias("row"),
    )
    # Texts are searched once; later steps read what was found.
    rows = cut_lineage(rows, "secret-matches")
    hits = rows.where(F.size("matches") > 0)
    spans = cut_lineage(_spans(hits), "secret-spans")
    most_owners = max(live_owners, live_share * rows.select("owner").distinct().count())
    values = cut_lineage(_judged_values(spans, most_owners), "secret-values")
    judged = (
        join_groups(spans, values, "hash", "times")
        .where(~F.col("copied") | (F.col("kind") != OPAQUE))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "copied"))).alias("secrets"))
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,copied:boolean>>")
    found = hits.join(judged, "row", "left").select("doc.*", F.coalesce("secrets", none).alias("secrets"))
    return rows.where(F.size("matches") == 0).select("doc.*", none.alias("secrets")).unionByName(found)


def redact(text: Column, secrets: Column) -> Column:
    """The text with every secret replaced by a placeholder; overlapping ones by one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.when(apart, F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(PLACEHOLDER))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["done"], before).alias("done"))

    redacted = F.aggregate(secrets, start, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def span_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
