"""Filtering pages by URL: listed rules, and gradient-boosted trees where no rule fits.

The trees judge lexical features of the URL alone and are trained on labelled URLs.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicstats.sources.tables import cut_lineage

# Verdict, host and path of each rule; a rule holds for its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Labelled rows that the trees are trained on, at most about.
TRAINING_URLS = 20_000
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "host_parts", "hyphens", "suffix_urls", "suffix_blocked")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        here = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fits = F.when(here, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def suffix_of(host: Column) -> Column:
    """The host's last label."""
    return F.substring_index(host, ".", -1)


def draw_rows(rows: DataFrame, share: float) -> DataFrame:
    """About ``share`` of the rows (url, label): distinct ones, with how many ``copies`` are drawn.

    However often a URL is repeated, it is drawn in proportion.  The draw depends on the
    rows alone, not on their order or partitions.
    """
    place = F.shiftrightunsigned(F.xxhash64("url"), 24) / F.lit(2.0**40)
    drawn = rows.groupBy("url", "label").agg(F.floor(F.count("label") * share + F.first(place)).alias("copies"))
    return drawn.where("copies > 0")


def _lexical(rows: DataFrame) -> DataFrame:
    """Rows with ``url``, ``host`` and ``path`` and the features that need no training."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.split(url, "")
    # Characters sorted into one text: each run of equal ones is a share of the length.
    runs = F.regexp_extract_all(F.array_join(F.array_sort(chars), ""), F.lit(r"(?s)((.)\2*)"), F.lit(1))
    entropy = F.aggregate(runs, F.lit(0.0), lambda total, run: total - F.length(run) / size * F.log2(F.length(run) / size))
    return rows.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": entropy,
        "parameters": F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+")).cast("double"),
        "host_parts": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
        "hyphens": F.regexp_count(url, F.lit("[-_]")).cast("double"),
        "suffix": suffix_of(F.col("host")),
    })


class UrlModel:
    """Boosted trees with the suffix statistics of all labelled URLs."""

    def __init__(self, labelled: DataFrame, max_urls: int = TRAINING_URLS, url_column: str = "url", blocked_column: str = "blocked"):
        """Learn from rows with a URL and a boolean label.

        All of them count for the suffix statistics; the trees are trained on about ``max_urls``.
        Without URLs of both labels every page gets the label there is, or is allowed.
        """
        rows = labelled.select(F.col(url_column).alias("url"), F.col(blocked_column).cast("double").alias("label")).where("url IS NOT NULL AND label IS NOT NULL")
        counts = rows.groupBy(suffix_of(host_of(F.col("url"))).alias("suffix")).agg(F.count("label").alias("urls"), F.sum("label").alias("blocked"))
        counts = cut_lineage(counts, "url-suffixes")
        total, blocked = counts.agg(F.coalesce(F.sum("urls"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
        self.constant = None if 0 < blocked < total else float(blocked > 0)
        if self.constant is not None:
            return
        self.overall = blocked / total
        smoothed = (F.col("blocked") + 20 * self.overall) / (F.col("urls") + 20)
        self.suffixes = counts.select("suffix", (F.col("urls") / total).alias("suffix_urls"), smoothed.alias("suffix_blocked"))
        drawn = cut_lineage(draw_rows(rows, min(1.0, max_urls / total)), "training-urls")
        drawn = _lexical(drawn.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))))
        trees = GBTClassifier(maxIter=12, maxDepth=4, seed=0, weightCol="copies")
        self.trees = trees.fit(self._vectors(drawn).select("features", "label", "copies"))

    def _vectors(self, rows: DataFrame) -> DataFrame:
        known = rows.join(self.suffixes, "suffix", "left").fillna({"suffix_urls": 0.0, "suffix_blocked": self.overall})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known)

    def judge(self, rows: DataFrame) -> DataFrame:
        """Rows with ``url``, ``host`` and ``path``, and ``judged``: block or allow."""
        named = F.when(F.lit(self.constant) == 1, "block").otherwise("allow")
        if self.constant is not None:
            return rows.withColumn("judged", named)
        predicted = self.trees.transform(self._vectors(_lexical(rows)))
        return predicted.select(*rows.columns, F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("judged"))


def filter_pages(pages: DataFrame, model: UrlModel, rules: tuple = RULES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every page.

    A null URL, or one without ``://``, has an empty host and path, fits no rule and is
    judged by the trees.  Repeated rows stay repeated; other columns are ignored.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    return model.judge(rows).select(F.col("id").alias(id_column), "host", "path", "fits.rule", F.coalesce("fits.verdict", "judged").alias("verdict"))
