"""Allow or block web pages by their URL: listed rules first, learnt trees for the rest."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs to learn from at most, chosen by a hash.
MAX_LABELLED = 20_000
TREES = 10
DEPTH = 4

ALLOW, BLOCK = "allow", "block"
FEATURES = ["url_length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "entropy",
            "parameters", "suffix_pages", "suffix_hosts", "suffix_blocked"]


def lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host``, lower-cased, and ``path``; both are empty without a ``://``."""
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (pages.withColumn("host", lower(F.regexp_extract(rest, "^[^/?#]*", 0)))
            .withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)))


def fitting_rule(rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and start of path) that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))
        fits.append(F.when(own & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _entropy(text: Column) -> Column:
    """Bits a character, from how often each distinct character occurs."""
    length = F.length(text).cast("double")
    share = lambda c: (length - F.length(F.replace(text, c, F.lit("")))) / length
    characters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.when(length > 0, F.aggregate(characters, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
                  ).otherwise(0.0)


def with_features(pages: DataFrame) -> DataFrame:
    """Add the lexical features that need one URL only, and its ``suffix``, the host's last label."""
    url = F.coalesce("url", F.lit(""))
    share = lambda pattern: F.regexp_count(url, F.lit(pattern)) / F.greatest(F.length(url), F.lit(1))
    return (pages.withColumn("url_length", F.length(url)).withColumn("host_length", F.length("host"))
            .withColumn("path_length", F.length("path")).withColumn("depth", F.regexp_count("path", F.lit("/[^/]")))
            .withColumn("labels", F.size(F.split("host", r"\.")))
            .withColumn("digits", share("[0-9]")).withColumn("hyphens", share("-"))
            .withColumn("entropy", _entropy(url)).withColumn("parameters", F.regexp_count(url, F.lit("[?&][^=&#]+=")))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def suffix_statistics(pages: DataFrame) -> DataFrame:
    """Per host suffix: pages, hosts and the share of labelled pages that are blocked, smoothed."""
    blocked = (F.sum(F.coalesce("blocked", F.lit(0.0))) + 1) / (F.count("blocked") + 2)
    return pages.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("suffix_pages"), F.log1p(F.approx_count_distinct("host")).alias("suffix_hosts"),
        blocked.alias("suffix_blocked"))


def learn_urls(features: DataFrame) -> GBTClassificationModel | None:
    """Fit boosted trees on rows with a ``blocked`` label (1.0 or 0.0); None if there are none."""
    chosen = (features.filter("blocked is not null").select("blocked", *FEATURES, F.xxhash64("url").alias("draw"))
              .orderBy("draw", *FEATURES).limit(MAX_LABELLED))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(chosen).select("vector", "blocked")
    if rows.isEmpty():
        return None
    return GBTClassifier(featuresCol="vector", labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3,
                         seed=1).fit(rows)


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge every page by its URL.

    ``rules`` maps a host with the start of a path, like ``example.org/news/``, to
    ``allow`` or ``block``.  A rule fits its host and subdomains and the longest one
    wins.  The pages that rules judge are the labelled URLs from which boosted trees
    learn to judge the others; without any, the others are allowed.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (null
    if none fits), ``verdict`` and ``blocked_chance``, the trees' probability.  A null
    URL, or one without ``://``, has an empty host and path, and the trees judge it.
    """
    judged = with_parts(pages.select("page_id", F.col("url").cast("string").alias("url"))).withColumn("rule", fitting_rule(rules))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules \
        else F.lit(None).cast("string")
    judged = judged.withColumn("ruled", by_rule).withColumn("blocked", (F.col("ruled") == BLOCK).cast("double"))
    featured = with_features(judged)
    featured = featured.join(suffix_statistics(featured.select("suffix", "host", "blocked")), "suffix")
    model = learn_urls(featured)
    if model is None:
        scored = featured.withColumn("blocked_chance", F.lit(0.0))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(featured)
        scored = model.transform(vectors).withColumn("blocked_chance", vector_to_array("probability")[1])
    learnt = F.when(F.col("blocked_chance") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "blocked_chance")
