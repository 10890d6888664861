"""URL filter: explicit host and path rules, and a learnt verdict where no rule fits.

URLs that a rule judges are the labelled ones.  Gradient-boosted trees learn
from a bounded sample of them what blocked and allowed URLs look like: length,
path depth, share of digits, entropy of the characters, number of parameters,
and how often hosts with the same suffix are blocked.  All features are built-in
functions of the URL, and the suffix statistics are a table of fixed size.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise import session

SUFFIX_CELLS = 512
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("url_length", "depth", "digit_share", "entropy", "parameters", "suffix_blocked", "suffix_count")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased, and path of a URL; both empty for null and without ``://``."""
    known = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.substring(url, F.instr(url, "://") + 3, F.length(url))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return (F.when(known, F.translate(host, _UPPER, _LOWER)).otherwise(""), F.when(known, path).otherwise(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written host/path, that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        at = rule.index("/")
        fits = (host == rule[:at]) | host.endswith("." + rule[:at])
        found = F.when(fits & path.startswith(rule[at:]), F.lit(rule)).otherwise(found)
    return found


def _lexical(pages: DataFrame) -> DataFrame:
    """Features that a URL's characters give, and the cell of its host's last label."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length("_url"), F.lit(1)).cast("double")
    # -sum p log2 p, with each distinct character's count taken from what is left without it
    entropy = F.aggregate(
        F.array_distinct(F.split("_url", "")), F.lit(0.0),
        lambda total, c: total - F.when(c == "", 0.0).otherwise(
            (F.length("_url") - F.length(F.replace("_url", c))) / size
            * F.log2((F.length("_url") - F.length(F.replace("_url", c))) / size)))
    return pages.withColumn("_url", url).withColumns({
        "url_length": F.length("_url").cast("double"),
        "depth": (F.length("path") - F.length(F.translate("path", "/", ""))).cast("double"),
        "digit_share": (F.length("_url") - F.length(F.translate("_url", "0123456789", ""))) / size,
        "entropy": entropy,
        "parameters": (F.length("_url") - F.length(F.translate("_url", "=&", ""))).cast("double"),
        "_cell": F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(SUFFIX_CELLS)).cast("int"),
    })


def judge(pages: DataFrame, rules: dict[str, str], max_training: int = 50_000, trees: int = 10) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    At most ``max_training`` URLs judged by rules, chosen by a hash of the URL,
    train the trees.  If rules give only one verdict, or none, every other URL
    gets that verdict, or allow.  Repeated rows are judged alike.
    """
    session.checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = ruled.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = _lexical(ruled).withColumn("_given", verdicts[F.col("rule")])
    labelled = ruled.where("rule IS NOT NULL")
    # one row per cell at most
    cells = labelled.groupBy("_cell").agg(F.count(F.lit(1)), F.count_if(F.col("_given") == "block")).collect()
    seen, blocked = sum(c[1] for c in cells), sum(c[2] for c in cells)
    plain = ("page_id", "host", "path", "rule")
    if not cells or blocked in (0, seen):
        other = "block" if cells and blocked else "allow"
        return ruled.select(*plain, F.coalesce("_given", F.lit(other)).alias("verdict"))
    share, count = [blocked / seen] * SUFFIX_CELLS, [0.0] * SUFFIX_CELLS
    for cell, n, bad in cells:
        share[cell], count[cell] = (bad + 10 * blocked / seen) / (n + 10), n / seen
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(ruled.withColumns({
        "suffix_blocked": F.element_at(F.lit(share), F.col("_cell") + 1),
        "suffix_count": F.element_at(F.lit(count), F.col("_cell") + 1)}))
    training = (ready.where("rule IS NOT NULL").orderBy(F.xxhash64("_url"), "page_id").limit(max_training)
                .select("_features", (F.col("_given") == "block").cast("double").alias("_label")))
    model = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_blocked", maxIter=trees,
                          maxDepth=4, seed=7).fit(training.coalesce(1).checkpoint())
    return model.transform(ready).select(
        *plain, F.coalesce("_given", F.when(F.col("_blocked") == 1, "block").otherwise("allow")).alias("verdict"))
