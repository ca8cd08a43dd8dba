"""URL filter: written rules first, a boosted-tree model for all other URLs.

The model is trained on URLs that the rules decide.  It sees only the URL:
lengths, depth, shares of digits and signs, entropy, parameters, and how often
labelled URLs with the same host suffix were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved

FEATURES = ["url_length", "host_length", "host_depth", "longest_name", "path_length", "path_depth",
            "parameters", "digit_share", "hyphens", "sign_share", "entropy", "secure", "has_fragment",
            "suffix_blocked"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, else null.

    A rule ``host/path`` fits its host and all subdomains, where the path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    names = F.split(host, r"\.")
    chars = F.split(text, "")
    share = lambda c: F.size(F.filter(chars, lambda x: x == c)) / size
    return {
        "url_length": F.length(text), "host_length": F.length(host), "host_depth": F.size(names),
        "longest_name": F.array_max(F.transform(names, F.length)), "path_length": F.length(path),
        "path_depth": F.regexp_count(path, F.lit("/")), "parameters": F.regexp_count(text, F.lit("[?&][^=&]+=")),
        "digit_share": F.regexp_count(text, F.lit("[0-9]")) / size, "hyphens": F.regexp_count(host, F.lit("-")),
        "sign_share": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}]")) / size,
        "entropy": -F.aggregate(F.array_distinct(chars), F.lit(0.0),
                                lambda total, c: total + F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0)),
        "secure": text.startswith("https:").cast("int"), "has_fragment": F.regexp_count(text, F.lit("#")),
    }


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], sample_urls: int = 20_000,
               min_score: float = 0.8,
               id_col: str = "page_id", url_col: str = "url", seed: int = 42) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row.

    ``allow`` and ``block`` are rules, see :func:`matching_rule`.  URLs without
    one are blocked if a model gives them ``min_score`` or more.  It is trained
    on up to ``sample_urls`` distinct URLs that have one, those with the lowest
    hash, with equal weight for both verdicts.  Where those have only one
    verdict or there are none, all others are allowed.  A null URL or one
    without ``://`` has an empty host and path and is judged like others.
    """
    host, path = url_parts(F.col(url_col))
    parted = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                          host.alias("host"), path.alias("path"))
    ruled = parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    described = saved(ruled.withColumns(
        _lexical(F.col("url"), F.col("host"), F.col("path"))
        | {"suffix": F.substring_index("host", ".", -2), "label": F.col("rule").isin(list(block)).cast("double")}), "urls")
    sample = (described.where("rule IS NOT NULL").dropDuplicates(["url"])
              .orderBy(F.xxhash64("url"), "url").limit(sample_urls))
    known = saved(sample, "labelled-urls")
    share = known.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        scored = described.withColumn("block_score", F.lit(0.0))
    else:
        # A suffix with few labelled URLs stays near the middle.
        known = known.withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
        suffixes = known.groupBy("suffix").agg(
            ((F.sum(F.col("label") * F.col("weight")) + 5) / (F.sum("weight") + 10)).alias("suffix_blocked"))
        complete = lambda rows: (rows.join(F.broadcast(suffixes), "suffix", "left")
                                 .fillna({"suffix_blocked": 0.5}))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector")
        trees = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxDepth=4, maxIter=15, seed=seed)
        model = trees.fit(vectors.transform(complete(known)).select("vector", "label", "weight").repartition(4, "vector"))
        scored = (model.transform(vectors.transform(complete(described)))
                  .withColumn("block_score", vector_to_array("probability")[1]))
    verdict = F.when(F.col("rule").isNull(), F.col("block_score") >= min_score).otherwise(F.col("label") == 1)
    return scored.select("page_id", "host", "path", "rule",
                         F.when(verdict, "block").otherwise("allow").alias("verdict"), "block_score")
