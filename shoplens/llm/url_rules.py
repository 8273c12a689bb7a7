"""Blocking and allowing URLs by host and path rules.

A rule names a host and a path.  It fits the host and all its subdomains.  A rule path
ending in ``/`` (or empty) fits every path that starts with it; any other rule path fits
that whole path only.  Each URL is expanded into the expressions a rule could be written
as - every suffix of its host with every leading folder of its path - and these meet the
rules in an equi-join on a short prefix of their SHA-256 digest; the full digest then
confirms.  Of the rules that fit, the longest decides; of equally long ones a blocking
rule, then the first in text order.

Everything runs in SQL expressions.  The join is an ordinary one: Spark broadcasts a
small rule table by its own size limit and shuffles a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow import without

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
PREFIX_LENGTH = 8      # hex digits of the digest, 32 bits


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")),
                       UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def _host_suffixes(host: Column, most: Column) -> Column:
    labels = F.split(host, r"\.", -1)
    count = F.least(F.size(labels), most)
    return F.transform(F.sequence(F.lit(1), count),
                       lambda k: F.concat_ws(".", F.slice(labels, F.size(labels) - k + 1, k)))


def _path_prefixes(path: Column, most: Column) -> Column:
    parts = F.split(path, "/", -1)
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts) - 1, most)),
        lambda k: F.when(k == 0, "").otherwise(F.concat(F.concat_ws("/", F.slice(parts, 1, k)),
                                                        F.lit("/"))))
    return F.array_distinct(F.concat(folders, F.array(path)))


def apply_url_rules(urls: DataFrame, rules: DataFrame, default: str = "allow",
                    url_col: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``; each row stays once.

    ``rules`` has the columns host, path and verdict (``block`` or ``allow``); rows with a
    null are ignored, repeated ones count once.  A URL that no rule fits - also a null
    one or one without ``://`` - gets a null rule and the verdict ``default``.  Columns
    named like the results are replaced.  Select only the columns needed: a row's
    columns travel with it through one shuffle.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
             .dropna().distinct()
             .select(F.concat("host", "path").alias("_rule"), F.col("verdict").alias("_verdict"),
                     (F.size(F.split("host", r"\.", -1))).alias("_labels"),
                     (F.size(F.split("path", "/", -1)) - 1).alias("_folders")))
    # URLs need no expression deeper than the deepest rule; two numbers say how deep.
    depth = rules.agg(F.coalesce(F.max("_labels"), F.lit(1)),
                      F.coalesce(F.max("_folders"), F.lit(0))).first()
    digest = F.sha2(F.col("_rule"), 256)
    table = rules.select("_rule", "_verdict", digest.alias("_rule_digest"),
                         F.substring(digest, 1, PREFIX_LENGTH).alias("_prefix"))

    rows = without(urls, ["host", "path", "rule", "verdict"])
    columns = rows.columns
    rows = rows.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_cells"),
                       host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    expressions = rows.withColumn("_expression", F.explode(F.flatten(F.transform(
        _host_suffixes(F.col("host"), F.lit(depth[0])),
        lambda h: F.transform(_path_prefixes(F.col("path"), F.lit(depth[1])),
                              lambda p: F.concat(h, p)))))) \
        .withColumn("_digest", F.sha2("_expression", 256)) \
        .withColumn("_prefix", F.substring("_digest", 1, PREFIX_LENGTH))
    fits = F.col("_digest") == F.col("_rule_digest")
    rank = F.struct((-F.length("_rule")).alias("longest"),
                    (F.col("_verdict") != "block").alias("blocks"),
                    F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict"))
    return (expressions.join(table, "_prefix", "left")
            .groupBy("_row")
            .agg(F.first("_cells").alias("_cells"), F.first("host").alias("host"),
                 F.first("path").alias("path"), F.min(F.when(fits, rank)).alias("_best"))
            .select(*[F.col("_cells")[c].alias(c) for c in columns], "host", "path",
                    F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))
