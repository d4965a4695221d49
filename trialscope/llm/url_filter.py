"""Allowing and blocking URLs by host and path rules.

A rule names a host and a path. It covers that host and its subdomains, for
every path that starts with the rule's path; the longest matching rule wins.
Each URL is expanded into the host-suffix and path-prefix expressions that a
rule could be written as. These meet the rules in an equi-join on the first
hex digits of their SHA-256 digests, then the full digests are compared, so
the join works alike for four rules and for hundreds of millions.

Defined results: a null URL, or one without ``://``, has an empty host and
path and so fits no rule; a URL that fits no rule gets the default verdict;
when one rule is listed with both verdicts, ``block`` wins. Repeated rows are
all returned. An input column named like a result column is replaced. Without
rules every URL gets the default verdict.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits of the digest that the join compares first.
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def _host_suffixes(host: Column, most_labels: int) -> Column:
    """The host and its parent domains, of at most ``most_labels`` labels."""
    labels = F.split(host, r"\.")
    most = F.least(F.size(labels), F.lit(most_labels))
    return F.transform(F.sequence(F.lit(1), most), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _path_prefixes(path: Column, cuts: list) -> Column:
    """Prefixes of the path at the lengths that rule paths have.

    A length at which every rule path ends in a slash is used only where the
    URL's path has a slash too, which leaves few prefixes per URL.
    """
    table = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(slash).alias("slash")) for n, slash in cuts])
    usable = F.filter(
        table,
        lambda cut: (cut["n"] <= F.length(path))
        & (~cut["slash"] | (F.substr(path, cut["n"], F.lit(1)) == "/")),
    )
    return F.transform(usable, lambda cut: F.substr(path, F.lit(1), cut["n"]))


def judge_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row of ``urls``.

    ``rules`` has ``host, path, verdict``. Pass only the columns of ``urls``
    to carry along: rows are grouped by all of them.
    """
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL")
    # Bounded by the longest rule, not by the number of rules.
    cuts = [
        (row["n"], row["slash"])
        for row in rules.groupBy(F.length("path").alias("n"))
        .agg(F.min(F.col("path").endswith("/")).alias("slash"))
        .orderBy("n")
        .collect()
    ]
    most_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0]
    results = {"host", "path", "rule", "verdict"}
    carried = [F.col("row")[name].alias(name) for name in urls.columns if name not in results]
    row = F.struct(*[F.col(name) for name in urls.columns])
    if not cuts:
        return urls.select(row.alias("row")).select(
            *carried,
            url_host(F.col("row")[url_column]).alias("host"),
            url_path(F.col("row")[url_column]).alias("path"),
            F.lit(None).cast("string").alias("rule"),
            F.lit(default).alias("verdict"),
        )

    counted = urls.groupBy(row.alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    parts = counted.select(
        "row", "copies", url_host(F.col("row")[url_column]).alias("host"), url_path(F.col("row")[url_column]).alias("path")
    )
    expressions = F.flatten(
        F.transform(
            _host_suffixes(F.col("host"), most_labels),
            lambda suffix: F.transform(_path_prefixes(F.col("path"), cuts), lambda prefix: F.concat(suffix, prefix)),
        )
    )
    wanted = parts.select("*", F.explode_outer(expressions).alias("expression")).withColumn(
        "digest", F.sha2(F.col("expression"), 256)
    )
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict")
    ).withColumn("rule_digest", F.sha2(F.col("rule"), 256))
    same = (F.substring("digest", 1, SHORT_DIGITS) == F.substring("rule_digest", 1, SHORT_DIGITS)) & (
        F.col("digest") == F.col("rule_digest")
    )
    best = F.max(
        F.when(
            F.col("rule").isNotNull(),
            F.struct(F.length("rule").alias("length"), F.col("rule"), F.col("rule_verdict").alias("verdict")),
        )
    )
    return (
        wanted.join(listed, same, "left")
        .groupBy("row", "copies", "host", "path")
        .agg(best.alias("best"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select(
            *carried,
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce(F.col("best.verdict"), F.lit(default)).alias("verdict"),
        )
    )
