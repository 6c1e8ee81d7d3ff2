"""Allow and block rules for URLs by host and path prefix, as a sorted sweep.

A rule covers its host, all subdomains, and every path that starts with the
rule's path.  Hosts are written backwards, top domain first, and the path
follows; a rule then covers one interval of keys, and the intervals of two
rules are either nested or apart.  A URL has one key for each domain that
encloses its host, so ``a.example.org/fr/x`` meets rules of ``org``,
``example.org`` and ``a.example.org``.

The sweep goes through keys and interval borders in order.  At a border, the
rule on top of the stack of active rules changes: a rule's start pushes it, its
end uncovers the rule around it.  Each border row carries the top it leaves
behind, so a URL's rule is the one of the last border before its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigmanet.llm.tables import table

#: host, path, verdict
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

#: Sorts after every character of a URL, so ``prefix + END`` closes the prefix's interval.
END = "\U0010ffff"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Labels from the top domain down, each after a separator below all characters of a URL, then the path."""
    return F.concat(F.array_join(labels, "\x01"), F.lit("\x02"), path)


def _borders(rules: DataFrame) -> DataFrame:
    """Interval borders (key, after, top): ``top`` is the innermost active rule after the border, or null."""
    keyed = rules.select(_key(_reversed_labels(F.col("host")), F.col("path")).alias("key"),
                         F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                                  F.concat("host", "path").alias("rule"), "verdict").alias("own"))
    keyed = keyed.groupBy("key").agg(F.max("own").alias("own"))
    inner = keyed.select(F.col("key").alias("inner"), F.explode(F.expr(
        "transform(sequence(locate('\x02', key), length(key)), n -> substring(key, 1, n))")).alias("key")).where("key != inner")
    around = inner.join(keyed, "key").groupBy(F.col("inner").alias("key")).agg(F.max_by("own", F.length("key")).alias("outer"))
    nested = keyed.join(around, "key", "left")
    starts = nested.select("key", F.lit(0).alias("kind"), F.length("key").alias("tie"), F.col("own").alias("top"))
    ends = nested.select(F.concat("key", F.lit(END)).alias("key"), F.lit(0).alias("kind"), (-F.length("key")).alias("tie"), F.col("outer").alias("top"))
    return starts.union(ends)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", slices: int | None = None) -> DataFrame:
    """``pages`` with host, path, rule (host and path of the longest rule that fits, or null) and verdict.

    ``rules`` has host, path and verdict (allow or block).  The longest rule is
    the one with most characters, then the one with the longer host; of rules
    with the same host and path, block wins.  A URL that no rule fits, null or
    without ``://`` gets ``default``.  Every row is kept, repeated ones too;
    columns of ``pages`` named like a result are replaced.

    Each distinct URL is judged once.  URLs are dealt to ``slices`` (default:
    ``spark.sql.shuffle.partitions``) by a hash, and each slice sweeps its URLs
    with all borders, so a host with most of the rows loads all tasks evenly.
    """
    spark = pages.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.drop(*{"host", "path", "rule", "verdict"} - {url})
    urls = pages.select(F.col(url).alias("url")).where("url is not null").distinct()
    parts = urls.select("url", F.pmod(F.xxhash64("url"), F.lit(slices)).alias("slice"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = parts.where("host != ''").select("slice", "url", "path", F.posexplode(_reversed_labels(F.col("host"))).alias("n", "label"),
                                            _reversed_labels(F.col("host")).alias("labels"))
    keys = keys.select("slice", _key(F.slice("labels", 1, F.col("n") + 1), F.col("path")).alias("key"), F.lit(1).alias("kind"), F.lit(0).alias("tie"), "url")
    borders = _borders(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).withColumn("slice", F.col("slice").cast("long"))
    # a null top must not be skipped when it uncovers no rule, so it travels inside a struct
    events = keys.withColumn("at", F.lit(None)).unionByName(borders.withColumn("at", F.struct("top")).drop("top"), allowMissingColumns=True)
    sweep = Window.partitionBy("slice").orderBy("key", "kind", "tie").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("top", F.last("at", ignorenulls=True).over(sweep)["top"]).where("kind = 1 and top is not null")
    best = found.groupBy("url").agg(F.max("top").alias("top")).select(F.col("url").alias(url), F.col("top.rule").alias("rule"), F.col("top.verdict").alias("verdict"))
    judged = pages.join(best, url, "left")
    return judged.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "verdict": F.coalesce("verdict", F.lit(default))})


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
