"""Judge urls by allow and block rules on host and path prefixes.

With a host's labels reversed (``www.example.org`` becomes ``org.example.www.``) a rule's host is a
prefix of its subdomains, and the keys that begin with a prefix form one interval of all sorted
keys. Intervals of different prefixes are nested or disjoint. Keys and prefixes are sorted
together across tasks; each prefix brings the stack of those that enclose it, itself included.
The sweep hands the last stack to the keys that follow, and the last one of every task to the next
tasks. Of that stack, exactly the prefixes that the key begins with enclose it.

A first sweep finds the rules' hosts above each url's host, a second one the rules of these
hosts whose path begins the url's path. The longest decides. A host with very many rules thus
costs a url no more than the rules that enclose it.

Only built-in column functions are used. A host with very many urls spreads over several
tasks, since the sort goes on by url id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.llm.tables import read
from riskscope.session import stored

#: An example policy: (host, path prefix, verdict).
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The lower-case text between the first ``://`` and the path; empty without a ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1),
                       _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def _labels_from_top(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _host_borders(rules: DataFrame) -> DataFrame:
    """(key, stack): the reversed host of every rule, and the rules' hosts that enclose it."""
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("above"))
    return (above.join(hosts.withColumnRenamed("host", "above"), "above")
            .groupBy(_labels_from_top(F.col("host")).alias("key"))
            .agg(F.collect_set(_labels_from_top(F.col("above"))).alias("stack")))


def _rule_borders(rules: DataFrame) -> DataFrame:
    """(key, stack): the reversed host and path of every rule, and its host's rules that enclose it."""
    own = F.struct((F.length("host") + F.length("path")).alias("length"),
                   F.length("host").alias("in_host"), F.concat("host", "path").alias("rule"), "verdict",
                   F.concat(_labels_from_top(F.col("host")), "path").alias("prefix"))
    starts = rules.select("host", "path").distinct().select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.left(F.col("path"), n))).alias("start"))
    return (starts.join(rules.select("host", F.col("path").alias("start"), own.alias("own")), ["host", "start"])
            .groupBy(F.concat(_labels_from_top(F.col("host")), "path").alias("key"))
            .agg(F.collect_set("own").alias("stack")))


def _swept(urls: DataFrame, borders: DataFrame, name: str) -> DataFrame:
    """``urls`` (key, page_id, path, ...) with ``stack``, that of the last border up to the key, and
    ``at``, which tells rows apart."""
    events = borders.withColumn("is_url", F.lit(0)).unionByName(
        urls.withColumn("is_url", F.lit(1)), allowMissingColumns=True)
    order = ["key", "is_url", "page_id", "path"]
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    swept = stored(events.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                   .withColumn("task", F.spark_partition_id())
                   .withColumn("at", F.monotonically_increasing_id()), name)
    last = F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("at")))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = (swept.groupBy("task").agg(last.alias("stack"))
               .select("task", F.last("stack", ignorenulls=True).over(before).alias("carried")))
    so_far = Window.partitionBy("task").orderBy("at")
    return (swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far))
            .where("is_url = 1").join(F.broadcast(carried), "task")  # a row per task
            .withColumn("stack", F.coalesce("stack", "carried")).drop("task", "is_url", "carried"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, ...).

    ``rules`` has host, path and verdict; rules with a NULL in them are ignored, and so are paths
    that no url has, since they don't begin with a slash. Of two rules of equal length the one with
    the longer host decides. A url without a rule, a NULL one included, gets a NULL rule and the
    verdict ``otherwise``. Repeated rows stay.
    """
    rules = (rules.select(F.lower("host").alias("host"), "path", "verdict").dropna()
             .where("path = '' or startswith(path, '/')"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"),
                        path_of(F.col("url")).alias("path"))
    by_host = _swept(urls.withColumn("key", _labels_from_top(F.col("host"))),
                     _host_borders(rules), "url-hosts")
    above = F.filter("stack", lambda host: F.startswith(F.col("key"), host))
    by_path = _swept(by_host.select("page_id", "host", "path", F.col("at").alias("url_row"),
                                    F.explode_outer(above).alias("above"))
                     .withColumn("key", F.concat("above", "path")).drop("above"),
                     _rule_borders(rules), "url-paths")
    fitting = F.filter("stack", lambda rule: F.startswith(F.col("key"), rule["prefix"]))
    return (by_path.withColumn("best", F.array_max(fitting)).groupBy("url_row")
            .agg(F.max("best").alias("best"), *[F.any_value(c).alias(c) for c in ("page_id", "host", "path")])
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def judged_pages(spark: SparkSession, source_dir: str,
                 rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """The verdict on every page's url under a list of rules."""
    return judge_urls(read(spark, source_dir, "pages"),
                      spark.createDataFrame(list(rules), "host string, path string, verdict string"))
