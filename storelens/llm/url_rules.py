"""Allowing and blocking pages by host and path rules, as a sort-merge range join.

A host becomes a key of reversed labels (``www.example.com`` -> ``com|example|www|``), so all
hosts under a domain form one interval of the sorted keys and the intervals of rules nest.
Rules and URLs are range-partitioned by key together. One sorted sweep per partition keeps the
stack of rules whose host intervals were opened last; each URL needs comparing only with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import materialise

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Ends each label of a key; it sorts before any printable character.
_END = "\x01"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels, last one first, each closed by a separator."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END)))


def _stacks(rules: DataFrame) -> DataFrame:
    """Per distinct rule host, its key and every rule of that host or of a domain around it."""
    rules = rules.dropna(subset=["host", "path"]).select(
        host_key(F.translate("host", _UPPER, _LOWER)).alias("key"),
        F.concat("host", "path").alias("rule"), "path", "verdict",
    )
    at_host = rules.groupBy("key").agg(
        F.collect_set(F.struct(F.length("rule").alias("size"), F.length("key").alias("depth"), "verdict", "rule", "key", "path")).alias("own")
    )
    around = at_host.select("key", F.split("key", _END).alias("labels")).select(
        "key",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("labels") - 1),
                lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice("labels", 1, n), _END), F.lit(_END))),
            )
        ).alias("outer"),
    )
    return (
        around.join(at_host.withColumnRenamed("key", "outer"), "outer")
        .groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"))
    )


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` from their ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    when the URL's path starts with the rule's path. The longest fitting rule (host and path
    together, then the longer host) wins; of equal ones, ``block``. Without one ``rule`` is
    null and ``verdict`` is ``default``. A null URL, or one without ``://``, has an empty host
    and path, which only rules with an empty host can fit. Page columns named like an added one
    are replaced; all others pass through. Rules with a null host or path are ignored.

    A third of all pages may share a host or even a URL: rows are ranged by key and row number,
    so such a group spreads over many partitions.
    """
    host, path = host_and_path(F.col("url"))
    row = F.struct(*[F.col(c) for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")])
    urls = pages.select(row.alias("row"), host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    urls = urls.withColumn("number", F.monotonically_increasing_id())
    opened = _stacks(rules).withColumn("number", F.lit(-1).cast("bigint"))
    both = urls.unionByName(opened, allowMissingColumns=True)
    ranged = materialise(both.repartitionByRange("key", "number").withColumn("part", F.spark_partition_id()), "url-sweep")

    # What is open where a partition begins: the last stack opened in any partition before it.
    # This has one row per partition.
    borders = ranged.groupBy("part").agg(F.max_by("stack", F.when(F.col("number") == -1, F.col("key"))).alias("last"))
    borders = borders.select("part", F.last("last", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    sweep = Window.partitionBy("part").orderBy("key", "number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("number >= 0").join(F.broadcast(borders), "part")
    fitting = F.filter(
        F.coalesce("stack", "before"), lambda r: F.col("key").startswith(r["key"]) & F.col("path").startswith(r["path"])
    )
    best = swept.withColumn("best", F.array_max(fitting))
    return best.select(
        "row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
