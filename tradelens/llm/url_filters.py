"""Allow and block rules for URLs, by host and path prefix.

A rule ``example.net/en/`` covers all subdomains of its host and every path that starts with
``/en/``. Hosts are written label by label from the right, so a rule's URLs form one interval of the
sorted keys, and the intervals of a host are nested or apart. A sweep over the sorted keys of rules and
URLs opens and closes rules like brackets; the innermost open one is the longest that fits.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import ascii_lower

#: Distinct URLs per sweep; a host with more is swept in several shares, each with all rules of the host.
SWEEP_URLS = 4096


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the path, query, fragment or end, with A-Z lower-cased."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query, the fragment or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """``(rule, verdict)`` rows from a mapping such as ``{"example.net/en/": "allow"}``."""
    rows = [F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in rules.items()]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for the distinct ``urls(host, path)`` that a rule covers."""
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("verdict")).select(
        "rule", "verdict", _reversed(ascii_lower(F.substring_index("rule", "/", 1))).alias("site"),
        F.regexp_extract("rule", r"(?s:/.*)", 0).alias("start"),
    )
    # Every rule host that ends a URL's host is a site that the URL belongs to.
    most_labels = rules.agg(F.max(F.size(F.split("site", r"\.")))).first()[0] or 0
    labels = F.reverse(F.split("host", r"\."))
    sites = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, most_labels)))),
        lambda n: F.array_join(F.slice(labels, 1, n), "."),
    )
    seen = urls.select("host", "path", F.explode(sites).alias("site"))
    owned = seen.join(rules.groupBy("site").agg(F.count("*").alias("rules")), "site")
    shares = owned.groupBy("site", "rules").agg(
        F.ceil(F.count("*") / F.greatest(F.lit(SWEEP_URLS), 4 * F.col("rules"))).cast("int").alias("shares")
    ).select("site", "shares")

    key = F.encode(F.concat("site", "start"), "utf-8")
    fields = ["site", "share", "key", "opens", "host", "path", "found"]
    found = F.struct(
        F.length("rule").alias("size"), F.length("site").alias("site_size"), F.col("rule"), F.col("verdict")
    )
    placed = rules.join(shares, "site").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    begin = placed.withColumns({"key": key, "opens": F.lit(1), "found": found})
    # No UTF-8 text holds the byte FF, so it closes a rule after every path that starts like it.
    end = placed.withColumns({"key": F.concat(key, F.lit(b"\xff")), "opens": F.lit(-1), "found": F.lit(None)})
    brackets = begin.unionByName(end).withColumns({"host": F.lit(None), "path": F.lit(None)})
    probes = owned.join(shares, "site").withColumns({
        "share": F.pmod(F.xxhash64("host", "path"), "shares").cast("int"),
        "key": F.encode(F.concat("site", "path"), "utf-8"), "opens": F.lit(0), "found": F.lit(None),
    })
    events = brackets.select(fields).union(probes.select(fields))
    order = [F.col("key"), F.col("opens").desc()]
    sweep = Window.partitionBy("site", "share").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("site", "share", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("depth", F.sum("opens").over(sweep))
    events = events.withColumn("innermost", F.last("found", ignorenulls=True).over(level))
    best = events.where("opens = 0 AND depth > 0").groupBy("host", "path").agg(F.max("innermost").alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest covering rule decides; of equally long ones, the one with the longer host. A URL that no
    rule covers has a null rule and the ``default`` verdict. Null URLs and those without ``://`` have an
    empty host and path. A rule listed twice keeps its alphabetically first verdict. Repeated rows each get
    a row; other columns are ignored.
    """
    url = F.col(url_col).cast("string")
    judged = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    found = longest_rules(judged.select("host", "path").distinct(), rules)
    return judged.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
