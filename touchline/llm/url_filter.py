"""Judging page addresses by rules and by a list of blocked pages.

Rules name a host and the start of a path.  Addresses that no rule fits are
looked up in the list: a blocked Bloom filter, in which all bits of an address
lie in one 64-byte block, passes the few that may be listed, and only those
are joined with the list to remove the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bloom import may_be_in
from touchline.llm.shared import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, ``www.``, default port, fragment, tracking parameters or last slash; null without ``://``."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]*|ref|fbclid|gclid)(=|$)")))
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), ":(80|443)$", "")
    return F.when(F.contains(url, F.lit("://")), F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def rule_column(host: Column, path: Column, rules: list[tuple[str, str]], outcome: bool) -> Column:
    """Of the longest fitting ``(verdict, "host/path")`` rule, the verdict (``outcome``) or the rule; else null."""
    made = F.lit(None).cast("string")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        made = F.when(fits, verdict if outcome else rule).otherwise(made)
    return made


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    ``listed`` holds blocked addresses in column ``url``.  The longest fitting
    rule decides; without one, listed pages are blocked and others allowed.  An address
    that is null or has no ``://`` has an empty host and path, fits no rule and is never listed.
    """
    keys = stored(listed.select(canonical(F.col("url")).alias("key")).where("key is not null").distinct(), "listed-urls")
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("key"))
    judged = judged.withColumns({"rule": rule_column(F.col("host"), F.col("path"), rules, False), "verdict": rule_column(F.col("host"), F.col("path"), rules, True)})
    judged = judged.withColumn("possible", F.col("key").isNotNull() & may_be_in(keys, "key"))
    hits = judged.where("possible").join(keys.select("key", F.lit(True).alias("listed")), "key", "left")
    both = hits.unionByName(judged.where("not possible").withColumn("listed", F.lit(False)))
    listed_too = F.coalesce("listed", F.lit(False))
    return both.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(listed_too, "block").otherwise("allow")).alias("verdict"), listed_too.alias("listed"))
