"""Judging URLs by rules and by a list of unwanted domains.

The list is held as a cascade of Bloom filters. The first filter encodes the
hosts under listed domains. Other hosts of the corpus that it wrongly accepts go into a
second filter, listed ones that this one wrongly accepts into a third, and
so on until no error is left. For every host of the corpus the cascade then
answers exactly, and it travels inside the query's plan: no row of the corpus is
joined or shuffled to be judged. It takes a byte or two for each listed host.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm.bloom import key_filter
from moodtide.llm.corpus import stored, table

# (verdict, rule): a rule fits its host with all subdomains, from its path on.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
# A domain with one of these words in its name is put on the list.
UNWANTED_WORDS = ["adult", "ads", "bets", "casino", "pills", "porn", "spam"]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a URL; both empty if it has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """A struct of the longest fitting rule and its verdict, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{domain}")) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def domains(host: Column) -> Column:
    """The host and its parent domains: ``a.b.c``, ``b.c``, ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def build_cascade(listed: DataFrame, others: DataFrame) -> Column:
    """Whether ``host`` is one of ``listed``, exact for all hosts of both tables."""
    tests: list[Column] = []
    keys, rest = listed, others
    while n := keys.count():
        tests.append(key_filter(keys, n, seed=len(tests)))
        keys, rest = stored(rest.filter(tests[-1]), "url-errors"), keys
    return reduce(lambda wrong, test: test & ~wrong, reversed(tests), F.lit(False))


def mark_listed(pages: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``pages`` (with a column ``host``) and ``listed``: whether the host or a
    parent domain is in the column ``domain`` of ``unwanted``."""
    hosts = stored(pages.select("host").distinct(), "url-hosts")
    found = hosts.select("host", F.explode(domains(F.col("host"))).alias("domain")).join(unwanted, "domain", "left_semi")
    listed = stored(found.select("host").distinct(), "url-listed")
    return pages.withColumn("listed", build_cascade(listed, hosts.join(listed, "host", "left_anti")))


def unwanted_domains(hosts: DataFrame, words: list[str]) -> DataFrame:
    """Each domain above a host whose own label has one of the words as a part."""
    own = F.split(F.substring_index("domain", ".", 1), "-")
    return (
        hosts.select(F.explode(domains(F.col("host"))).alias("domain"))
        .distinct()
        .filter(F.arrays_overlap(own, F.array(*map(F.lit, words))))
    )


def judge_urls(
    pages: DataFrame, unwanted: DataFrame | None = None, rules: list[tuple[str, str]] = RULES
) -> DataFrame:
    """``page_id, host, path, rule, verdict, listed`` for every row of ``pages``.

    The longest fitting rule decides. Without one, hosts under a domain in
    ``unwanted`` are blocked, all others allowed. Without ``unwanted``, the list
    is made of the corpus's own domains with an unwanted word in their name.
    Null and malformed URLs have an empty host and path, no rule, and are allowed.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    if unwanted is None:
        unwanted = unwanted_domains(parts.select("host").distinct(), UNWANTED_WORDS)
    rule = rule_for(F.col("host"), F.col("path"), rules)
    otherwise = F.when(F.col("listed"), "block").otherwise("allow")
    return (
        mark_listed(parts, unwanted)
        .withColumn("r", rule)
        .select("page_id", "host", "path", "r.rule", F.coalesce("r.verdict", otherwise).alias("verdict"), "listed")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(table(spark, data_dir, "pages"))
