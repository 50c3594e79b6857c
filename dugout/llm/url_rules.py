"""Judge URLs by allow and block rules held in a cascade of Bloom filters.

The cascade answers exactly for every key that the corpus can ask for.  Its first filter holds
the listed keys; the second holds the corpus's keys that pass the first by chance; the third the
listed keys that pass the second, and so on until nothing passes by chance.  A key's answer is the
parity of the first filter that it fails.  Filters are constants inside column expressions, so pages
are judged where they are read, without a join or a shuffle.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: With 32 bits and 12 hashes a key, about one foreign key in a million passes a filter.
BITS, HASHES = 32, 12


class Rule(NamedTuple):
    """Applies to a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Every text ``host suffix + path prefix`` that a rule could have for this URL, longest first.

    Only numbers of host labels and path lengths that occur among the rules are tried.
    """
    labels = F.split(host, r"\.", -1)
    keys = [F.when((F.size(labels) >= depth) & (F.length(path) >= length) & (host != ""),
                   F.concat(F.substring_index(host, ".", -depth), F.substring(path, 1, length)))
            for depth, length in sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})]
    found = F.array_distinct(F.array_compact(F.array(*keys)))
    return F.transform(F.reverse(F.array_sort(F.transform(
        found, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))), lambda x: x["key"])


def _positions(key: Column, level: int, size: int, hashes: int) -> list[Column]:
    one, two = F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))
    return [F.pmod(one.bitwiseXOR(F.shiftleft(two, k) + k), F.lit(size)) for k in range(hashes)]


class Filter(NamedTuple):
    """Bits of one Bloom filter as 64-bit words."""

    level: int
    words: tuple[int, ...]
    hashes: int

    def has(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hit = F.lit(True)
        for at in _positions(key, self.level, 64 * len(self.words), self.hashes):
            hit &= F.bit_get(F.get(words, F.shiftright(at, 6).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1
        return hit


def bloom_filter(keys: DataFrame, level: int, bits: int = BITS, hashes: int = HASHES) -> Filter | None:
    """Filter over the column ``key``; only its words reach the driver. None without keys."""
    count = keys.count()
    if not count:
        return None
    size = -(-count * bits // 64)
    at = F.explode(F.array(*_positions(F.col("key"), level, 64 * size, hashes)))
    rows = (keys.select(at.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("at", F.lit(64)).cast("int"))).alias("bits")))
    words = [0] * size
    for word, value in rows.collect():
        words[word] = value
    return Filter(level, tuple(words), hashes)


def cascade(listed: DataFrame, universe: DataFrame, bits: int = BITS, hashes: int = HASHES) -> list[Filter]:
    """Filters that tell the ``key`` rows of ``listed`` from all others of ``universe``.

    Each level halves the question: what must be told apart is only what passed so far.
    """
    inside, outside = listed.select("key").distinct(), universe.select("key")
    outside = outside.join(inside, "key", "left_anti")
    filters: list[Filter] = []
    while made := bloom_filter(inside, len(filters), bits, hashes):
        filters.append(made)
        inside, outside = outside.where(made.has(F.col("key"))).distinct(), inside
    return filters


def member(filters: list[Filter], key: Column) -> Column:
    """Whether a key of the universe is listed: the parity of the first filter it fails."""
    answer = F.lit(len(filters) % 2 == 1)
    for made in reversed(filters):
        answer = F.when(~made.has(key), F.lit(made.level % 2 == 1)).otherwise(answer)
    return answer


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, default: str = "allow", url_column: str = "url",
               bits: int = BITS, hashes: int = HASHES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``; columns of those names are replaced.

    The longest rule that applies decides and is named by host and path.  URLs without one,
    nulls and texts without ``://`` have a null rule and get ``default``.
    """
    spark, url = pages.sparkSession, F.col(url_column)
    parts = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = rule_keys(F.col("host"), F.col("path"), rules)
    universe = parts.select(F.explode(keys).alias("key"))
    listed = {v: spark.createDataFrame([(r.host + r.path,) for r in rules if r.verdict == v], "key string")
              for v in sorted({r.verdict for r in rules})}
    held = {v: cascade(some, universe, bits, hashes) for v, some in listed.items()}

    def any_list(key: Column) -> Column:
        found = F.lit(False)
        for filters in held.values():
            found |= member(filters, key)
        return found

    verdict = F.lit(default)
    for name, filters in held.items():
        verdict = F.when(F.col("rule").isNotNull() & member(filters, F.col("rule")), name).otherwise(verdict)
    return parts.withColumn("rule", F.get(F.filter(keys, any_list), F.lit(0))).withColumn("verdict", verdict)


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """Verdict for the URL of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
