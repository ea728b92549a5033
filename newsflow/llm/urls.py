"""URL verdicts: rules for hosts and paths first, then a list of blocked URLs.

The list may be long. A blocked Bloom filter of its canonical URLs has a fixed size, so it can be sent to
every task; only URLs that may be listed reach the join with the list itself, which decides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict for hosts (with all subdomains) and the starts of their paths; the longest that fits decides.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BLOCKS = 1 << 17  # of 64 bits each: a megabyte of bits, some 800,000 URLs at one false hit in a hundred
BITS = 5  # that a URL sets in its block
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for URLs that lead to the same page: no scheme, ``www.``, default port, fragment, closing
    slash or parameters that only track visits. Null without ``://``."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"^((utm_[a-z]+|ref|fbclid|gclid)(=|$)|$)"))
    return F.when(F.instr(url, "://") > 0, F.concat(
        host, F.regexp_replace(path_of(url), "/+$", ""),
        F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise("")))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, rule).otherwise(out)
    return out


def bloom_place(url: Column) -> tuple[Column, Column]:
    """The block of a canonical URL and the bits that it sets there."""
    place, bits = F.xxhash64(url), F.xxhash64(url, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        shift = F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), shift))
    return F.pmod(place, F.lit(BLOCKS)).cast("int"), mask


def judge_urls(pages: DataFrame, listed: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with host, path, rule (the longest that fits, or null), listed (whether the canonical URL is
    on the list) and verdict in place of what such columns held.

    The rule's verdict holds; without one, a listed URL is blocked and any other allowed. ``listed`` has a
    column url; its nulls, repeats and other spellings of a URL do no harm."""
    own = ["host", "path", "rule", "listed", "verdict"]
    pages = pages.drop(*own, "_canonical", "_block", "_bits", "_mask").withColumns({
        "host": host_of(F.col("url")), "path": path_of(F.col("url")), "_canonical": canonical(F.col("url"))})
    pages = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    exact = listed.select(canonical(F.col("url")).alias("_canonical")).filter("_canonical is not null").distinct()
    block, mask = bloom_place(F.col("_canonical"))
    bloom = exact.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_bits"))  # BLOCKS rows at most
    probed = pages.withColumns({"_block": block, "_mask": mask}).join(F.broadcast(bloom), "_block", "left")
    possible = F.coalesce(F.col("_bits").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False)) & F.col("rule").isNull()
    # URLs that can't be listed join on null: they match nothing and are not shuffled to one place by it
    probed = probed.withColumn("_canonical", F.when(possible, F.col("_canonical")))
    open_ = probed.filter("_canonical is not null").join(exact.withColumn("listed", F.lit(True)).hint("shuffle_hash"), "_canonical", "left")
    closed = probed.filter("_canonical is null").withColumn("listed", F.lit(False))
    verdict = F.coalesce(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")],
                         F.when(F.col("listed"), "block").otherwise("allow"))
    return (closed.unionByName(open_.withColumn("listed", F.coalesce("listed", F.lit(False))))
            .withColumn("verdict", verdict).drop("_canonical", "_block", "_bits", "_mask"))
