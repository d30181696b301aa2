"""Judging URLs by host and path rules, and by a list of addresses behind a blocked Bloom filter.

The listed addresses set bits in a filter of 256-bit blocks; an address has all its bits in one block, so
that one lookup tells whether it may be listed. The filter has a size limit, which makes it safe to send
to every executor: a list too long for it only lets more addresses pass. All that pass are joined with
the list itself, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.llm.common import keep

#: (verdict, host and path); the longest rule that fits wins.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: 8 MB: 32 bytes of bits in each of these blocks.
MAX_BLOCKS = 1 << 18
BITS_PER_URL = 16
_WORDS = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: str | Column, part: int) -> Column:
    """Host (1, in lower case) or path (2) of a URL; both empty for null and for text without '://'."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://([^/?#]*)([^?#]*)", part)
    return F.translate(found, _UPPER, _LOWER) if part == 1 else found


def canonical_url(url: str | Column) -> Column:
    """One form for the spellings of an address: no scheme, www., fragment, tracking parameter or closing slash."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^[^?#]*\\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]*|ref|fbclid|gclid)(=|$)")))
    address = F.concat(F.regexp_replace(url_part(url, 1), "^www\\.", ""), F.regexp_replace(url_part(url, 2), "/+$", ""))
    return F.when(F.size(kept) > 0, F.concat(address, F.lit("?"), F.array_join(kept, "&"))).otherwise(address)


def fitting_rule(host: str, path: str, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule for the host or a parent domain of it whose path begins the URL's, and its verdict; else null."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = text.partition("/")
        fits = F.endswith(F.concat(F.lit("."), F.col(host)), F.lit(f".{rule_host}")) & F.startswith(F.col(path), F.lit(slash + rule_path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _bits(address: str, blocks: int) -> list[Column]:
    """The block of an address, and its bit in each of the block's words."""
    spread = F.xxhash64(F.lit("bits"), address)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), (F.shiftrightunsigned(spread, 6 * i) % 64).cast("int")) for i in range(_WORDS)]
    return [F.pmod(F.xxhash64(F.lit("block"), address), F.lit(blocks)).alias("block"), *(b.alias(f"bits{i}") for i, b in enumerate(bits))]


def bloom_filter(listed: DataFrame, max_blocks: int = MAX_BLOCKS) -> tuple[DataFrame, int]:
    """The filter of `listed` (address): a row of bits per block in use, and the number of blocks."""
    blocks = min(max_blocks, listed.count() * BITS_PER_URL // (64 * _WORDS) + 1)
    rows = listed.select(*_bits("address", blocks)).groupBy("block")
    return rows.agg(*(F.bit_or(f"bits{i}").alias(f"set{i}") for i in range(_WORDS))), blocks


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Whether to keep each of `pages` (page_id, url): page_id, host, path, rule and verdict, one row per row.

    A fitting rule decides; without one, a URL is blocked if its canonical form is that of a URL in
    `listed` (url), and allowed if not. Null URLs, and text without '://', have an empty host and path,
    fit no rule, match no listed URL and are allowed. An empty list blocks nothing.
    """
    listed = keep(listed.select(canonical_url("url").alias("address")).filter("address <> ''").distinct(), "listed_urls")
    bits, blocks = bloom_filter(listed)
    urls = pages.select("page_id", "url").withColumns({"host": url_part("url", 1), "path": url_part("url", 2)})
    rule, says = fitting_rule("host", "path", rules)
    urls = urls.withColumns({"rule": rule, "verdict": says, "address": canonical_url("url")}).drop("url")
    urls = urls.select("*", *_bits("address", blocks)).join(F.broadcast(bits), "block", "left")
    passes = F.lit(True)
    for i in range(_WORDS):
        passes &= F.col(f"set{i}").bitwiseAND(F.col(f"bits{i}")) != 0
    urls = keep(urls.select("page_id", "host", "path", "rule", "verdict", "address",
                            (F.col("rule").isNull() & F.coalesce(passes, F.lit(False))).alias("may_be_listed")), "urls")
    possible = urls.filter("may_be_listed")
    hits = keep(possible.select("address").distinct().join(listed, "address", "left_semi"), "urls_listed")
    sure = urls.filter("not may_be_listed").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))
    checked = possible.join(hits.withColumn("hit", F.lit("block")), "address", "left").withColumn("verdict", F.coalesce("hit", F.lit("allow"))).drop("hit")
    columns = ["page_id", "host", "path", "rule", "verdict"]
    return sure.select(columns).unionByName(checked.select(columns))
