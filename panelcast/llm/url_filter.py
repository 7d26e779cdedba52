"""URL rules looked up in a cascade of Bloom filters.

Which listed rules fit a URL is a question of set membership: a rule is a host and the start of
a path, and a URL offers one key for each shape (labels in the host, length of the path) that
the list has. Every URL key of the corpus is known beforehand, so a cascade answers exactly
(Larisch et al., "CRLite", 2017): the first filter holds the listed keys, the second the
corpus's keys that the first accepts wrongly, the third the listed keys that the second
accepts, and so on until none is wrong. The filters are a few bits per listed key and travel
inside the query, which then needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both empty without a ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, UPPER, LOWER),
        "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })


@dataclass(frozen=True)
class BloomFilter:
    """``words``: the bits, 64 to a number; ``hashes``: bits per key; ``level`` seeds the hash."""

    words: list[int]
    hashes: int
    level: int

    @staticmethod
    def _bits(key: Column, level: int, hashes: int, words: int) -> list[Column]:
        first, second = F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)
        return [F.pmod(F.shiftright(first, 1) + i * F.shiftright(second, 8), F.lit(64 * words)) for i in range(hashes)]

    @classmethod
    def of(cls, keys: DataFrame, count: int, rate: float, level: int) -> BloomFilter:
        """A filter over the column ``key`` of about ``count`` rows that accepts others at ``rate``."""
        hashes = max(1, round(-math.log2(rate)))
        words = max(1, math.ceil(count * hashes / math.log(2) / 64))
        bit = F.explode(F.array(*cls._bits(F.col("key"), level, hashes, words))).alias("bit")
        set_bits = (
            keys.select(bit)
            .groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
        )
        held = [0] * words
        for word, bits in set_bits.collect():
            held[word] = bits
        return cls(held, hashes, level)

    def accepts(self, key: Column) -> Column:
        held = F.lit(self.words)
        found = F.lit(True)
        for bit in self._bits(key, self.level, self.hashes, len(self.words)):
            word = F.get(held, F.floor(bit / 64).cast("int"))
            found = found & (F.call_function("getbit", word, (bit % 64).cast("int")) == 1)
        return found


def cascade(listed: list[str], universe: DataFrame, size: int) -> list[BloomFilter]:
    """Filters that together tell ``listed`` keys from all others in ``universe`` (key), without error.

    ``size`` is about how many keys the universe has; it sets the first filter's error rate so
    that about as many keys are wrongly accepted as are listed. The universe is read once.
    """
    if not listed:
        return []
    spark = universe.sparkSession
    inside = spark.range(1).select(F.explode(F.lit(listed)).alias("key"))
    levels = [BloomFilter.of(inside, len(listed), min(0.5, len(listed) / max(1, size)), 1)]
    outside = stored(
        universe.filter(levels[0].accepts(F.col("key"))).distinct().join(F.broadcast(inside), "key", "left_anti"), "url-keys"
    )
    wrong, right = outside, inside
    while count := wrong.count():
        levels.append(BloomFilter.of(wrong, count, 0.5 if len(levels) > 1 else 0.25, len(levels) + 1))
        wrong, right = right.filter(levels[-1].accepts(F.col("key"))), wrong
    return levels


def listed_in(levels: list[BloomFilter], key: Column) -> Column:
    """Whether ``key``, one of the cascade's universe, is listed: it passes an odd number of filters."""
    verdict = F.lit(len(levels) % 2 == 1)
    for i, level in reversed(list(enumerate(levels))):
        verdict = F.when(~level.accepts(key), F.lit(i % 2 == 1)).otherwise(verdict)
    return verdict


def judged(pages: DataFrame, blocked: list[str], allowed: list[str], url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, ``rule`` (the longest that fits, else null) and ``verdict``.

    Rules read ``host/start-of-path``; they fit their host and its subdomains. A URL that no
    rule fits is allowed, as is a missing one. Columns of ``pages`` with these names are replaced.
    """
    rules = sorted({*blocked, *allowed})
    shapes = sorted({(rule.partition("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules})
    rows = with_host_and_path(pages, url_col)
    keys = [
        F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes
    ]
    if not keys:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    universe = rows.select(F.explode(F.array(*keys)).alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]
    lists = {name: cascade(sorted(set(part)), universe, size) for name, part in (("block", blocked), ("allow", allowed))}
    found = [
        F.when(listed_in(levels, key), F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(name).alias("verdict")))
        for key in keys
        for name, levels in lists.items()
        if levels
    ]
    best = rows.withColumn("_best", F.array_max(F.array(*found)))
    return best.withColumns({
        "rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit("allow"))
    }).drop("_best")
