"""Judging URLs by lists of hosts and paths, without joining URLs and lists.

The rules are held in a cascade of Bloom filters. The first level holds the
listed keys; the second those keys of the collection that the first takes for
listed by mistake; the third the listed keys that the second takes for such a
mistake, and so on until a level makes none. Asked about any key of the
collection, the cascade is never wrong, though it takes only a few bits per rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.config import materialize
from cellpulse.llm.text import mix

BLOCK, ALLOW = "block", "allow"
MAX_BYTES = 128 << 20   # of one cascade, which each worker holds; larger rule lists are applied in parts
_LONGEST = "array<struct<chars: int, labels: int, key: string>>"


@dataclass
class Level:
    bits: np.ndarray    # 64 to a number
    probes: int

    @staticmethod
    def places(a: np.ndarray, b: np.ndarray, level: int, size: int, probes: int) -> np.ndarray:
        """The bits of each key in a level, one row per probe."""
        a, b = mix(a + np.uint64(level)), mix(b ^ np.uint64(level)) | np.uint64(1)
        return np.stack([(a + np.uint64(k) * b) % np.uint64(size) for k in range(probes)])

    def holds(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        at = self.places(a, b, level, 64 * len(self.bits), self.probes)
        return ((self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def is_listed(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the keys with prints ``a`` and ``b`` are listed; exact for keys the cascade was built over."""
    listed, left = np.zeros(len(a), bool), np.arange(len(a))
    for k, level in enumerate(levels):
        inside = level.holds(a[left], b[left], k)
        listed[left[~inside]] = k % 2 == 1
        left = left[inside]
    listed[left] = len(levels) % 2 == 1
    return listed


def _longs(column) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).view(np.uint64)


def _held_by(level: Level, number: int) -> Column:
    """Whether a level holds the key with prints a and b."""
    table = [level]

    @F.arrow_udf("boolean")
    def held(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(table[0].holds(_longs(a), _longs(b), number))

    return held("a", "b")


def _fill(keys: DataFrame, number: int, n: int, rate: float) -> Level:
    """A level that holds ``n`` keys and takes others for held at ``rate``."""
    words = max(1, math.ceil(n * -math.log(rate) / math.log(2) ** 2 / 64))
    probes = max(1, round(-math.log2(rate)))

    def places(batches):
        for batch in batches:
            at = Level.places(*(_longs(batch.column(c)) for c in "ab"), number, 64 * words, probes).ravel()
            bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(bit)], ["word", "bit"])

    filled = keys.mapInArrow(places, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(words, np.uint64)
    bits[filled.column("word").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
    return Level(bits, probes)


def fit_cascade(listed: DataFrame, universe: DataFrame, n_universe: int) -> list[Level]:
    """Levels that tell the listed keys from all others of the universe.

    Both tables have the prints a and b of their keys. ``n_universe`` is how many
    keys there are about; it only decides how large the first level is.
    """
    inside, outside, levels = materialize(listed.select("a", "b").distinct(), "listed-keys"), universe, []
    n = inside.count()
    rate = min(0.5, math.sqrt(0.5) * max(n, 1) / max(n_universe, 1))
    while n:
        levels.append(_fill(inside, len(levels), n, rate if not levels else 0.5))
        mistaken = outside.select("a", "b").filter(_held_by(levels[-1], len(levels) - 1)).distinct()
        if len(levels) == 1:
            mistaken = mistaken.join(inside, ["a", "b"], "left_anti")
        inside, outside = materialize(mistaken, "mistaken-keys"), inside
        n = inside.count()
    return levels


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _print(seed: int) -> Callable[[Column], Column]:
    return lambda key: F.xxhash64(F.lit(seed), key)


def _prints(key: Column) -> list[Column]:
    return [_print(1)(key).alias("a"), _print(2)(key).alias("b")]


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """All rules that would fit a URL, longest first; ``shapes`` has the labels and path lengths that rules have."""
    labels = F.size(F.split(host, r"\."))
    every = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(chars).alias("chars")) for n, chars in shapes])
    key = lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.substring(path, F.lit(1), s["chars"]))
    fitting = F.filter(every, lambda s: (labels >= s["labels"]) & (F.length(path) >= s["chars"]))
    ordered = F.sort_array(F.transform(fitting, lambda s: F.struct(F.length(key(s)), s["labels"], key(s))), asc=False)
    return F.transform(ordered.cast(_LONGEST), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Adds to each page the host and path of its URL, the longest rule that fits, and the verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    its host and all subdomains if the URL's path starts with the rule's. Of
    equally long rules the one with the longer host counts; a rule that is
    listed with both verdicts blocks. URLs that the lists
    don't hold have a null rule and the verdict ``otherwise``; so have null
    URLs and those without ``://``, whose host and path are empty. Repeated rows
    stay; columns that are called like the new ones are replaced.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")])
                        .alias("row"), host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    keyed = materialize(rules.select(
        F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("chars"), (F.col("verdict") == BLOCK).alias("blocks")).dropna(), "url-rules")
    n_urls, n_rules = pages.count(), keyed.count()
    parts = max(1, math.ceil(n_rules * 6 * max(1, math.log2(max(n_urls, 2))) / 8 / MAX_BYTES))
    found = rows.select("*", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("boolean").alias("blocks"))
    for part in range(parts):
        some = keyed.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        found = _apply(found, some, n_urls)
        if parts > 1:
            found = materialize(found, "judged-urls")
    verdict = F.when(F.col("blocks"), BLOCK).when(F.col("rule").isNotNull(), ALLOW).otherwise(otherwise)
    return found.select("row.*", "host", "path", "rule", verdict.alias("verdict"))


def _apply(found: DataFrame, rules: DataFrame, n_urls: int) -> DataFrame:
    """Put the longest rule that fits in place of what was found before, if it is longer."""
    shapes = [(r["labels"], r["chars"]) for r in rules.select("labels", "chars").distinct().collect()]
    if not shapes:
        return found
    keys = _keys(F.col("host"), F.col("path"), sorted(shapes))
    universe = found.select(F.explode(F.array_distinct(keys)).alias("key")).select(*_prints(F.col("key")))
    prints = rules.select("blocks", *_prints(F.col("key")))
    listed = fit_cascade(prints, universe, n_urls * len(shapes))
    blocking = fit_cascade(prints.filter("blocks"), prints, 2 * rules.count())
    shared = found.sparkSession.sparkContext.broadcast((listed, blocking))

    @F.arrow_udf("struct<at: int, blocks: boolean>")
    def first_listed(a: pa.Array, b: pa.Array) -> pa.Array:
        every, blocks = shared.value
        one, two = _longs(a.flatten()), _longs(b.flatten())
        row = np.repeat(np.arange(len(a)), a.value_lengths().to_numpy())
        hit = np.flatnonzero(is_listed(every, one, two))
        rows, first = np.unique(row[hit], return_index=True)
        hit = hit[first]
        at, blocked, none = np.zeros(len(a), np.int32), np.zeros(len(a), bool), np.ones(len(a), bool)
        at[rows] = hit - np.searchsorted(row, rows)
        blocked[rows] = is_listed(blocks, one[hit], two[hit])
        none[rows] = False
        return pa.StructArray.from_arrays([pa.array(at, mask=none), pa.array(blocked, mask=none)], ["at", "blocks"])

    probed = found.withColumn("keys", keys).withColumn("hit", first_listed(
        F.transform("keys", _print(1)), F.transform("keys", _print(2))))
    rule = F.get("keys", F.col("hit.at"))
    rank = lambda r: F.struct(F.length(r), F.length(F.substring_index(r, "/", 1)))
    longer = rule.isNotNull() & (F.col("rule").isNull() | (rank(rule) > rank(F.col("rule"))))
    return probed.select("row", "host", "path", F.when(longer, rule).otherwise(F.col("rule")).alias("rule"),
                         F.when(longer, F.col("hit.blocks")).otherwise(F.col("blocks")).alias("blocks"))
