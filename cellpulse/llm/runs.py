"""Finding stretches of text that repeat the same few words over and over.

A square is a string of words followed by itself. Squares are caught by
catchers: a catcher is set up over two neighbouring blocks of words, each a
power of two long, and watches the words that follow. Whenever the last words
appended equal its own, it has caught a square, whose period is the distance.
Each period falls to catchers of one block length, so one comparison per word
and block length is enough. Squares of the same period that touch are merged,
and grown word by word into the longest stretch that keeps the period: a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.llm.text import chunks, mix

MIN_WORDS = 6       # words of a run, at least
MIN_PERIODS = 4     # a run is at least so many periods long
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _longer_prints(prints: np.ndarray, size: int) -> np.ndarray:
    """Prints of all stretches of ``2 * size`` words from those of ``size`` words."""
    return mix(prints[:-size] * np.uint64(0x9E3779B97F4A7C15) + mix(prints[size:] + np.uint64(size)))


def _caught_squares(words: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Per block length: first and last catcher of touching squares, their period and the catchers' length."""
    lengths = np.diff(offsets)
    begin, end = np.repeat(offsets[:-1], lengths), np.repeat(offsets[1:], lengths)
    size, prints = 1, mix(words.astype(np.uint64) + np.uint64(1))
    at = np.arange(len(words))
    block = 0  # a block of 0 words stands for period 1
    while True:
        shortest = max(MIN_WORDS, MIN_PERIODS * (block + 1))
        watched = max(4, 2 * block)
        at = at[(end[at] - begin[at] >= shortest) & (at + watched <= end[at])]
        if not len(at):
            return
        while size < watched:
            prints = _longer_prints(prints, size)
            size *= 2
        step = max(block, 1)
        # The one catcher that starts more than one and at most two blocks before each word.
        catcher = -(-at // step) * step - 2 * block if block else at - 1
        inside = catcher >= begin[at]
        now, catcher = at[inside], catcher[inside]
        hit = prints[now] == prints[catcher]
        now, catcher = now[hit], catcher[hit]
        first = np.r_[True, catcher[1:] != catcher[:-1]][:len(catcher)]
        catcher, period = catcher[first], (now - catcher)[first]
        new = np.flatnonzero(np.r_[True, (catcher[1:] != catcher[:-1] + step) | (period[1:] != period[:-1])
                                   | (begin[catcher[1:]] != begin[catcher[:-1]])][:len(catcher)])
        yield catcher[new], catcher[np.r_[new[1:], len(catcher)][:len(new)] - 1], period[new], watched
        block = max(1, 2 * block)


def _same_ahead(words: np.ndarray, a: int, b: int, stop: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, with ``b`` below ``stop``."""
    start, width = b, 64
    while b < stop:
        width = min(2 * width, stop - b)
        differ = np.flatnonzero(words[a:a + width] != words[b:b + width])
        if len(differ):
            return b + int(differ[0]) - start
        a, b = a + width, b + width
    return b - start


def _same_behind(words: np.ndarray, a: int, b: int, stop: int) -> int:
    """How many words before ``a`` equal those before ``b``, with ``a`` above ``stop``."""
    start, width = a, 64
    while a > stop:
        width = min(2 * width, a - stop)
        differ = np.flatnonzero(words[a - width:a] != words[b - width:b])
        if len(differ):
            return start - a + width - 1 - int(differ[-1])
        a, b = a - width, b - width
    return start - a


def word_runs(words: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """All runs of texts that are given as word numbers, one text after the other.

    ``offsets`` has where each text starts and the last one ends. A run has a
    smallest period, is at least ``MIN_WORDS`` words and ``MIN_PERIODS``
    periods long, and no neighbouring word extends it. Returns for each text
    that has any its runs as (start, length, period), in this order.
    """
    least: dict[tuple[int, int], int] = {}
    for firsts, lasts, periods, watched in _caught_squares(words, offsets):
        of = np.searchsorted(offsets, firsts, "right") - 1
        for first, last, period, text in zip(firsts.tolist(), lasts.tolist(), periods.tolist(), of.tolist()):
            start = first - _same_behind(words, first, first + period, int(offsets[text]))
            ahead = last + watched
            end = ahead + period + _same_ahead(words, ahead, ahead + period, int(offsets[text + 1]))
            if end - start >= max(MIN_WORDS, MIN_PERIODS * period):
                # Multiples of a period are caught as well; they fill the same stretch.
                least[start, end] = min(period, least.get((start, end), period))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for (start, end), period in sorted(least.items()):
        text = int(np.searchsorted(offsets, start, "right")) - 1
        found.setdefault(text, []).append((start - int(offsets[text]), end - start, period))
    return {text: sorted(runs, key=lambda r: (r[0], r[2])) for text, runs in found.items()}


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats, joined by single spaces."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words[k] for k in np.flatnonzero(kept).tolist())


def find_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Adds to each document its periodic runs, and its text with each run cut down to one period.

    Words are separated by ASCII white space and numbered from 0; upper and lower
    case differ. ``runs`` lists start, length and period of every run, by start
    and then period. ``collapsed`` has the remaining words joined by one space.
    A text that is null or has no word gives an empty list and an empty text.
    Every row is judged by itself, so repeated rows stay, and columns that are
    called like the new ones are replaced. A task holds one text, or a few small ones, at a time.
    """
    rest = docs.drop(runs, collapsed)
    schema = StructType.fromDDL(f"`{runs}` {_RUNS}, `{collapsed}` string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for part in chunks(batch, text):
                split = [(t or "").encode().split() for t in part.column(text).to_pylist()]
                offsets = np.r_[0, np.cumsum([len(words) for words in split])].astype(np.int64)
                numbers = pa.array((w for words in split for w in words), pa.large_binary()).dictionary_encode().indices
                found = word_runs(numbers.to_numpy(), offsets)
                keys = ("start", "length", "period")
                lists = [[dict(zip(keys, run)) for run in found.get(k, [])] for k in range(len(split))]
                texts = [_collapse(words, found[k]) if k in found else b" ".join(words) for k, words in enumerate(split)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(lists, found_type), pa.array(texts, pa.binary()).cast(pa.string())],
                    [*part.schema.names, runs, collapsed])

    return rest.mapInArrow(search, StructType([*rest.schema.fields, *schema.fields]))


def run_summary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shorter
    period; without a run start, length, period and exponent_milli (a thousand
    times length over period, rounded down) are null. ``runs_sha256`` is taken
    over one line ``start,length,period`` per run.
    """
    found = find_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    top = found.withColumn("top", F.array_min(order))
    start, period, length = (F.col(f"top.{c}") for c in ("start", "period", "length"))
    return top.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
