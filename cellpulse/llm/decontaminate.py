"""Finding verbatim passages of benchmark items in training texts with suffix arrays.

Every shard of training text gets a suffix array over its words. Each suffix of
each benchmark item is then looked up in it by binary search, which yields all
places where a window of the item occurs; touching places make up the longest
verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cellpulse.llm.text import ALPHANUMERIC, chunks, column_bytes, words

WINDOW = 10               # words of a match
BLOCK_BYTES = 8_000_000   # benchmark text looked up in one pass; a larger benchmark takes several
_HEADS = 22               # bits of the table of window beginnings

SPANS = "array<struct<item_id: string, first: int, last: int>>"


class _Windows:
    """The windows of a block of benchmark items, ready for binary search."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        hashes, owner = words(*column_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
        counts = np.bincount(owner, minlength=len(items))
        self.items, self.window = items, window
        self.sizes = np.minimum(counts, window)
        last = np.cumsum(counts)[owner]
        starts = np.flatnonzero(np.arange(len(owner)) + self.sizes[owner] <= last)
        self.owner = owner[starts]
        self.low = _keys(hashes, starts, starts + self.sizes[self.owner], window, 0)
        self.high = _keys(hashes, starts, starts + self.sizes[self.owner], window, 2**64 - 1)
        self.head = int(min(self.sizes[self.owner], default=1))
        self.heads = np.zeros(1 << _HEADS, bool)
        self.heads[_head(hashes, starts, self.head)] = True


def _keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int, fill: int) -> np.ndarray:
    """The first ``window`` words of each suffix as a string that sorts like them; ``fill`` stands past the end."""
    at = starts[:, None] + np.arange(window)
    key = np.where(at < ends[:, None], hashes[np.minimum(at, max(0, len(hashes) - 1))], np.uint64(fill))
    return np.ascontiguousarray(key.astype(">u8")).view(f"V{8 * window}").ravel()


def _head(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    mixed = np.zeros(len(starts), np.uint64)
    for k in range(min(size, 4)):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + k]
    return (mixed >> np.uint64(64 - _HEADS)).astype(np.int64)


def _spans(column: pa.Array, sought: _Windows):
    """Text number, item number, first and last word of each longest match of an item in a text."""
    hashes, owner = words(*column_bytes(column), ALPHANUMERIC)
    nothing = np.zeros((4, 0), np.int64)
    if len(hashes) < sought.head or not len(sought.owner):
        return nothing
    ends = np.cumsum(np.bincount(owner, minlength=len(column)))
    starts = np.arange(len(hashes) - sought.head + 1)
    # A suffix that begins like no window matches none, and needs no place in the suffix array.
    starts = starts[sought.heads[_head(hashes, starts, sought.head)]]
    keys = _keys(hashes, starts, ends[owner[starts]], sought.window, 0)
    order = np.argsort(keys)
    keys, starts = keys[order], starts[order]
    low = np.searchsorted(keys, sought.low, "left")
    found = np.maximum(0, np.searchsorted(keys, sought.high, "right") - low)
    item = np.repeat(sought.owner, found)
    at = starts[np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())]
    last = at + sought.sizes[item] - 1
    inside = last < ends[owner[at]]  # a short item must not run over the end of a text
    item, at, last = item[inside], at[inside], last[inside]
    if not len(at):
        return nothing
    order = np.lexsort((at, item))
    item, at, last = item[order], at[order], last[order]
    new = np.r_[True, (item[1:] != item[:-1]) | (owner[at[1:]] != owner[at[:-1]]) | (at[1:] > last[:-1] + 1)]
    first = np.flatnonzero(new)
    item, at, last = item[first], at[first], last[np.r_[first[1:] - 1, len(last) - 1]]
    order = np.argsort(at, kind="stable")
    text = owner[at[order]]
    begin = (ends - np.bincount(owner, minlength=len(column)))[text]
    return np.stack([text, item[order], at[order] - begin, last[order] - begin])


def _finder(sought: _Windows):
    @F.arrow_udf(SPANS)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array(sought.items, pa.string())
        for column in columns:
            for_all = []
            for part in chunks(pa.RecordBatch.from_arrays([column], ["text"])):
                text, item, first, last = _spans(part.column("text"), sought)
                counts = np.bincount(text, minlength=part.num_rows)
                spans = pa.StructArray.from_arrays(
                    [names.take(pa.array(item)), pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                    ["item_id", "first", "last"])
                for_all.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), spans))
            yield pa.concat_arrays(for_all) if for_all else pa.array([], pa.list_(pa.struct(
                [("item_id", pa.string()), ("first", pa.int32()), ("last", pa.int32())])))

    return find


@F.arrow_udf(LongType())
def _word_count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        counts = [np.bincount(words(*column_bytes(part.column("text")), ALPHANUMERIC)[1], minlength=part.num_rows)
                  for part in chunks(pa.RecordBatch.from_arrays([column], ["text"]))]
        yield pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]), pa.int64())


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                   item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add n_words and ``matches`` to every row of ``docs``: which items occur, from which word to which (from 0).

    Words are runs of letters, digits and characters beyond ASCII, ASCII
    letters lower-cased. A match has at least ``window`` words of an item, or
    the whole item if it is shorter. Null texts and items have no words and
    match nothing. Items with one id count as one; a null id stays null. The
    benchmark is looked up in blocks of about ``block_bytes``, so that tasks
    hold no more of it at a time.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.withColumn("n_words", _word_count(F.col(text)))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for k in range(blocks):
        rows = items.filter(part == k).collect()  # about block_bytes at most
        find = _finder(_Windows([r["item_id"] for r in rows], [r["text"] for r in rows], window))
        matches = find(F.col(text))
        found = found.withColumn("matches", F.concat("matches", matches) if k else matches)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in which no passage of ``benchmark`` occurs."""
    return find_benchmark(docs, benchmark, **options).filter(F.size("matches") == 0).select(docs.columns)
