"""Removing byte strings that already occurred earlier in the collection.

A sparse suffix array: of the positions in a text only anchors are kept, the
least 32-byte string in every 100-byte window, so two equal windows always have
the same anchor. Spark orders the anchors by a shallow key, their hash. Only
around anchors that occur twice are the windows themselves put in order, by a
fingerprint of their whole depth, which shows for each whether an equal one
came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellpulse.config import materialize
from cellpulse.llm.text import chunks, column_bytes, mix, prefix_hash, span_hash

LENGTH = 100            # bytes of a repeat
ANCHOR = 32             # bytes of an anchor
WINDOWS_AT_ONCE = 400_000
LAST_ID = 2**63 - 1     # where documents without an id come in the order
_LOW = np.uint64((1 << 26) - 1)


def _anchors(data: np.ndarray, offsets: np.ndarray):
    """Runs of windows with a common anchor: its hash, and the first and last window start."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none
    starts = np.arange(len(data) - ANCHOR + 1)
    grams = span_hash(prefix_hash(data), starts, starts + ANCHOR)
    least = (grams & ~_LOW) | (starts.astype(np.uint64) & _LOW)  # of equal hashes the leftmost
    width, want = 1, LENGTH - ANCHOR + 1
    while 2 * width <= want:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < want:
        least = np.minimum(least[:width - want], least[want - width:])
    lengths = np.diff(offsets)
    windows = np.flatnonzero(np.arange(len(data)) + LENGTH <= np.repeat(offsets[1:], lengths))
    if not len(windows):
        return none
    anchor = windows + ((least[windows] - windows.astype(np.uint64)) & _LOW).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (windows[1:] != windows[:-1] + 1)])
    return grams[anchor[new]], windows[new], windows[np.r_[new[1:] - 1, len(windows) - 1]]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """gram, the text's print and how often the text has the anchor."""
    for batch in batches:
        for part in chunks(batch):
            data, offsets = column_bytes(part.column("text"))
            grams, first, _ = _anchors(data, offsets)
            owner = np.searchsorted(offsets, first, "right") - 1
            order = np.lexsort((grams, owner))
            grams, owner = grams[order], owner[order]
            new = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])][:len(grams)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[new].view(np.int64)), part.column("print").take(pa.array(owner[new])),
                 pa.array(np.diff(np.r_[new, len(grams)]).astype(np.int32))], ["gram", "print", "n"])


def _cut_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows around each anchor that is listed in ``grams``.

    If the same bytes were cut out before, from an earlier place, they are
    repeated for certain: such a slice has no body but an ``end``, and a gram of
    its own, so that frequent passages don't meet in one task.
    """
    for batch in batches:
        for part in chunks(batch):
            data, offsets = column_bytes(part.column("text"))
            grams, first, last = _anchors(data, offsets)
            owner = np.searchsorted(offsets, first, "right") - 1
            listed = part.column("grams")
            of = np.repeat(np.arange(part.num_rows), listed.value_lengths().to_numpy(zero_copy_only=False))
            own = lambda g, o: mix(g + mix(o.astype(np.uint64) + np.uint64(1)))
            keep = np.isin(own(grams, owner), own(listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64), of))
            grams, first, last, owner = grams[keep], first[keep], last[keep] + LENGTH, owner[keep]
            slices = mix(span_hash(prefix_hash(data), first, last) + (last - first).astype(np.uint64))
            ids, ties = (part.column(c).to_numpy()[owner] for c in ("id", "tie"))
            place = first - offsets[owner]
            order = np.lexsort((place, ties, ids, slices))
            known = np.zeros(len(order), bool)
            known[order[1:]] = slices[order[1:]] == slices[order[:-1]]
            end = pa.array(place + last - first, mask=~known)
            grams = np.where(known, mix(mix((ids ^ ties).astype(np.uint64)) + place.astype(np.uint64)), grams)
            size = np.where(known, 0, last - first)
            at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            body = pa.Array.from_buffers(pa.binary(), len(size), [
                None, pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.py_buffer(data[at])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array(ids), pa.array(ties), pa.array(place), end, body],
                ["gram", "id", "tie", "start", "end", "body"])


def _repeated(grams: np.ndarray, owners: list[pa.Array], starts: np.ndarray, column: pa.Array, seen: np.ndarray):
    """Spans of windows that came before, in rows ordered by anchor and place; and the last anchor's windows."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data, offsets = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
    count = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[row] + within
    windows = span_hash(prefix_hash(data), at, at + LENGTH)
    order = np.argsort(windows, kind="stable")
    again = np.zeros(len(windows), bool)
    again[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    if len(seen):
        again |= np.isin(windows, seen)
    hit = np.flatnonzero(again)
    new = np.r_[True, (row[hit[1:]] != row[hit[:-1]]) | (hit[1:] != hit[:-1] + 1)][:len(hit)]
    first = np.flatnonzero(new)
    begin, end = hit[first], hit[np.r_[first[1:] - 1, len(hit) - 1][:len(first)]]
    spans = pa.RecordBatch.from_arrays(
        [*[x.take(pa.array(row[begin])) for x in owners], pa.array(starts[row[begin]] + within[begin]),
         pa.array(starts[row[end]] + within[end] + LENGTH)], ["id", "tie", "first", "end"])
    return spans, windows[grams[row] == grams[-1]]


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Needs rows ordered by gram, id, tie and start. Holds a bounded number of windows, and those of one anchor."""
    last, seen = None, np.zeros(0, np.uint64)
    for batch in batches:
        known = batch.filter(batch.column("end").is_valid())
        yield pa.RecordBatch.from_arrays([known.column(c) for c in ("id", "tie", "start", "end")],
                                         ["id", "tie", "first", "end"])
        batch = batch.filter(batch.column("end").is_null())
        step = max(1, WINDOWS_AT_ONCE // 40)
        for k in range(0, batch.num_rows, step):
            part = batch.slice(k, step)
            grams = part.column("gram").to_numpy()
            # Windows seen with the anchor at the end of the previous part go on counting.
            spans, windows = _repeated(grams, [part.column("id"), part.column("tie")], part.column("start").to_numpy(),
                                       part.column("body"), seen if last == grams[0] else seen[:0])
            seen = np.unique(np.r_[seen, windows]) if last == grams[0] == grams[-1] else np.unique(windows)
            last = grams[-1]
            yield spans


def _place(doc_id: str, text: str) -> list[Column]:
    """id and tie, by which documents are ordered: those without an id come last, told apart by their texts."""
    print_ = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("id"),
            F.when(F.col(doc_id).isNull(), print_).otherwise(F.lit(0).cast("long")).alias("tie")]


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Which bytes of each document are part of a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Returns two tables. The first has one row per row of ``docs``: id, tie, n_bytes,
    sha256 (of the text) and copy (true if a document with a smaller id has
    the same text). The second has id, tie, text and spans (first byte and end, sorted, may
    touch) of documents that are not copies and repeat something. Null texts
    are empty. Documents without an id come last; they are told apart by ``tie``, the
    hash of their text, so those with the same text count as one document. Rows that
    share an id must have the same text and count as one document, too.
    """
    whole = docs.select(*_place(doc_id, text), F.coalesce(F.col(text), F.lit("")).alias("text"))
    printed = whole.withColumn("print", F.xxhash64("text"))
    facts = materialize(printed.select("id", "tie", "print", F.octet_length("text").cast("long").alias("n_bytes"),
                                       F.sha2("text", 256).alias("sha256")), "text-facts")
    firsts = facts.groupBy("sha256").agg(F.min(F.struct("id", "tie")).alias("first"), F.first("print").alias("print"))

    anchors = printed.select("print", "text").mapInArrow(_list_anchors, "gram long, print long, n int")
    # Each step is written, so that the shuffle files behind it are gone before the next one fills the disks.
    repeated = materialize(
        anchors.groupBy("gram").agg(F.min("print").alias("a"), F.max("print").alias("b"), F.max("n").alias("n"))
        .filter("a != b or n > 1").select("gram"), "repeated-anchors")
    listed = materialize(
        anchors.select("gram", "print").join(repeated, "gram").groupBy("print")
        .agg(F.collect_set("gram").alias("grams"))
        .join(firsts, "print").select("first.id", "first.tie", "grams"), "anchors-by-text")
    sharing = materialize(whole.join(listed, ["id", "tie"]).dropDuplicates(["id", "tie"]), "sharing-texts")

    spans = (
        sharing.mapInArrow(_cut_slices, "gram long, id long, tie long, start long, end long, body binary")
        .repartition("gram").sortWithinPartitions("gram", "id", "tie", "start")
        .mapInArrow(_find_spans, "id long, tie long, first long, end long")
        .groupBy("id", "tie").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))
    )
    copies = facts.join(firsts.select("sha256", "first"), "sha256").select(
        "id", "tie", "n_bytes", "sha256", (F.col("id") > F.col("first.id")).alias("copy"))
    return copies, sharing.select("id", "tie", "text").join(spans, ["id", "tie"])


def _remaining(text: str, spans: list[dict]) -> tuple[bytes, int, int]:
    """What is left of a text without its spans, how many bytes go, and in how many runs."""
    data, kept, at, runs = text.encode(), [], 0, 0
    for span in spans:
        if span["first"] > at or not runs:
            kept.append(data[at:span["first"]])
            runs += 1
        at = max(at, span["end"])
    kept.append(data[at:])
    left = b"".join(kept)
    return left, len(data) - len(left), runs


def repeat_summary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept_sha256 (of what is left)."""
    facts, found = find_repeats(docs, doc_id, text)

    @F.arrow_udf("struct<n_removed: long, n_spans: long, sha256: string>")
    def summary(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_remaining(t.as_py(), s.as_py()) for t, s in zip(texts, spans)]
        return pa.StructArray.from_arrays(
            [pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int64()),
             pa.array([sha256(r[0]).hexdigest() for r in rows], pa.string())], ["n_removed", "n_spans", "sha256"])

    gone = F.col("copy") & (F.col("n_bytes") >= LENGTH)
    pick = lambda copied, some, none: F.when(gone, copied).otherwise(F.coalesce(some, none))
    return (
        facts.join(found.select("id", "tie", summary("text", "spans").alias("s")), ["id", "tie"], "left")
        .select(F.when(F.col("id") < LAST_ID, F.col("id")).alias("doc_id"), "n_bytes",
                pick(F.col("n_bytes"), F.col("s.n_removed"), F.lit(0)).cast("long").alias("n_removed"),
                pick(F.lit(1), F.col("s.n_spans"), F.lit(0)).cast("long").alias("n_spans"),
                pick(F.lit(sha256(b"").hexdigest()), F.col("s.sha256"), F.col("sha256")).alias("kept_sha256"))
    )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut out; documents of which only white space is left are dropped.

    Characters cut in half at the edge of a passage go as a whole. Documents
    that had no text to begin with stay as they are.
    """
    facts, found = find_repeats(docs, doc_id, text)

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((_remaining(t.as_py(), s.as_py())[0].decode(errors="ignore") for t, s in zip(texts, spans)),
                        pa.string())

    changed = found.select("id", "tie", cut("text", "spans").alias("_left")).unionByName(
        facts.filter(F.col("copy") & (F.col("n_bytes") >= LENGTH)).select("id", "tie", F.lit("").alias("_left")))
    changed = materialize(changed.withColumnsRenamed({"id": "_id", "tie": "_tie"}), "shortened-texts")
    place, tie = _place(doc_id, text)
    return (
        docs.join(changed, (place == F.col("_id")) & (tie == F.col("_tie")), "left")
        .filter(F.col("_left").isNull() | F.col("_left").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn(text, F.coalesce("_left", text)).select(docs.columns)
    )
