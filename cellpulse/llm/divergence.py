"""Which words set the sources of a language apart, and how far the sources differ.

Texts are factorized: each document is counted by chunks (what stands between
white space), and every distinct chunk of the collection is split into terms
only once. The terms then take over the counts of their chunks. Whether a term
occurs in enough documents mostly follows from the counts: it has at least as
many as its most frequent chunk, and at most as many as all its chunks
together. Only for terms in between are documents told apart, by the lists
that rare chunks carry. So the many words that occur once or twice are moved only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import materialize
from cellpulse.llm.text import chunks

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 30           # documents of a language that a term must occur in
SMOOTH = 5              # added to every count
SCALE = 1_000_000_000   # shares are whole numbers of billionths
TOP_TERMS = 50
BATCH_BYTES = 32 << 20   # text counted at once
_COUNTS = "lang string, chunk string, docs int, at array<int>, counts array<int>, ids array<long>"


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One list per start, which holds the values up to the next one."""
    return pa.ListArray.from_arrays(np.r_[starts, len(values)].astype(np.int32), pa.array(values))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])


def _count_chunks(min_docs: int):
    """What each lower-cased chunk of a batch counts in a language.

    ``docs`` documents have it; ``counts`` are its occurrences in the sources
    numbered ``at``. If the documents are few, ``ids`` has their numbers.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch, size=BATCH_BYTES):
                split = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text")))
                found, lengths = split.flatten().dictionary_encode(), split.value_lengths().to_numpy()
                lang, source = part.column("lang").dictionary_encode(), part.column("at").to_numpy().astype(np.int64)
                # One number per word, ordered by language, chunk, source and document.
                key = found.indices.to_numpy() + np.repeat(lang.indices.to_numpy().astype(np.int64) * len(found.dictionary), lengths)
                key *= source.max() + 1
                key += np.repeat(source, lengths)
                key *= len(source)
                key += np.repeat(np.arange(len(source)), lengths)
                key.sort()
                each = _starts(key)
                n = np.diff(np.r_[each, len(key)])
                key, doc = np.divmod(key[each], len(source))
                spots = _starts(key)
                row, at = np.divmod(key, source.max() + 1)
                rows = _starts(row)
                docs = np.diff(np.r_[rows, len(row)])
                rare = np.repeat(docs < min_docs, docs)
                of_lang, of_chunk = np.divmod(row[rows], max(1, len(found.dictionary)))
                yield pa.RecordBatch.from_arrays([
                    lang.dictionary.take(pa.array(of_lang)), found.dictionary.take(pa.array(of_chunk)),
                    pa.array(docs.astype(np.int32)), _lists(at[spots].astype(np.int32), np.searchsorted(spots, rows)),
                    _lists(np.add.reduceat(n, spots).astype(np.int32) if len(n) else at.astype(np.int32), np.searchsorted(spots, rows)),
                    _lists(number + doc[rare], np.r_[0, np.cumsum(rare)][rows])],
                    ["lang", "chunk", "docs", "at", "counts", "ids"])
                number += part.num_rows

    return count


def _share(count: Column | str, total: Column | str, terms: Column | str = "terms") -> Column:
    """1 + the smoothed share of a count in billionths, rounded down; exact for counts of any size."""
    count, total, terms = ((F.col(c) if isinstance(c, str) else c).cast("decimal(18,0)") for c in (count, total, terms))
    below = F.nullif(total + F.lit(SMOOTH) * terms, F.lit(0))
    return F.lit(1).cast("long") + F.call_function("div", F.lit(SCALE) * (count + F.lit(SMOOTH)), below)


def _ranked(items: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return items.withColumn("rank", F.row_number().over(order))


def _kept_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """lang, at, term and n for all terms that occur in ``min_docs`` documents of the language."""
    prints = [F.xxhash64("chunk").alias("print1"), F.hash("chunk").alias("print2")]
    by_lang = counted.select("lang", "chunk", "docs").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("docs").alias("docs"))
    split = by_lang.groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs")).select(
        *prints, "langs", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0)).alias("terms"))
    terms = materialize(split.filter(F.size("terms") > 0), "chunk-terms").select(
        "print1", "print2", "terms", F.inline("langs")).withColumn("term", F.explode("terms")).drop("terms")

    bounds = terms.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most"))
    possible = materialize(bounds.filter(F.col("most") >= min_docs), "possible-terms")
    sought = materialize(terms.join(possible.select("lang", "term"), ["lang", "term"]).drop("docs"), "sought-chunks")

    place = ["lang", "print1", "print2"]
    unsure = possible.filter(F.col("least") < min_docs).select("lang", "term")
    told_apart = (
        counted.filter(F.size("ids") > 0).select("lang", *prints, "ids")
        .join(materialize(sought.join(unsure, ["lang", "term"]), "unsure-chunks"), place)
        .select("lang", "term", F.explode("ids").alias("id")).distinct()
        .groupBy("lang", "term").agg(F.count("id").alias("docs")).filter(F.col("docs") >= min_docs))
    kept = possible.filter(F.col("least") >= min_docs).select("lang", "term").unionByName(told_apart.select("lang", "term"))
    by_source = counted.select("lang", *prints, "at", "counts").join(sought, place).select(
        "lang", "term", F.inline(F.arrays_zip("at", "counts"))).groupBy("lang", "at", "term").agg(F.sum("counts").alias("n"))
    return materialize(by_source.join(materialize(kept, "kept-terms"), ["lang", "term"]), "term-counts")


def _add_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of |share - share| over terms for each two sources of a language.

    ``zeros`` has the share of an absent term in every source of the language,
    ``at`` and ``shares`` the sources that have the term.
    """
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            part = batch.filter(pc.equal(langs.indices, k))
            table = part.column("zeros").flatten().to_numpy().reshape(part.num_rows, -1).copy()
            row = np.repeat(np.arange(part.num_rows), part.column("at").value_lengths().to_numpy())
            table[row, part.column("at").flatten().to_numpy()] = part.column("shares").flatten().to_numpy()
            for a in range(table.shape[1] - 1):
                gaps = np.abs(table[:, a + 1:] - table[:, a, None]).sum(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gaps), pa.string()), pa.array(np.full(len(gaps), a, np.int32)),
                     pa.array(np.arange(a + 1, table.shape[1], dtype=np.int32)), pa.array(gaps)], ["lang", "a", "b", "gap"])


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                  min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language differ in their words, and which words make the difference.

    A term is a run of letters and characters beyond ASCII, A-Z lower-cased. A
    language keeps the terms that occur in at least ``min_docs`` of its
    documents. The share of a term is 1 + floor(1e9 * (count + 5) / (N + 5 * V)),
    with N the count of all kept terms and V their number; an absent term counts 0.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every
    other source of the language, with the sum of differences in share over all
    kept terms. Part ``term`` has the ``top`` terms whose share in the source is most
    above that in the language. Ranks go by falling value, then by item. Null
    languages, sources and texts count as empty; a repeated row is one more
    document. A table without rows gives none. The result has a row for every two sources of a
    language, so sources are meant to be collections, not single hosts.
    """
    named = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n)
                          for n, c in (("lang", lang), ("source", source), ("text", text))])
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = materialize(named.select("lang", "source").distinct().withColumn("at", number), "sources")
    counted = named.join(sources, ["lang", "source"]).select("lang", "at", "text").mapInArrow(_count_chunks(min_docs), _COUNTS)
    counts = _kept_terms(materialize(counted, "chunk-counts"), min_docs)

    vocabulary = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "at").agg(F.sum("n").alias("total"))
    groups = materialize(sources.join(totals, ["lang", "at"], "left").join(vocabulary, "lang", "left")
                         .fillna(0, ["total", "terms", "lang_total"]), "source-totals")
    counted = counts.join(groups, ["lang", "at"])
    terms = materialize(
        counted.withColumn("share", _share("n", "total")).groupBy("lang", "term").agg(
            _share(F.sum("n"), F.max("lang_total"), F.max("terms")).alias("usual"),
            F.collect_list(F.struct("at", "source", "share")).alias("found")), "term-shares")

    above = terms.select("lang", F.explode("found").alias("f"), F.col("term").alias("item"),
                         (F.col("f.share") - F.col("usual")).alias("value")).filter("value > 0")
    best = _ranked(above.select("lang", "f.source", F.lit("term").alias("part"), "item", "value")).filter(F.col("rank") <= top)

    absent = groups.groupBy("lang").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", _share(F.lit(0), "total").alias("share")))),
                    lambda g: g["share"]).alias("zeros"))
    gaps = terms.join(absent, "lang").select("lang", "zeros", F.col("found.at").alias("at"), F.col("found.share").alias("shares"))
    gaps = gaps.mapInArrow(_add_gaps, "lang string, a int, b int, gap long").groupBy("lang", "a", "b").agg(F.sum("gap").alias("gap"))
    one, other = (groups.select("lang", F.col("source").alias(name), F.col("at").alias(f"{name}_at")) for name in ("source", "item"))
    pairs = one.join(other, "lang").filter("source_at != item_at").withColumns(
        {"a": F.least("source_at", "item_at"), "b": F.greatest("source_at", "item_at")}).join(gaps, ["lang", "a", "b"], "left")
    pairs = _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item",
                                 F.coalesce("gap", F.lit(0)).cast("long").alias("value")))
    return pairs.unionByName(best)
