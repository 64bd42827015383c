"""Language-model scores from n-gram counts kept in a log-frequency Bloom filter.

The filter holds each n-gram once for every power of two that its count
reaches, from two on. A lookup asks for one level after the other until the filter
says no, and takes the mean count of that level. Workers get the filter as a
broadcast of bounded size. The written tables keep every count: word pairs that the
filter doesn't hold are looked up there by a join, and so are exact counts of words
that the plain word-frequency score needs and the table of frequent words lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.config import materialize
from cellpulse.llm.text import chunks, column_bytes, mix, words

END = np.uint64(0x5851F42D4C957F2D)  # the token after the last word; also what stands before the first
ADDED = 0.1            # smoothing of the plain score: added to every count
RARE = 0.5             # count that the pair model gives a word that is too rare for the filter
PAIR_SHARES = (0.02, 0.2, 0.6, 0.95)  # the model is an even mixture of models that rely on pairs to these degrees
BLOCK_BITS = 20        # a filter is made of blocks of 2**20 bits
MAX_BLOCKS = 256       # 32 MB, of which words fill a quarter at most
BITS_PER_ENTRY = 10    # with three probes, under 2 % of absent n-grams seem present
MAX_FREQUENT = 500_000  # words in the table of exact counts, 8 MB
BUFFER = 1_000_000      # counted n-grams that a task holds before it passes them on


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every token: the words of each text and one end."""
    hashes, owner = words(*column_bytes(column))
    order = np.argsort(np.r_[owner, np.arange(len(column))], kind="stable")
    return np.r_[hashes, np.full(len(column), END)][order], np.r_[owner, np.arange(len(column))][order]


def _pairs(tokens: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it in its text."""
    before = np.r_[END, tokens[:-1]]
    before[np.r_[True, owner[1:] != owner[:-1]]] = END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _summed(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(grams):
        return grams, counts
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[first], np.add.reduceat(counts, first)


def _count(pairs: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed_on():
            grams, counts = _summed(*map(np.concatenate, zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

        for batch in batches:
            for part in chunks(batch):
                tokens, owner = _tokens(part.column("text"))
                held.append(_summed(_pairs(tokens, owner) if pairs else tokens, np.ones(len(tokens), np.int64)))
                size += len(held[-1][0])
                if size > BUFFER:
                    yield passed_on()
                    held, size = [], 0
        if held:
            yield passed_on()

    return count


def _probes(grams: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
    spread = mix(grams + np.uint64(level * 0xD1342543DE82EF95 % 2**64))
    return tuple((spread >> np.uint64(s)) & np.uint64((1 << BLOCK_BITS) - 1) for s in (0, 20, 40))


def _block_bits(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of the filter from the n-grams that belong there."""
    bits = np.zeros(1 << BLOCK_BITS, np.uint8)
    grams, levels = rows["gram"].to_numpy(np.int64).view(np.uint64), rows["level"].to_numpy()
    for level in range(1, levels.max() + 1):
        for at in _probes(grams[levels >= level], level):
            bits[at] = 1
    return pd.DataFrame({"block": rows["block"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


@dataclass
class NgramModel:
    """What workers need to score texts, and the table of all single-word counts."""

    blocks: int
    bits: np.ndarray            # the filter's bytes
    word_counts: np.ndarray     # mean count of the words at each level of the filter; 0 for those it lacks
    pair_counts: np.ndarray     # the same for pairs
    all_repeated: bool          # the filter holds every pair that occurs twice
    frequent: np.ndarray        # hashes of frequent words, sorted
    frequent_counts: np.ndarray
    tokens: int                 # all tokens learned from
    vocabulary: int             # distinct ones
    singles: DataFrame          # gram, n
    rare_pairs: DataFrame       # gram, n of the pairs that the filter lacks

    def count(self, grams: np.ndarray, level_counts: np.ndarray) -> np.ndarray:
        """About how often each n-gram occurs; 0 if the filter doesn't hold it."""
        grams, back = np.unique(grams, return_inverse=True)
        levels = np.zeros(len(grams), np.int64)
        block = (grams >> np.uint64(32)) % np.uint64(self.blocks) << np.uint64(BLOCK_BITS)
        alive = np.arange(len(grams))
        for level in range(1, len(level_counts)):
            there = np.ones(len(alive), bool)
            for at in _probes(grams[alive], level):
                at += block[alive]
                there &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            alive = alive[there]
            if not len(alive):
                break
            levels[alive] = level
        return level_counts[levels][back]

    def exact(self, tokens: np.ndarray) -> np.ndarray:
        """Count of each frequent word; 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
        return np.where(self.frequent[at] == tokens, self.frequent_counts[at], 0)


def _level(count: str, step: int = 1) -> Column:
    return F.floor(step * F.log2(count)).cast("int")


def fit_ngrams(docs: DataFrame, text: str = "text") -> NgramModel:
    """Count all words and word pairs of ``docs`` and put them into a model.

    The table of frequent words and the filter have fixed largest sizes. When
    the n-grams outgrow the filter, it begins at the next power of two of the
    count, and more pairs are left to the table. A null or empty text has one token, its end.
    """
    texts = docs.select(F.col(text).alias("text"))
    counted = lambda pairs: (texts.mapInArrow(_count(pairs), "gram long, n long")
                             .groupBy("gram").agg(F.sum("n").alias("n")))
    singles, pairs = materialize(counted(False), "word-counts"), materialize(counted(True), "pair-counts")
    size = singles.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    least = 0
    total = 0
    for row in singles.groupBy(_level("n", 8).alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > MAX_FREQUENT:
            least = row["level"] + 1
            break
    frequent = singles.filter(_level("n", 8) >= least).toPandas().sort_values("gram", key=lambda g: g.astype("uint64"))

    room = (MAX_BLOCKS << BLOCK_BITS) / BITS_PER_ENTRY
    first_word, word_counts, word_entries = _levels(singles, room / 4)
    first_pair, pair_counts, pair_entries = _levels(pairs, room - word_entries)
    blocks = max(1, min(MAX_BLOCKS, int((word_entries + pair_entries) * BITS_PER_ENTRY // (1 << BLOCK_BITS)) + 1))
    block = F.pmod(F.shiftrightunsigned("gram", 32), F.lit(blocks)).cast("int")
    held = lambda of, first: of.filter(_level("n") >= first).select(
        block.alias("block"), "gram", (_level("n") - first + 1).alias("level"))
    rows = (held(singles, first_word).unionByName(held(pairs, first_pair))
            .groupBy("block").applyInPandas(_block_bits, "block int, bits binary").collect())  # MAX_BLOCKS rows at most
    bits = np.zeros((blocks, (1 << BLOCK_BITS) // 8), np.uint8)
    for row in rows:
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return NgramModel(blocks, bits.ravel(), word_counts, pair_counts, first_pair == 1,
                      frequent["gram"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64),
                      size[0], size[1], singles, pairs.filter(_level("n") < first_pair))


def _levels(counts: DataFrame, most: float) -> tuple[int, np.ndarray, int]:
    """The lowest power of two from which on all n-grams fit, the mean count at each level, and the entries used.

    An n-gram takes one entry for each level up to its own.
    """
    found = {r["level"]: r for r in counts.filter("n > 1").groupBy(_level("n").alias("level"))
             .agg(F.count("*").alias("grams"), F.avg("n").alias("mean")).collect()}
    top = max(found, default=0)
    first, reached, entries = top + 1, 0, 0
    for level in range(top, 0, -1):
        reached += found[level]["grams"] if level in found else 0
        if entries + reached > most:
            break
        first, entries = level, entries + reached
    means = [found[k]["mean"] if k in found else 1.4 * 2.0**k for k in range(first, top + 1)]
    return first, np.array([0.0, *means]), entries


_SCORED = ("struct<n_tokens: long, n_known: long, base_score: double, models: array<double>, print1: long, print2: long, "
           "rare: array<long>, pairs: array<struct<gram: long, share: float, single: float>>>")


def score_texts(docs: DataFrame, model: NgramModel, text: str = "text", learned: Column | None = None) -> DataFrame:
    """Add n_tokens, n_known, base_score and score to every row of ``docs``.

    ``score`` is the log10 probability of the text under word pairs mixed with
    single words. ``base_score`` is that of its words alone, from exact
    counts with 0.1 added to each; ``n_known`` tokens occur in the texts learned
    from. ``learned`` says which rows the model was fitted on: their pairs occur at least
    once, so that most need no lookup in the table. Null and empty texts have one token, the
    end. Rows are scored by their text, whatever their other columns hold or are called.
    """
    bulk = docs.sparkSession.sparkContext.broadcast(
        (model.blocks, model.bits, model.word_counts, model.pair_counts, model.all_repeated, model.frequent,
         model.frequent_counts))
    total, vocabulary = model.tokens, model.vocabulary
    room = total + ADDED * (vocabulary + 1)

    @F.arrow_udf(_SCORED)
    def score(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        held = NgramModel(*bulk.value, total, vocabulary, None, None)
        for column, known in columns:
            batch = pa.RecordBatch.from_arrays([column, known], ["text", "known"])
            out = [_scored(held, part.column("text"), part.column("known"), room) for part in chunks(batch)]
            yield pa.concat_arrays(out or [_scored(held, column, known, room)])

    kept = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]
    known = F.lit(False) if learned is None else F.coalesce(learned, F.lit(False))
    scored = materialize(docs.select((F.struct(*kept) if kept else F.lit(0)).alias("doc"), score(F.col(text), known).alias("s"),
                                     known.alias("known")), "first-scores")
    key = ["print1", "print2", "known"]

    def looked_up(column: str, table: DataFrame, *sums: Column) -> DataFrame:
        """Sums over what the table says about the n-grams in ``column``, once for each distinct text."""
        asked = scored.filter(F.size(f"s.{column}") > 0).select("s.print1", "s.print2", "known", f"s.{column}")
        return (asked.dropDuplicates(key).select(*key, F.explode(column).alias("x"))
                .select(*key, *(["x.*"] if column == "pairs" else [F.col("x").alias("gram")]))
                .join(table, "gram").groupBy(*key).agg(*sums))

    # What an unknown word or pair was given at first is replaced by what its count deserves.
    words_found = looked_up("rare", model.singles, F.count("*").alias("more_known"),
                            F.sum(F.log10((F.col("n") + ADDED) / ADDED)).alias("more"))
    follows = F.least(F.lit(1.0), F.col("n") * F.col("share"))
    pairs_found = looked_up("pairs", model.rare_pairs, F.array(*[
        F.sum(F.log10(1 + share * follows / ((1 - share) * F.col("single")))) for share in PAIR_SHARES]).alias("gains"))
    models = [F.col("s.models")[k] + F.coalesce(F.col("gains")[k], F.lit(0.0)) for k in range(len(PAIR_SHARES))]
    best = F.greatest(*models)
    mean = sum((F.pow(F.lit(10.0), m - best) for m in models), F.lit(0.0)) / len(models)
    return (
        scored.withColumns({"print1": F.col("s.print1"), "print2": F.col("s.print2")})
        .join(words_found, key, "left").join(pairs_found, key, "left")
        .select(*[F.col("doc")[c].alias(c) for c in kept], "s.n_tokens",
                (F.col("s.n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                (F.col("s.base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
                (best + F.log10(mean)).alias("score"))
    )


def _scored(model: NgramModel, column: pa.Array, known: pa.Array, room: float) -> pa.Array:
    """First scores of each text, its fingerprint, and the words and pairs whose count is still to be looked up."""
    tokens, owner = _tokens(column)
    n = len(column)
    per_text = lambda values: np.bincount(owner, values, n)
    exact = model.exact(tokens)
    known = known.to_numpy(zero_copy_only=False).astype(bool)[owner]
    rough = np.where(exact > 0, exact, np.maximum(np.where(known, 1, RARE), model.count(tokens, model.word_counts)))
    before = np.r_[0, rough[:-1]]
    first = np.r_[True, owner[1:] != owner[:-1]][:len(owner)]
    end = max(1, int(model.exact(np.array([END]))[0]))
    before[first] = end
    single = np.minimum(1.0, (rough + ADDED) / room)
    pairs = _pairs(tokens, owner)
    count = model.count(pairs, model.pair_counts)
    absent = count == 0
    if model.all_repeated:
        # A text that was learned from has no unseen pair: what the filter lacks occurs once.
        once = absent & known
        count[once] = 1
        absent &= ~once
    follows = np.minimum(count, np.minimum(before, rough)) / before
    models = np.stack([per_text(np.log10(share * follows + (1 - share) * single)) for share in PAIR_SHARES], axis=1)
    unsure = np.flatnonzero(exact == 0)
    place = np.arange(len(tokens), dtype=np.uint64)
    prints = []
    for salt in (1, 2):
        running = np.cumsum(mix(tokens + np.uint64(salt) + (place - place[first][owner]) * np.uint64(0x9E3779B97F4A7C15)))
        ends = running[np.cumsum(np.bincount(owner, minlength=n)) - 1] if n else running
        prints.append((ends - np.r_[np.uint64(0), ends[:-1]])[:n])

    def lists(at, values):
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(owner[at], minlength=n))], pa.int32()), values)

    absent = np.flatnonzero(absent)
    asked = pa.StructArray.from_arrays(
        [pa.array(pairs[absent].view(np.int64)), pa.array((1 / before[absent]).astype(np.float32)),
         pa.array(single[absent].astype(np.float32))], ["gram", "share", "single"])
    columns = {
        "n_tokens": pa.array(np.bincount(owner, minlength=n)), "n_known": pa.array(per_text(exact > 0).astype(np.int64)),
        "base_score": pa.array(per_text(np.log10((exact + ADDED) / room))),
        "models": pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(PAIR_SHARES), pa.int32()), pa.array(models.ravel())),
        "print1": pa.array(prints[0].view(np.int64)), "print2": pa.array(prints[1].view(np.int64)),
        "rare": lists(unsure, pa.array(tokens[unsure].view(np.int64))), "pairs": lists(absent, asked)}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
