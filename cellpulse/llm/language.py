"""Language identification in two steps: first the language family, then the language.

Families, and the languages within one, are told apart by one-versus-one linear
support vector machines over the shares of letter trigrams in the whole text.
Each machine is fitted in its own Spark task on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.config import materialize
from cellpulse.llm.text import chunks, column_bytes

# Language families by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "pl", "cs", "uk", "sk", "bg", "sr", "hr", "sl"),
}
UNDETERMINED = "und"
FEATURES = 4096
SAMPLE = 1000     # labelled texts per language that a model is fitted on
ROUNDS = 300

_LETTERS = np.zeros(256, np.uint32)  # 0: not a letter
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 155)


def family_of(lang: str) -> str:
    """The family of a language code, or the code itself."""
    return next((name for name, codes in FAMILIES.items() if lang in codes), lang)


def _trigrams(data: np.ndarray, offsets: np.ndarray):
    """Feature number and weight (0 or 1) at every byte, and each text's first and last position."""
    code = _LETTERS[data]
    wide = np.concatenate([code, np.zeros(2, np.uint32)])
    value = (wide[:-2] * np.uint32(155) + wide[1:-1]) * np.uint32(155) + wide[2:]
    feature = (value * np.uint32(2654435761)) >> np.uint32(20)
    counted = (wide[1:-1] > 0).astype(np.float32)  # a letter in the middle
    return feature, counted, offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - 2)


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.r_[0.0, np.cumsum(values, dtype=np.float64)]
    return total[ends] - total[starts]


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang and, per text, the share of each trigram feature."""
    for batch in batches:
        for part in chunks(batch):
            feature, counted, starts, ends = _trigrams(*column_bytes(part.column("text")))
            rows = [np.bincount(feature[a:b], counted[a:b], FEATURES) for a, b in zip(starts, ends)]
            rows = [(x / max(1.0, x.sum())).astype(np.float32) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [part.column("lang"), pa.array(rows, pa.list_(pa.float32()))], ["lang", "shares"])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by accelerated gradient steps."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):  # the largest curvature sets the step
        v = x.T @ (weight * (x @ v))
        v /= max(np.linalg.norm(v), 1e-12)
    step = 1 / (2 * np.linalg.norm(x.T @ (weight * (x @ v))) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(ROUNDS):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * (x.T @ (weight * slack * y)))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def _fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
    x = np.stack(rows["shares"].to_numpy()).astype(np.float32)
    root = np.sqrt((x ** 2).mean(axis=0)) + 1e-4  # rare trigrams weigh as much as frequent ones
    w, bias = _fit(x / root / np.sqrt(FEATURES), rows["side"].to_numpy(np.float32))
    return pd.DataFrame({"first": rows["first"][:1], "second": rows["second"][:1],
                         "weights": [(w / root / np.sqrt(FEATURES)).astype(np.float64)], "bias": [bias]})


@dataclass
class LanguageModel:
    """Pairs of names, each with the weights of the machine that tells them apart."""

    languages: list[str]
    pairs: list[tuple[str, str]]
    weights: np.ndarray  # FEATURES x pairs
    biases: np.ndarray


def fit_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  sample: int = SAMPLE) -> LanguageModel:
    """Fit the machines on about ``sample`` texts per language, chosen by a hash of ``key``.

    Rows with a null or empty text or a null language are left out. With one
    language there is nothing to tell apart; with none every text is undetermined.
    """
    usable = labelled.select(F.xxhash64(F.col(key).cast("string")).alias("place"), F.col(lang).alias("lang"),
                             F.col(text).alias("text")).filter("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(counts)
    families = sorted({family_of(x) for x in languages})
    pairs = [*combinations(families, 2)] + [
        (a, b) for a, b in combinations(languages, 2) if family_of(a) == family_of(b)]
    if not pairs:
        return LanguageModel(languages, [], np.zeros((FEATURES, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample / n))])
    chosen = usable.filter(F.col("place") / 2.0**64 + 0.5 < F.get(F.map_values(F.map_filter(
        share, lambda k, _: k == F.col("lang"))), F.lit(0))).select("lang", "text")
    shares = materialize(chosen.mapInArrow(_shares, "lang string, shares array<float>"), "language-sample")
    sides = [(a, b, x, side) for a, b in pairs for side, name in ((1, a), (-1, b))
             for x in languages if name in (x, family_of(x))]
    sides = shares.sparkSession.createDataFrame(sides, "first string, second string, lang string, side int")
    fitted = {(r["first"], r["second"]): r for r in (
        shares.join(F.broadcast(sides), "lang").groupBy("first", "second")
        .applyInPandas(_fit_pair, "first string, second string, weights array<double>, bias double").collect())}
    pairs = [p for p in pairs if p in fitted]
    return LanguageModel(languages, pairs, np.stack([fitted[p]["weights"] for p in pairs], axis=1).astype(np.float32),
                         np.array([fitted[p]["bias"] for p in pairs]))


def _winner(names: list[str], margins: dict[tuple[str, str], np.ndarray], n: int):
    """Per text: the name with the most votes (ties: the larger margin) and how sure the vote is, 0.5 to 1."""
    if len(names) == 1:
        return np.zeros(n, int), np.ones(n)
    votes, least = np.zeros((len(names), n)), np.full((len(names), n), np.inf)
    for (a, b), margin in margins.items():
        for name, m in ((a, margin), (b, -margin)):
            k = names.index(name)
            votes[k] += (m > 0) + 0.4 * np.tanh(m) / len(names)
            least[k] = np.minimum(least[k], m)
    best = votes.argmax(axis=0)
    sure = 1 / (1 + np.exp(-4 * np.clip(least[best, np.arange(n)], 0, 50)))
    return best, sure


def _predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    feature, counted, starts, ends = _trigrams(*column_bytes(column))
    total = np.maximum(1.0, _sums(counted, starts, ends))
    margins = {pair: _sums(model.weights[:, k][feature] * counted, starts, ends) / total + model.biases[k]
               for k, pair in enumerate(model.pairs)}
    n = len(column)
    families = sorted({family_of(x) for x in model.languages})
    family, sure = _winner(families, {p: m for p, m in margins.items() if p in {*combinations(families, 2)}}, n)
    names, score = np.empty(n, object), np.empty(n)
    for k, name in enumerate(families):
        inside = [x for x in model.languages if family_of(x) == name]
        best, within = _winner(inside, {p: m for p, m in margins.items() if p in {*combinations(inside, 2)}}, n)
        here = family == k
        names[here] = np.array(inside, object)[best[here]]
        score[here] = (sure * within)[here]
    return names.tolist(), score


def has_letters(text: str = "text") -> Column:
    """True for texts with a letter, so that a language can be told; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of ``docs``, from the text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch, names, scores = pa.RecordBatch.from_arrays([column], ["text"]), [], []
            for part in chunks(batch):
                found, score = _predict(model, part.column("text"))
                names += found
                scores.append(score)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate([*scores, []]), pa.float64())], ["lang", "score"])

    def known(value: Column, other) -> Column:
        return F.when(has_letters(text), value).otherwise(F.lit(other))

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return (docs.withColumn("_found", predict(text))
            .withColumns({"lang_pred": known(F.col("_found.lang"), UNDETERMINED), "score": known(F.col("_found.score"), 0.0)})
            .drop("_found"))
