"""Quality rules whose cutoffs keep the share of wrongly rejected texts under control.

Each rule rejects texts in which one measured share is too high. The cutoffs of
all rules are chosen together, per stratum, from labelled texts: they count as
safe only if an exact binomial test shows that they reject few good texts, with
the error probability divided over the strata.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.config import materialize

SPACE = r"[\x20\x09-\x0D]+"
RULES = {
    "symbol_share": lambda: F.try_divide("n_symbols", "word_chars"),
    "capital_share": lambda: F.try_divide("n_capitals", "word_chars"),
    "dup_line_share": lambda: F.try_divide("n_dup_lines", "n_lines"),
    "repeat_share": lambda: F.try_divide("n_repeat_words", "n_words"),
}
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75)
RISK = 0.02       # largest share of good texts that all rules together may reject in a stratum
ERROR = 0.05      # probability that any stratum exceeds the risk


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice."""
    def covered(hashes: Column) -> Column:
        def in_order(s: Column) -> Column:
            again = F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False))
                             | F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False)))
            return F.size(F.array_distinct(F.flatten(
                F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(placed, in_order))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(bind(hashes, covered))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use to every row; null texts count as empty.

    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``),
    n_capitals (A to Z), n_lines (lines with a word), n_dup_lines (those equal
    to an earlier one) and n_repeat_words (words in three-word windows found
    at least twice).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    left = lambda pattern: F.length(F.regexp_replace(whole, pattern, "")).cast("long")
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = bind(words, lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("again")))
    lined = bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("unique")))
    return (
        docs.withColumns({"_words": counted, "_lines": lined, "word_chars": left(SPACE),
                          "n_symbols": left(r"[^#*$%&|<>]+"), "n_capitals": left("[^A-Z]+")})
        .withColumns({"n_words": F.col("_words.n").cast("long"), "n_lines": F.col("_lines.n").cast("long"),
                      "n_dup_lines": (F.col("_lines.n") - F.col("_lines.unique")).cast("long"),
                      "n_repeat_words": F.col("_words.again").cast("long")})
        .drop("_words", "_lines")
    )


def _allowed(n: Column, risk: float, error: Column) -> Column:
    """Largest number of failures in ``n`` trials that still proves a rate under ``risk``; null if none does.

    Adds up the binomial probabilities of 0, 1, 2.. failures at rate ``risk``
    in logarithms until they pass ``error``.
    """
    start = F.struct((n * F.log(F.lit(1 - risk))).alias("term"), F.lit(float("-inf")).alias("sum"),
                     F.lit(None).cast("long").alias("most"))

    def add(state: Column, k: Column) -> Column:
        high, low = F.greatest(state["sum"], state["term"]), F.least(state["sum"], state["term"])
        total = high + F.log1p(F.exp(low - high))
        return F.struct(
            (state["term"] + F.log((n - k) / (k + 1.0)) + math.log(risk / (1 - risk))).alias("term"),
            total.alias("sum"),
            F.when(total <= F.log(error), k).otherwise(state["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk).cast("long")), start, add)["most"]


def _tightening(bad: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, ...]]:
    """Joint settings from the loosest to the strictest: for each rule, how many of the cutoffs are passed.

    ``bad`` has, for each kind of bad text, the first setting of each rule that
    rejects it, and their number. Each step tightens the rule that rejects the
    most further bad texts for each cutoff passed; steps that reject none are left out.
    """
    steps = [(0,) * len(RULES)]
    while True:
        now = steps[-1]
        bad = [(first, n) for first, n in bad if all(f > at for f, at in zip(first, now))]
        gains = []
        for rule, at in enumerate(now):
            for to in range(at + 1, len(CUTOFFS) + 1):
                more = sum(n for first, n in bad if first[rule] <= to)
                gains.append((more / (to - at), -to, -rule))
        gain, to, rule = max(gains, default=(0, 0, 0))
        if not gain:
            return steps
        steps.append(tuple(-to if k == -rule else at for k, at in enumerate(now)))


def safe_cutoffs(labelled: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per stratum and one column per rule: the cutoff above which the rule rejects.

    ``labelled`` has measured texts with a boolean column ``good``. Joint
    settings of all rules are tested from the loosest to the strictest by the
    good texts that they reject together, and the tests end at the first that
    fails. Only bad texts decide on the order of the settings, so this needs no
    correction; the error is divided by the number of strata. Of the safe settings
    the one that best separates bad from good texts is taken, the loosest of
    equals. A rule that it does not use has no cutoff (null) and rejects nothing;
    without enough good texts (about 220 with four strata) this holds for all.
    """
    cuts = sorted(CUTOFFS, reverse=True)
    passed = lambda share: F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut >= F.coalesce(share, F.lit(0.0)))) + 1
    cases = materialize(labelled.select(F.col(stratum).alias("stratum"), "good", *[
        passed(share()).alias(rule) for rule, share in RULES.items()]), "labelled-texts")
    # At most one row per combination of cutoffs.
    bad = cases.filter(~F.col("good")).groupBy(*RULES).count().collect()
    steps = _tightening([(tuple(r[rule] for rule in RULES), r["count"]) for r in bad])
    short_of = lambda rule, settings: F.size(F.filter(F.array(*map(F.lit, settings)), lambda at: at < F.col(rule)))
    first = F.least(*map(short_of, RULES, zip(*steps)))
    over = lambda k, good: F.count_if((F.col("first") <= k) & (F.col("good") == good))
    setting = lambda s: [F.lit(cuts[at - 1] if at else None).cast("double").alias(rule) for rule, at in zip(RULES, s)]
    counts = cases.withColumn("first", first).groupBy("stratum").agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_bad"),
        F.array(*[F.struct(F.lit(-k).alias("order"), over(k, True).alias("good"), over(k, False).alias("bad"), *setting(s))
                  for k, s in enumerate(steps)]).alias("steps"))
    strata = F.count(F.lit(1)).over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    allowed = counts.withColumn("n_strata", strata).withColumn(
        "allowed", _allowed(F.col("n_good"), risk, error / F.col("n_strata")))
    # False rejections only grow from the loosest setting on, so those that pass are the first ones.
    safe = F.filter("steps", lambda x: x["good"] <= F.col("allowed"))
    gain = lambda x: F.coalesce(F.try_divide(x["bad"], F.col("n_bad")), F.lit(0.0)) - F.try_divide(x["good"], F.col("n_good"))
    best = F.array_max(F.transform(safe, lambda x: F.struct(gain(x).alias("gain"), x["order"].alias("order"), x.alias("step"))))
    return allowed.withColumn("best", best["step"]).select(
        "stratum", *[F.col(f"best.{rule}").alias(f"{rule}_cutoff") for rule in RULES])


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", doc_id: str = "doc_id", text: str = "text",
                min_words: int = 50, max_repeat_percent: int = 50, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """Measure all documents, learn the cutoffs from ``labels`` and judge every document.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad); rows with a
    null in either are left out. The result has one row per row of ``docs``:
    the id, the stratum, the counts of :func:`measure`, each rule's cutoff,
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them repeated) and ``kept``. A null
    stratum is a stratum of its own.
    """
    measured = materialize(
        measure(docs.select(F.col(doc_id).alias("doc_id"), F.col(stratum).alias("stratum"), F.col(text).alias("text")))
        .drop("text"), "quality-counts")
    good = (labels.select(F.col(doc_id).alias("doc_id"), F.col("quality").cast("int").alias("quality"))
            .dropna().groupBy("doc_id").agg((F.min("quality") == 1).alias("good")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    # Bad texts that fail already need no cutoff.
    cutoffs = (safe_cutoffs(measured.join(good, "doc_id").filter(F.col("good") | ~failed), "stratum", risk, error)
               .withColumnRenamed("stratum", "cutoffs_of"))
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cutoffs_of")), "left").drop("cutoffs_of")
    rejected = F.lit(False)
    for rule, share in RULES.items():
        rejected = rejected | F.coalesce(share() > F.col(f"{rule}_cutoff"), F.lit(False))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected)
