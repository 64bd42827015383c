"""Periodic runs against a search over all periods. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cellpulse.llm import runs


def _all_runs(words) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, by trying each period from the smallest on."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def _texts(rng):
    for _ in range(300):
        words = []
        while len(words) < rng.randrange(1, 120):
            part = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 14))]
            words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[:rng.randrange(len(part))]
        yield words
    yield []
    yield [1] * 5
    yield [1] * 6
    yield [1] * 3000
    yield [bin(k).count("1") % 2 for k in range(5000)]  # has squares but never a third repeat
    long = list(range(700))
    yield [5, *long * 4, 9, *long * 5, 3]


@pytest.mark.parametrize("seed", range(4))
def test_equals_trying_every_period(seed):
    texts = list(_texts(random.Random(seed)))
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    found = runs.word_runs(np.array([w for t in texts for w in t]), offsets)
    for k, words in enumerate(texts):
        assert found.get(k, []) == _all_runs(words), words[:200]


def test_odd_rows_and_clashing_columns(spark):
    texts = [None, "", " \n\t", "a", "ha " * 6 + "End", "x A b\tA b\nA  b A b a", "\xa0 \xa0 \xa0 \xa0 \xa0 \xa0", "w" * 100_000]
    docs = spark.createDataFrame([(k, t, "old", k) for k, t in enumerate(texts)] + [(4, texts[4], "old", 4)],
                                 "doc_id long, text string, runs string, start long")
    got = runs.find_runs(docs)
    assert got.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    rows = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got.collect())
    assert rows == [
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "a"), (4, [(0, 6, 1)], "ha End"), (4, [(0, 6, 1)], "ha End"),
        (5, [(1, 8, 2)], "x A b a"), (6, [(0, 6, 1)], "\xa0"), (7, [], "w" * 100_000)]
    assert runs.find_runs(docs.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    from hashlib import sha256

    texts = ["b b b b b b a a a a a a", "c d " * 4 + "e " * 8, None]
    rows = [tuple(r) for r in runs.run_summary(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
            .orderBy("doc_id").collect()]
    digest = lambda s: sha256(s.encode()).hexdigest()
    assert rows == [
        (0, 2, 0, 6, 1, 6000, digest("0,6,1\n6,6,1\n"), digest("b a")),
        (1, 2, 0, 8, 2, 4000, digest("0,8,2\n8,8,1\n"), digest("c d e")),
        (2, 0, None, None, None, None, digest(""), digest(""))]
