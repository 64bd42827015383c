"""Operators that compare texts with each other against brute force. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellpulse.llm import near_dups, ngram_lm, repeats

SCHEMA = "doc_id long, text string, node long, lang string"


@pytest.fixture(scope="module")
def texts(made_up):
    rng = random.Random(3)
    base = [made_up(n) for n in (60, 90, 120, 7, 2)]
    out = [None, "", " ", "a", "A", *base, made_up(3000)]
    for k in range(60):  # near copies of a few texts, some with a passage in common
        words = base[k % 3].split()
        for _ in range(k % 5):
            words[rng.randrange(len(words))] = made_up(1)
        out.append(" ".join(words) + (" " + base[2][:300] if k % 7 == 0 else ""))
    return out + base[:2] + ["é" * 120 + "x", "y" + "é" * 120, "ab " * 200]


def _table(spark, texts):
    return spark.createDataFrame([(k, t, 0, None) for k, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("part_shingles", [400, 10**6])
def test_groups_equal_all_pairs(spark, texts, part_shingles):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    find = lambda k: k if root[k] == k else find(root[k])
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            root[max(find(a), find(b))] = min(find(a), find(b))
    got = near_dups.group_near_duplicates(_table(spark, texts), part_shingles=part_shingles).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        k: (len(sets[k]), find(k), find(k) == k) for k in range(len(texts))}
    assert near_dups.drop_near_duplicates(_table(spark, texts)).count() == len({find(k) for k in range(len(texts))})


def test_rows_without_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c", 0, None), (1, "a b c", 0, None), (2, "a b c", 0, None), (2, "a b c", 0, None)], SCHEMA)
    got = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in near_dups.group_near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (2, 1, False), (2, 1, False), (None, None, True)]
    assert near_dups.group_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_bytes_equal_brute_force(spark, texts):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        left = bytes(b for b, g in zip(data, gone) if not g)
        want[k] = (len(data), sum(gone), runs, repeats.sha256(left).hexdigest())
    got = repeats.repeat_summary(_table(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want
    left = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(_table(spark, texts)).collect()}
    assert left[5] == texts[5] and left[0] is None and len(texts) - 5 not in left


def test_texts_without_id_stay_apart(spark, made_up):
    first, clean, tail = made_up(40), made_up(50), made_up(10)
    rows = [(1, first), (None, first), (None, clean), (None, f"{first} {tail}")]
    docs = spark.createDataFrame([(k, t, 0, None) for k, t in rows], SCHEMA)
    assert sorted(r["text"].strip() for r in repeats.remove_repeats(docs).collect()) == sorted([first, clean, tail])
    got = sorted((r["n_bytes"], r["n_removed"]) for r in repeats.repeat_summary(docs).collect())
    n = len(first)
    assert got == sorted([(n, 0), (n, n), (len(clean), 0), (n + 1 + len(tail), n)])


@pytest.mark.parametrize("blocks, learned, error", [(256, True, 0.1), (256, False, 0.1), (0, True, 1e-5), (0, False, 1e-5)])
def test_scores(spark, texts, monkeypatch, blocks, learned, error):
    """Scores equal a plain model, to a small error a token with a filter and exactly without room for one."""
    monkeypatch.setattr(ngram_lm, "MAX_BLOCKS", blocks)
    docs = _table(spark, texts).withColumns({"print1": F.lit(7), "more": F.lit("x"), "s": F.lit(1)})
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    train = Counter(w for t in tokens[10:] for w in t)
    pairs = Counter(p for t in tokens[10:] for p in zip(["\n", *t], t))
    n, v = sum(train.values()), len(train)
    seen = F.col("doc_id") >= 10
    model = ngram_lm.fit_ngrams(docs.filter(seen))
    assert (model.tokens, model.vocabulary) == (n, v)

    def plain(words):
        count = lambda w: train[w] or 0.5
        sums = [sum(math.log10(share * min(1, pairs[a, b] / count(a)) + (1 - share) * (count(b) + 0.1) / (n + 0.1 * (v + 1)))
                    for a, b in zip(["\n", *words], words)) for share in ngram_lm.PAIR_SHARES]
        return max(sums) + math.log10(sum(10 ** (x - max(sums)) for x in sums) / len(sums))

    rows = ngram_lm.score_texts(docs, model, learned=seen if learned else None).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["print1"], r["more"]) == (len(words), sum(w in train for w in words), 7, "x")
        assert math.isclose(r["base_score"], sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel_tol=1e-9)
        assert abs(r["score"] - plain(words)) <= error * len(words), (r["doc_id"], r["score"], plain(words))


def test_scores_without_a_collection(spark, texts):
    docs = _table(spark, texts)
    none = ngram_lm.fit_ngrams(docs.limit(0))
    assert ngram_lm.score_texts(docs, none).filter("score <= 0 and n_known = 0").count() == len(texts)
