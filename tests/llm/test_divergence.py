"""The source audit against counting every document in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cellpulse.llm import divergence
from cellpulse.llm.divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def _plain(rows, min_docs, top):
    groups, docs_of = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        docs_of[lang or ""].update(set(terms))
    out = []
    for lang in docs_of:
        kept = [t for t, n in docs_of[lang].items() if n >= min_docs]
        sources = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(sources.values(), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        shares, usual = {s: share(c) for s, c in sources.items()}, share(whole)
        for s, mine in shares.items():
            pairs = [(o, sum(abs(mine[t] - q[t]) for t in kept)) for o, q in shares.items() if o != s]
            terms = [(t, mine[t] - usual[t]) for t in kept if sources[s][t] and mine[t] > usual[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(items[:most])]
    return sorted(out)


@pytest.mark.parametrize("min_docs,top", [(3, 5), (30, 50), (1, 2)])
def test_equals_counting_documents(spark, made_up, monkeypatch, min_docs, top):
    monkeypatch.setattr(divergence, "BATCH_BYTES", 1500)  # many batches, so that counts must add up across them
    rng = random.Random(min_docs)
    words = made_up(60).split() + ["é", "ÀB", "\xa0x", "a1b", "https://a.b/c", "İ", "x y"]
    marks = ["", ",", ".", "!", '"', "-z", "'s", "1"]
    rows = [(k, " ".join(rng.choice(words[:rng.choice([5, 20, 67])]) + rng.choice(marks) for _ in range(rng.randrange(30))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), "x") for k in range(300)]
    rows += [(7, None, "fr", "a", None), (8, "one two", "fr", "z", None), (9, "", None, "empty", "t"), *rows[:9],
             (11, "w.w-W" * 20_000, "en", "a", None)]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), min_docs=min_docs, top=top)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, min_docs, top)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
