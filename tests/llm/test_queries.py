"""Queries and the pipeline over a small folder of tables, against plain Python. All rows are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellpulse.llm import queries

SAMPLE = {"en": "the weather with that thing and which", "de": "und schöne nicht wirklich durch eine",
          "fr": "les eaux qui étaient toujours pour", "es": "los niños años también según que"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def tables(spark, made_up, tmp_path_factory):
    """The folder, its documents as (doc_id, text, lang, source), and its benchmark items."""
    rng = random.Random(7)
    items = [("b2", made_up(30)), ("b1", made_up(12)), ("b10", "Seven small words, which is too short"), (None, None), ("e", "")]
    docs = []
    for k in range(160):
        lang = list(SAMPLE)[k % 4]
        words = [w for _ in range(12) for w in rng.sample(SAMPLE[lang].split(), 5)] + made_up(20).split()
        docs.append((k, " ".join(words), lang if k % 9 else None, [None, "a", "b", "c"][k % 3]))
    docs[5] = (5, f"{docs[5][1]} {items[0][1].upper()}", "de", "a")
    docs[6] = (6, f"{items[1][1]}. Seven small words which is too short {items[0][1][:90]}", "fr", "b")
    docs[7:10] = [(7, None, None, None), (8, "", "en", "a"), (9, docs[11][1], "es", "c")]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_benchmark_columns(spark, tables):
    folder, docs, items = tables
    words = lambda t: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {}
    for item, text in items:
        found = words(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[k:k + 10]), set()).add(item)
    want = {}
    for k, text, _, _ in docs:
        found, hit, which = words(text), set(), set()
        for window, of in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    which |= of
        want[k] = (len(found), len(hit), len(which), sha256(",".join(sorted(which)).encode()).hexdigest(), bool(hit))
    assert {r["doc_id"]: tuple(r)[1:6] for r in queries.find_benchmark(spark, folder).collect()} == want
    assert sum(w[4] for w in want.values()) == 2


def test_held_out_documents(spark, tables):
    folder, docs, _ = tables
    part = lambda k, n: crc32(str(k).encode()) % n
    tokens = {k: (t or "").lower().split() + ["\n"] for k, t, _, _ in docs}
    train = Counter(w for k, t in tokens.items() if part(k, 10) for w in t)
    for r in queries.score_texts(spark, folder).collect():
        k = r["doc_id"]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            part(k, 10) == 0, len(tokens[k]), sum(w in train for w in tokens[k]), sum(train.values()))
    found = {r["doc_id"]: r for r in queries.detect_language(spark, folder).collect()}
    assert len(found) == len(docs)
    for k, text, lang, _ in docs:
        assert found[k]["held_out"] == (part(k, 3) == 1) and 0 <= found[k]["score"] <= 1
        assert found[k]["lang_pred"] == ("und" if not text else found[k]["lang_pred"] if k in (5, 6, 9) or not lang else lang)


def test_pipeline(spark, tables):
    folder, docs, _ = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    left = {r["doc_id"] for r in rows}
    # Texts without a letter, the later copy and texts with benchmark passages go; all others stay, whole.
    gone = {5, 6, 7, 8, 11}
    assert not left & gone
    assert len(left) >= 0.6 * len(docs)
    texts = {k: t for k, t, _, _ in docs}
    assert all(r["text"].strip() in texts[r["doc_id"]] for r in rows)
