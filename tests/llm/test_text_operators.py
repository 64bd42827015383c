"""Operators on single texts against plain Python, odd rows included. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellpulse.llm import decontaminate, html, language, licenses, mixing, quality, tokens

ODD = [None, "", " \n", "a", "A b", "x" * 50_000, "é 　ß \x0b b", "▁ a  b ▁▁", "<s> </s><unk>", "a\nb\r\n\ta "]


def _table(spark, texts, extra="lang"):
    rows = [(k, t, "en" if k % 3 else None, k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], f"doc_id long, text string, {extra} string, n_words long")


def test_token_counts_equal_the_library(spark, made_up):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [*ODD, made_up(300), "The  quick brown fox. " * 20 + "\U0001f600"]
    with open(path, "rb") as f:
        got = tokens.count_tokens(_table(spark, texts), f.read(), limit=100).collect()
    coder = SentencePieceProcessor(model_file=path)
    for row in got:
        n = len(coder.encode(row["text"] or ""))
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (n, len((row["text"] or "").encode()), n > 100)


def test_measures_equal_plain_python(spark, made_up):
    line = made_up(6)
    texts = [*ODD, f"{line}\n{line}\n \n{line} #*", "b b b b b c", made_up(2000)]
    for row in quality.measure(_table(spark, texts)).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(i, i + 3)} if len(runs) < 500 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_cutoffs_need_proof_and_keep_good_texts(spark):
    rows = [("en", g, 0 if g else 50) for g in [True] * 3000 + [False] * 50] + [("fr", True, 0), (None, False, 9)]
    cases = spark.createDataFrame(rows, "s string, good boolean, n_symbols long").withColumns(
        {c: F.lit(100) for c in ("word_chars", "n_words", "n_lines")} |
        {c: F.lit(0) for c in ("n_capitals", "n_dup_lines", "n_repeat_words")})
    got = {r["stratum"]: r["symbol_share_cutoff"] for r in quality.safe_cutoffs(cases, "s").collect()}
    assert got == {"en": 0.4, "fr": None, None: None}


def test_rules_are_proven_together(spark):
    # 250 good texts prove a joint risk of 2 % for one stratum, but not a quarter of it for each rule.
    rows = [("en", True, 0, 0)] * 250 + [("en", False, 50, 0)] * 9 + [("en", False, 0, 30)] * 5 + [("fr", True, 0, 0)] * 50
    cases = spark.createDataFrame(rows, "s string, good boolean, n_symbols long, n_capitals long").withColumns(
        {c: F.lit(100) for c in ("word_chars", "n_words", "n_lines")} | {c: F.lit(0) for c in ("n_dup_lines", "n_repeat_words")})
    got = {r["stratum"]: tuple(r)[1:] for r in quality.safe_cutoffs(cases, "s").collect()}
    assert got == {"en": (0.4, 0.2, None, None), "fr": (None,) * 4}


def test_benchmark_passages(spark, made_up):
    item, short = made_up(14), "one two three"
    bench = spark.createDataFrame([("b", item), ("a", short), ("n", None), (None, "")], "item_id string, text string")
    words = item.split()
    texts = [*ODD, f"x {item.upper()}! y", " ".join(words[:9]), "One, two; three", "one two",
             f"{' '.join(words[3:13])} {made_up(3)} one two three"]
    for block in (10, 10**6):
        found = decontaminate.find_benchmark(_table(spark, texts), bench, block_bytes=block).collect()
        spans = {r["text"]: sorted((m["item_id"], m["first"], m["last"]) for m in r["matches"]) for r in found}
        assert [spans[t] for t in texts[-5:]] == [[("b", 1, 14)], [], [("a", 0, 2)], [], [("a", 13, 15), ("b", 0, 9)]]
        assert all(spans[t] == [] for t in ODD)


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use
    cookies on this site to make it better for all of you.</div><article><h1>A &amp; B</h1><p>First  line<br>second
    <b>part</b><p>Third.<div class="comments"><p>Nice article, thanks a lot for it!</p></div></article>
    <script>var t="</p>"</script><form>Search <input></form><footer>&copy; me</footer>"""
    assert html.main_text(page) == "A & B\nFirst line\nsecond part\nThird."
    assert [html.main_text(x) for x in (None, "", "<", "<nav>x</nav>")] == ["", "", html.main_text("<"), ""]


PARTS = [f"This is paragraph {k} of a text that was made up to test how main text is told from the rest." for k in range(10)]
LINES = "".join(f"<p>{x}</p>" for x in PARTS)
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li><li><a href=/n>News</a></li></ul>"


@pytest.mark.parametrize("page", [
    f"<body><h1>Title</h1>{LINES}",
    f"<body>{MENU}<h1>Title</h1>{LINES}<div>&copy; 2020 Someone. All rights reserved.</div>",
    f"<div class=container><h1>Title</h1>{LINES}</div>",
    f"<div>{MENU}</div><div><h1>Title</h1>{LINES.replace('p>', 'div>')}</div>",
    f"<article><header class=entry-header><h1>Title</h1></header>{LINES}<footer>Posted in <a>News</a></footer></article>",
    f"<article><h1>Title</h1>{LINES.replace('<p>', '<p class=share-price>')}</article>",
    f"<article><h1>Title</h1>{LINES}<ol class=commentlist><li><p>{PARTS[0] * 3}</p><li>Thanks!</ol></article>",
    f"<article><h1>Title</h1>{LINES}</article><section id=comments><article><p>{PARTS[0] * 3}</article></section>",
    f"<main><div class=topnav>{MENU}</div><h1>Title</h1>{LINES}</main>",
    f"<main><h1>Title</h1>{LINES.replace('</p>', f'</p><div class=ad>{PARTS[1] * 9}</div>', 1)}<aside>{LINES}</aside></main>",
    f"<body class=has-sidebar><form><div class=with-sidebar><h1>Title</h1>{LINES}</div><div class=sidebar>{PARTS[1]}</div></form>",
    f"<article class='post tag-cookies comments-open'><h1><a>Title</a></h1>{LINES}</article>",
])
def test_main_text_of_many_kinds_of_pages(page):
    assert html.main_text(page).split("\n") == ["Title", *PARTS]


def test_neighbours_decide_on_blocks_in_doubt():
    link = "<p><a href=/x>See also the other text</a></p>"
    inside = LINES.replace("</p>", f"</p>{link}", 1)
    assert "See also" in html.main_text(f"<main>{inside}</main>")
    assert "See also" not in html.main_text(f"<main>{LINES}<div>{link * 9}</div></main>")


def test_odd_and_long_pages():
    assert html.main_text("<article><p>One<![foo]><![ ]> and two.<![endif]--><p>Three.") == "One and two.\nThree."
    blocks = [f"Block {k} " + "of text " * (k % 40) for k in range(20_000)]
    assert html.main_text("<main><p>" + "<p>".join(blocks)).split("\n") == [b.strip() for b in blocks]


def test_end_tags_at_any_depth_and_open_heads():
    text = "Real text of the page. " * 10
    for menu in ("nav", "aside"):
        assert html.main_text(f"<{menu}>{'<font>' * 300}Home</{menu}><p>{text}<p>{text}").split("\n") == [text.strip()] * 2
    for start in ("<body><p>", "<p>", ""):
        assert html.main_text(f"<html><head><title>t</title><style>p {{}}</style>\n{start}{text}") == text.strip()


def test_minimum_cut_equals_all_labellings():
    rng = random.Random(2)
    for n in [*range(1, 8)] * 30:
        keep, drop = ([rng.randrange(9) / 2 for _ in range(n)] for _ in range(2))
        ties = {(a, b): rng.randrange(1, 5) / 2 for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4}

        def cost(labels):
            return (sum(d if x else k for x, k, d in zip(labels, keep, drop))
                    + sum(w for (a, b), w in ties.items() if labels[a] != labels[b]))

        assert cost(html.minimum_cut(keep, drop, ties)) == min(map(cost, product([False, True], repeat=n)))


def test_languages(spark):
    sample = {"en": "the weather with that thing", "de": "und schöne nicht wirklich durch", "fr": "les eaux qui étaient toujours",
              "es": "los niños años también según"}
    rows = [(k, lang, " ".join(text.split()[k % 3:] * 3)) for lang, text in sample.items() for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = language.fit_languages(docs)
    assert docs.count() == language.detect_language(docs, model).filter("lang = lang_pred and score > 0.5").count()
    odd = language.detect_language(_table(spark, [None, "", "12 !?", "the weather"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd] == ["und"] * 4 + ["en"]
    none = language.fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in language.detect_language(docs, none).collect()} == {"und"}


def test_licences(spark, made_up):
    texts = [*ODD, f"{made_up(40)}\nReleased under the\n MIT licence. {made_up(9)}", f"{made_up(31)} Released under the MIT License.",
             f"This work is licensed under the GNU General Public License, version 3. {made_up(60)}"]
    got = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(_table(spark, texts)).collect()}
    assert got == {(11, "MIT"), (12, "GPL-3.0")}


def test_licences_side_by_side(spark):
    texts = ["Released under the MIT License. Licensed under the Apache License, Version 2",
             "This work is licensed under the GNU General Public License, version 2."]
    got = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(_table(spark, texts)).collect()}
    assert got == {(0, "MIT"), (0, "Apache-2.0"), (1, "GPL-2.0")}


def test_language_stage_keeps_unlabelled_texts(spark):
    docs = spark.createDataFrame([(1, "the weather with that thing", "en"), (2, "the other weather", None), (3, "12 !?", "en")],
                                 "doc_id long, text string, lang string")
    stage = lambda d: {r["doc_id"]: r["lang"] for r in corpus_pipeline.keep_known_languages(spark, d, "").collect()}
    assert stage(docs) == {1: "en", 2: "en"}
    assert stage(docs.withColumn("lang", F.lit(None).cast("string"))) == {1: None, 2: None}


@pytest.mark.parametrize("n", [0, 1, 400])
def test_mix_reaches_its_targets(spark, made_up, n):
    rows = [(k, made_up(1 + k % 7) if k % 50 else None, [None, "a", "b", "c"][min(3, k % 9)], 1) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == n and all(r["taken"] <= 3 * r["size"] for r in got)
    total, targets = sum(r["size"] for r in got), {r["source"]: r["target"] for r in got}
    for source, target in targets.items():
        assert abs(sum(r["taken"] for r in got if r["source"] == source) - target) <= 21
    assert abs(sum(targets.values()) - total) < 1e-6 * max(1, total)
    assert mixing.mixed_documents(docs).count() == sum(r["copies"] for r in got)
    assert sorted(got, key=str) == sorted(mixing.mix_sources(docs.repartition(3)).collect(), key=str)


def test_sources_that_fill_at_the_same_level(spark):
    sizes = spark.createDataFrame([("a", 4000), ("b", 4000), ("c", 80), (None, 4000)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    level = (12080 - 240) / 12
    assert got == pytest.approx({"a": 5 * level, "b": 2 * level, "c": 240, None: 5 * level})
