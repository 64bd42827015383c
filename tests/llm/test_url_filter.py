"""URL verdicts against plain matching of every rule. All addresses are made up."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from cellpulse.llm import url_filter

RULES = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("b.net", "/es/x", "allow"), ("c.org", "/", "allow"), ("c.org", "/", "block"), ("d.org", "", "block"), (None, "/", "block")]


def _plain(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), h.count("."), h + p, v == "block") for h, p, v in rules
           if h is not None and ("." + host).endswith("." + h) and path.startswith(p)]
    best = max(fit, default=None)
    return host, path, best and best[2], "block" if best and best[3] else "allow"


def _check(spark, urls, rules):
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(tuple(r) for r in got.collect()) == [(k, u, *_plain(u, rules)) for k, u in enumerate(urls)]


def test_odd_urls(spark):
    _check(spark, [None, "", "a.com/en/", "http://", "http://A.com/en/1", "https://www.a.com/en/?q#x", "x://y.www.a.com/en",
                   "http://a.com", "http://a.com?/en/", "http://nota.com/EN/", "ftp://x.b.net/es/xy", "http://b.net/es/",
                   "http://c.org/1", "http://d.org", "http://u:p@e.org:80/://f.com/", "://com/", "http://net/es/\n?",
                   "http://.com/", "http://com./", "http://É.com/é", "http://" + "a." * 2000 + "com/" + "x" * 50_000] * 2, RULES)
    _check(spark, ["http://a.com/"], [])
    _check(spark, [], RULES)


def test_many_rules_in_several_parts(spark, monkeypatch):
    rng = random.Random(3)
    host = lambda: ".".join(rng.choices("abcdefgh", k=rng.randrange(1, 5)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in
                  ((host(), rng.choice(["", "/", "/x", "/x/y"])) for _ in range(900))}.values())
    urls = [f"http://{host()}{rng.choice(['', '/', '/x', '/x/y/z'])}" for _ in range(4000)]
    _check(spark, urls, rules)
    monkeypatch.setattr(url_filter, "MAX_BYTES", 3000)
    _check(spark, urls, rules)


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(60_000).select("id", F.xxhash64("id").alias("a"), F.xxhash64(F.lit(7), "id").alias("b"))
    # A rough first level: half of all keys are mistaken for listed ones, so that many levels are needed.
    levels = url_filter.fit_cascade(keys.filter("id % 7 = 0"), keys, 1)
    rows = keys.orderBy("id").toPandas()
    got = url_filter.is_listed(levels, *(rows[c].to_numpy().view(np.uint64) for c in "ab"))
    assert len(levels) > 4 and (got == (rows["id"] % 7 == 0)).all()
