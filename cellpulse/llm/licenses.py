"""Finding licence notices in texts, also when they are slightly changed or wrapped.

Overlapping windows of words are compared with notice templates by MinHash. The
windows are made for the length of the templates, so that a window around a
notice always shares at least 0.3 of its three-word runs with the template;
``BANDS`` single-hash bands then miss it less than once in a million times.
What is retrieved is verified by the exact share of the template's runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpulse.config import materialize

# Common licence notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-or-later", "either version 2 of the License, or (at your option) any later version"),
    ("GPL-3.0-or-later", "either version 3 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "under the terms of the GNU Lesser General Public License"),
    ("AGPL-3.0", "under the terms of the GNU Affero General Public License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights"),
]
RUN = 3                     # words of a run
WINDOW = 12                 # words of the smallest window; the next ones are twice as long each
SHARE = 0.8                 # of a template's runs that a match must have
LEAST_SIMILARITY = 0.3      # of a template and the best window around it
BANDS = math.ceil(math.log(1e-6) / math.log(1 - LEAST_SIMILARITY))


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as a table of license and text."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _runs(text: Column) -> Column:
    """Hash of each run of three words; words are letters and digits, lower-cased."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit("[a-z0-9]+"), F.lit(0))
    hashed = lambda w: F.when(F.size(w) >= RUN, F.transform(
        F.sequence(F.lit(0), F.size(w) - RUN),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(RUN)]))).otherwise(F.array().cast("array<bigint>"))
    return F.get(F.transform(F.array(words), hashed), F.lit(0))


def _bands(runs: Column) -> Column:
    """The least hash of a window's runs under each of the hash functions."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.struct(
        k.alias("band"), F.array_min(F.transform(runs, lambda x: F.xxhash64(x, k))).alias("least")))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, share: float = SHARE, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document and licence found: doc_id, license, n_places, first_word and share.

    ``templates`` has license and text, the notices to look for (the built-in
    ones by default); it is a curated list that fits into a query. Notices of
    fewer than 5 words are too common to be told from other text and are
    ignored, as are null ones. Matches of one licence that overlap are one place;
    where notices of several licences match the same words, the closest counts.
    ``first_word`` is where the window of the first begins, ``share`` the
    highest share of a notice's runs. Texts without a notice, null texts and
    empty ones have no row. Rows that share an id count as one document.
    """
    sought = (notice_templates(docs.sparkSession) if templates is None else templates).select(
        "license", _runs(F.col("text")).alias("sought")).filter(F.size("sought") >= 3).distinct()
    sought = materialize(sought.withColumn("window", (WINDOW * F.pow(F.lit(2), F.greatest(F.lit(0), F.ceil(F.log2(
        (F.size("sought") + RUN - 2) / (0.75 * WINDOW)))))).cast("int")).withColumn("template", F.xxhash64("sought")),
        "license-templates")
    known = sought.agg(F.array_distinct(F.flatten(F.collect_list("sought"))), F.collect_set("window")).first()
    empty = "doc_id {}, license string, n_places long, first_word int, share double"
    if not known[0]:
        return docs.sparkSession.createDataFrame([], empty.format(dict(docs.dtypes)[doc_id]))
    any_run = F.array(*map(F.lit, known[0])).cast("array<bigint>")

    # A window can only collide with a template if they share a run, so texts and windows without any are passed over.
    likely = materialize(docs.select(F.col(doc_id).alias("doc_id"), _runs(F.col(text)).alias("runs"))
                         .filter(F.arrays_overlap("runs", any_run)), "license-candidates")
    windows = likely.withColumn("window", F.explode(F.array(*map(F.lit, sorted(known[1]))))).select(
        "doc_id", "window", "runs", F.explode(F.sequence(F.lit(0), F.size("runs") - 1, (F.col("window") / 4).cast("int")))
        .alias("first_word")).withColumn("runs", F.slice("runs", F.col("first_word") + 1, F.col("window") - RUN + 1))
    hashed = (windows.filter(F.arrays_overlap("runs", any_run)).withColumn("at", F.explode(_bands(F.col("runs"))))
              .select("doc_id", "window", "first_word", "runs", "at.band", "at.least"))
    targets = (sought.withColumn("at", F.explode(_bands(F.col("sought"))))
               .select("license", "template", "sought", "window", "at.band", "at.least"))
    found = (
        hashed.join(targets, ["window", "band", "least"])
        .withColumn("n_sought", F.size(F.array_distinct("sought")))
        .withColumn("share", F.size(F.array_intersect("runs", "sought")) / F.col("n_sought"))
        .filter(F.col("share") >= share)
    )
    # Notices that differ in a number or a word match the same runs; these count for the closest one only.
    match = ["doc_id", "window", "license", "template", "first_word", "share", "n_sought"]
    placed = lambda run, i: F.struct((F.col("first_word") + i).alias("place"), run.alias("run"))
    place = Window.partitionBy("doc_id", "window", "place")
    found = (
        found.select(*match, F.filter(F.transform("runs", placed), lambda x: F.array_contains("sought", x["run"])).alias("at"))
        .distinct()
        .select(*match, F.inline("at")).withColumn("best", F.max("share").over(place)).filter("share = best")
        .groupBy(*match).agg(F.count_distinct("run").alias("n_own")).filter(F.col("n_own") / F.col("n_sought") >= share)
    )
    # Windows of one notice follow each other by a quarter of their length.
    return (
        found.groupBy("doc_id", "license").agg(
            F.sort_array(F.collect_set(F.struct("first_word", "window"))).alias("at"), F.max("share").alias("share"))
        .select("doc_id", "license", F.size(F.filter("at", lambda x, i: (i == 0) | (
            x["first_word"] >= F.get(F.col("at"), i - 1)["first_word"] + F.get(F.col("at"), i - 1)["window"] / 2)))
            .cast("long").alias("n_places"), F.col("at")[0]["first_word"].alias("first_word"), "share")
    )
