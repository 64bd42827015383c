"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps.
Between stages the documents are written as Parquet, so a lost executor or a
restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.config import materialize
from cellpulse.llm import decontaminate, language, mixing, near_dups, repeats
from cellpulse.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text has no letters, and fill in the language where it is missing.

    The language is learned from the documents that have one. If none has, it stays null.
    """
    found = language.detect_language(docs, language.fit_languages(docs)).filter(language.has_letters())
    told = F.when(F.col("lang_pred") != language.UNDETERMINED, F.col("lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", told)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dups.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out that an earlier document already has, and bring n_chars up to date."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
