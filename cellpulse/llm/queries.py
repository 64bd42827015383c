"""Training-data queries over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm import (
    decontaminate, divergence, html, language, licenses, mixing, near_dups, ngram_lm, quality, repeats, tokens, url_filter,
)
from cellpulse.sources.tables import read_table

# Which parts of the web to take pages from: host, path and verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _remainder(doc_id: str, n: int) -> Column:
    """A document's fixed part of ``n`` parts, by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass quality rules whose cutoffs are safe for good texts of each language."""
    return quality.apply_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word runs, and the one of each that stays."""
    return near_dups.group_near_duplicates(read_table(spark, tables_dir, "documents"), size=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes or more from before."""
    return repeats.repeat_summary(read_table(spark, tables_dir, "documents"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of each document under a model of the nine tenths that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 10) == 0, F.lit(False))
    model = ngram_lm.fit_ngrams(docs.filter(~held_out))
    return ngram_lm.score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model,
                                learned=~F.col("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def find_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is copied from which benchmark items."""
    found = decontaminate.find_benchmark(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                         read_table(spark, tables_dir, "benchmark"))
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(m["first"], m["last"]))))
    items = F.sort_array(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licence notices each document holds."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html.extract_text(pages).select("page_id", "url", "text", "n_chars")


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    model = language.fit_languages(docs.filter(~held_out))
    return language.detect_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under the 32k SentencePiece vocabulary in the folder $TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, model).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used, by the longest rule that fits its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set them apart."""
    return divergence.audit_sources(read_table(spark, tables_dir, "documents"))
