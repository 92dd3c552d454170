"""The corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import benchmark_leaks, boilerplate_lines, collocations, fair_mixing, language_codes, license_scan, line_crf, ngram_join, page_text, repeated_bytes, rule_lists, sentence_spans


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return benchmark_leaks.benchmark_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, by a line-labelling model fitted on the labelled ones."""
    docs = read(spark, sf_dir, "documents")
    return line_crf.score_quality(docs, line_crf.fit_quality(docs, read(spark, sf_dir, "labels")))


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document, and whether the learned rules keep it."""
    docs = read(spark, sf_dir, "documents")
    return rule_lists.apply_rules(docs, rule_lists.fit_rules(docs, read(spark, sf_dir, "labels")))


def find_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licenses(read(spark, sf_dir, "documents"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read(spark, sf_dir, "documents")
    return language_codes.identify_languages(docs, language_codes.fit_languages(docs))


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(read(spark, sf_dir, "pages"))


def plan_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    mix = fair_mixing.mix_sources(read(spark, sf_dir, "documents"), weights=(5, 2, 1), share=1.5, passes=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "finish")


def find_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near-copies and number of links of every document."""
    return ngram_join.similar_documents(read(spark, sf_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    cut = sentence_spans.remove_repeated_sentences(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_sentences", "n_removed", "text")


def remove_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is left without the long strings that occur twice."""
    return repeated_bytes.remove_repeated_bytes(read(spark, sf_dir, "documents"), length=400)


def drop_shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines every document loses because other documents have them too, and a digest of the rest."""
    cut = boilerplate_lines.drop_common_lines(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words meet more often than chance would have it."""
    return collocations.collocations(read(spark, sf_dir, "documents"))
