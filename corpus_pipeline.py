"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes the documents that the one before it has written and returns
the documents that it keeps.  ``run`` writes every stage to the shared folder,
so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import benchmark_leaks, fair_mixing, line_crf, ngram_join, sentence_spans
from reelrank.llm.queries import read
from reelrank.session import run_path
from reelrank.sources.sinks import write_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return line_crf.keep_good(docs, line_crf.fit_quality(docs, read(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-copies."""
    return ngram_join.one_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; those left without a word go."""
    cut = sentence_spans.remove_repeated_sentences(docs).where("n_removed < n_sentences or n_sentences = 0")
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return benchmark_leaks.without_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix in its order, repeats as rows of their own."""
    return fair_mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_path(spark, "corpus_pipeline"))
    return docs
