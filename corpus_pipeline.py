"""Prepare a text corpus for training: five stages from raw documents to the final mix.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run`` applies them in
order, writing what each stage keeps before the next one reads it. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecodex.llm import decontamination, jobs, mixing, repeats, simhash, toxicity
from linecodex.session import new_output_dir
from linecodex.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that occurred earlier in the corpus."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontamination.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row per copy of a document in the mix of all sources by weight."""
    return mixing.mixed_texts(mixing.mix(mixing.with_places(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns what the last one wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
