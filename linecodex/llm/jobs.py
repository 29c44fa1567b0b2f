"""The corpus operators applied to whole tables, each ``(spark, tables_dir) -> DataFrame``.

Documents whose ids leave a certain remainder of their CRC-32 are held out: models never
learn from them, so the scores of those rows can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from . import alignment, decontamination, language, language_model, mixing, near_vectors, repeats, simhash, toxicity


def held_out(parts: int, part: int) -> Column:
    """Whether CRC-32 of the doc_id, written as text, leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    placed = mixing.with_places(read_table(spark, tables_dir, "documents")).drop("text", "lang", "n_chars")
    mixed = mixing.mix(materialize(placed))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Learn toxicity from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return toxicity.fit_toxicity(toxicity.marked_texts(docs, labels.where(~held_out(4, 2))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.3 and more counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out(4, 2).alias("held_out"))
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it begins."""
    return decontamination.find_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occurred earlier in the corpus."""
    return repeats.repeat_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(4, 2))
    network = language.fit_languages(docs.where("NOT held_out"))
    return language.predict_languages(docs, network, "held_out")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a model of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_model.fit_language_model(docs.where(~held_out(10, 0)))
    return language_model.score_texts(docs, model, held_out(10, 0))


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece tokenizer cut every document, side by side.

    ``tokenizer_dir`` holds byte_bpe_50k.json and piece_bpe_32k.model; by default the folder
    that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.compare_tokenizers(read_table(spark, tables_dir, "documents"), alignment.TokenizerPair.read(*files))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among all that point nearly the same way."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))
