"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask and encode.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it
kept. Stages hand on Parquet tables, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendweave.llm import bpe, decontamination, near_duplicates, personal_data, quality
from spendweave.llm.wordids import tokenizer_file
from spendweave.plans.storage import materialize
from spendweave.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.train(docs, read_table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, weights, F.col("source"), F.col("lang"))
    return _without(docs, scored.where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; shorter ones than 16 bytes, such as a word, are no proof of a leak."""
    items = read_table(spark, sf_dir, "benchmark").where(F.octet_length("text") >= 16)
    return _without(docs, decontamination.find_passages(docs, items))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text; bpe.decode() gives the texts back."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder: (doc_id, ids) of what remains."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
