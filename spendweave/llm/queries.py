"""Each operator over the whole `documents` table of a folder, with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendweave.llm import (bpe, collocations, decontamination, fingerprints, lines, near_duplicates as near,
                            personal_data, quality, repeats, token_files, toxicity, whitening)
from spendweave.llm.wordids import tokenizer_file
from spendweave.plans.storage import run_folder
from spendweave.sources.tables import read_table


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies by distinct 3-word shingles, at a similarity of 0.85 or more."""
    return near.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, percent=85)


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token-id files, read them back and describe each document."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder,
                                  tokenizer_file("word_bpe_49k.json"))
    return token_files.token_documents(token_files.read_token_files(spark, folder))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every text with a byte-level BPE vocabulary; digests of both."""
    return bpe.round_trip_digests(read_table(spark, sf_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers, and secrets in every text."""
    return personal_data.find_personal_data(read_table(spark, sf_dir, "documents")).drop("n_secret")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every text, judged with its source (as host) and language section (as path)."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.score_quality(docs, quality.train(docs, read_table(spark, sf_dir, "labels")), F.col("source"), F.col("lang"))


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, also with small edits."""
    return decontamination.find_passages(read_table(spark, sf_dir, "documents"),
                                         read_table(spark, sf_dir, "benchmark"))


def _bucket(column: str, buckets: int) -> Column:
    return F.crc32(F.col(column).cast("string")) % buckets


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every text; a quarter of the labels is held out from learning."""
    docs, held_out = read_table(spark, sf_dir, "documents"), _bucket("doc_id", 4) == 2
    scored = toxicity.score(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every text without passages of 50 words that an earlier document holds."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components of the distinct ones, scaled to variance 1."""
    rows = whitening.whole_vectors(read_table(spark, sf_dir, "embeddings"))
    fitted = whitening.fit(rows)
    return (whitening.whiten(rows, fitted).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
            .withColumn("identity_error", F.lit(fitted.identity_error)))


def without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every text without lines of 40 characters that five documents share."""
    kept = lines.drop_common_lines(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"))
