"""Text quality: a document classifier's evidence, combined with that of its host and path.

The classifier is a logistic regression on how a text is written. Its
posteriors are then summed by host and by path. A site's rate is shrunk towards
the level above it (path, host, all documents), the more so the fewer documents
it has; how strongly is estimated from the spread between sites.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendweave.llm.samples import labelled_texts
from spendweave.llm.textblocks import run_hashes, split_words, text_blocks, text_bytes
from spendweave.plans.storage import materialize

BYTE_GROUPS = {"mark": b"#$%&*@^~=<>{}[]\\", "shout": b"!", "bar": b"|_", "upper": bytes(range(65, 91)),
               "digit": b"0123456789", "stop": b".,;:?", "other": bytes(range(128, 256))}
N_FEATURES = len(BYTE_GROUPS) + 4


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of bytes, repetition, word length and size."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = []
    for members in BYTE_GROUPS.values():
        total = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(members))[data])])
        shares.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
    words = split_words(data, offsets)
    runs = run_hashes(words.hashes, 4)
    fresh, varied = np.ones(len(texts)), np.ones(len(texts))
    for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
        if b - a > 4:
            fresh[i] = len(np.unique(runs[a:b - 3])) / (b - a - 3)
            varied[i] = len(np.unique(words.hashes[a:b])) / (b - a)
    count = np.diff(words.first)
    return np.column_stack([np.sqrt(np.array(shares).T), 1 - fresh, 1 - varied,
                            size / np.maximum(count, 1) / 10, np.log1p(count) / 5])


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> np.ndarray:
    """Weights fitted on the documents that `labels` (doc_id, quality) names, of which at most `most` are read.

    The sample follows a hash of doc_id; rows without a label are ignored.
    Without examples all weights are 0 and every text is as good as not.
    """
    rows = (labelled_texts(docs, labels.where("quality IN (0, 1)"), "quality", most)
            .select("text", F.col("quality").cast("double")).mapInArrow(_measured, "x array<double>, y double")
            .toArrow())
    y = rows.column("y").to_numpy()
    x = np.array(rows.column("x").to_pylist(), float).reshape(-1, N_FEATURES)
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(30 if len(y) else 0):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(features(texts)), pa.list_(pa.float64())), rows.column("quality")], ["x", "y"])


def score_quality(docs: DataFrame, weights: np.ndarray, host: Column, path: Column,
                  id_column: str = "doc_id", text_column: str = "text", least: float = 0.5) -> DataFrame:
    """Per row: doc_id, host, path, evidence (log-odds of the text alone), score (0 to 1), kept.

    kept marks scores of `least` or more. Null and empty texts are scored as
    texts without words; rows without a host or path form a site of their own.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                        F.coalesce(path.cast("string"), F.lit("")).alias("path"))
    rows = materialize(texts.mapInArrow(_judged(weights), "doc_id long, host string, path string, evidence double"),
                       "evidence").withColumn("p", 1 / (1 + F.exp(-F.col("evidence"))))
    paths = materialize(rows.groupBy("host", "path").agg(F.count("*").alias("path_n"), F.sum("p").alias("path_sum")),
                        "paths")
    hosts = materialize(paths.groupBy("host").agg(F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum")),
                        "hosts")
    rate, host_weight = _prior(hosts, "host_n", "host_sum")
    _, path_weight = _prior(paths, "path_n", "path_sum")
    # A document's own posterior does not count as evidence of its site.
    of_host = (F.col("host_sum") - F.col("p") + host_weight * rate) / (F.col("host_n") - 1 + host_weight)
    of_path = (F.col("path_sum") - F.col("p") + path_weight * F.col("of_host")) / (F.col("path_n") - 1 + path_weight)
    odds = lambda p: F.log(p / (1 - p))
    total = F.col("evidence") + odds(F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), of_path))) - odds(F.lit(rate))
    score = 1 / (1 + F.exp(-total))
    return (rows.join(hosts, "host").withColumn("of_host", of_host).join(paths, ["host", "path"])
            .select("doc_id", "host", "path", "evidence", score.alias("score"), (score >= least).alias("kept")))


def _judged(weights: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for rows, texts in text_blocks(batches):
            evidence = np.clip(features(texts) @ weights[:-1] + weights[-1], -12, 12)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "host", "path")), pa.array(evidence)],
                                             ["doc_id", "host", "path", "evidence"])
    return run


def _prior(sites: DataFrame, n: str, total: str) -> tuple[float, float]:
    """The rate over all sites, and how many documents the prior of one site is worth.

    The spread between sites beyond what chance gives sets the weight: sites
    that differ much are believed soon, sites that differ little are pooled.
    """
    rate = F.col(total) / F.col(n)
    row = sites.agg(F.sum(n).alias("n"), F.sum(total).alias("total"), F.count("*").alias("sites"),
                    F.sum(F.col(n) * rate * rate).alias("squares")).first()
    if not row["n"]:
        return 0.5, 2.0
    mean = min(1 - 1e-6, max(1e-6, row["total"] / row["n"]))
    chance = mean * (1 - mean)
    spread = max(0.0, (row["squares"] - row["n"] * mean ** 2 - row["sites"] * chance) / row["n"])
    return mean, min(1e6, max(2.0, chance / spread - 1)) if spread > 0 else 1e6
