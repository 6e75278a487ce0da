"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, <label>) of at most `most` documents among the rows (doc_id, <label>) of `labels`.

    The documents are chosen by a hash of their id before any text is read. Only these ids
    travel, `most` at most, so the texts are neither sorted nor shuffled.
    """
    chosen = labels.select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label)
