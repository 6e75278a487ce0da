"""Removal of long word passages that an earlier document already holds.

Seeds are winnowed: every stretch of `length` words has one least hash among
its runs of SEED_WORDS words, and equal stretches have the same one. Documents
meet on these seeds; only around seeds that several documents share are whole
stretches compared, and overlapping matches grow into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.llm.textblocks import (Words, list_column, mix, run_hashes, run_least, signed,
                                       split_words, text_blocks, text_bytes)
from spendweave.plans.storage import materialize

SEED_WORDS = 10
KEY = ["doc_id", "text_a", "text_b"]


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_removed, kept_sha256 (of the kept words, joined by one space).

    A word goes when it lies in `length` consecutive words that also stand in
    a document with a smaller id; all comparisons are made on the input texts.
    Null and empty texts have no words. Rows without an id neither lose words
    nor take any from others; rows with equal ids do not affect each other.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    profiles = materialize(texts.mapInArrow(
        lambda batches: _profiles(batches, length),
        "doc_id long, text_a long, text_b long, n_words long, kept_sha256 string, seeds array<long>"),
        "profiles")
    # Whole copies of an earlier text need no search: all of their words go.
    firsts = materialize(profiles.where(f"n_words >= {length}").groupBy("text_a", "text_b")
                         .agg(F.min("doc_id").alias("first_doc")), "first-copies")
    placed = profiles.join(firsts, ["text_a", "text_b"], "left")
    kept = _kept(texts, placed.where("doc_id = first_doc"), length)
    copy = F.coalesce(F.col("first_doc") < F.col("doc_id"), F.lit(False))
    return (placed.join(kept, KEY, "left")
            .select("doc_id", "n_words",
                    F.when(copy, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).alias("n_removed"),
                    F.when(copy, F.sha2(F.lit("").cast("binary"), 256))
                    .otherwise(F.coalesce("rest_sha256", "kept_sha256")).alias("kept_sha256")))


def _kept(texts: DataFrame, profiles: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_a, text_b, removed, rest_sha256) of documents that lose words."""
    seeds = profiles.select(*KEY, F.explode("seeds").alias("seed")).distinct()
    met = materialize(seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                      .where("low < high").select("seed"), "shared-seeds")
    # One list per document, no longer than its text.
    seeded = seeds.join(met, "seed").groupBy(*KEY).agg(F.collect_list("seed").alias("seeds"))
    found = materialize(texts.join(seeded, "doc_id"), "seeded-texts")
    stretches = materialize(found.mapInArrow(lambda batches: _stretches(batches, length),
                                             "stretch long, doc_id long, text_a long, text_b long, start int"),
                            "stretches")
    owners = materialize(stretches.groupBy("stretch")
                         .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                         .where("low < high").select("stretch", "low"), "stretch-owners")
    starts = (stretches.join(owners, "stretch").where("doc_id > low")
              .groupBy(*KEY).agg(F.collect_list("start").alias("starts")))
    return found.drop("seeds").join(starts, KEY).mapInArrow(
        lambda batches: _cut(batches, length),
        "doc_id long, text_a long, text_b long, removed long, rest_sha256 string").distinct()


def _word_sequences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's whole word sequence."""
    place = np.arange(len(words.start)) - np.repeat(words.first[:-1], np.diff(words.first))
    both = []
    for salt in (1, 2):
        sums = np.cumsum(mix(words.hashes ^ mix(place * 2 + salt)), dtype=np.uint64)
        totals = np.concatenate([np.zeros(1, np.uint64), sums])[words.first]
        both.append(signed(totals[1:] - totals[:-1]))
    return both[0], both[1]


def _profiles(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        data, offsets = text_bytes(texts)
        words = split_words(data, offsets)
        seeds = run_least(run_hashes(words.hashes, SEED_WORDS), length - SEED_WORDS + 1)
        own = [np.unique(seeds[a:max(a, b - length + 1)]) for a, b in zip(words.first[:-1], words.first[1:])]
        kept = [sha256(b" ".join(data[a:b].tobytes().split())).hexdigest()
                for a, b in zip(offsets[:-1], offsets[1:])]
        text_a, text_b = _word_sequences(words)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(text_a), pa.array(text_b),
             pa.array(np.diff(words.first), pa.int64()), pa.array(kept, pa.string()),
             list_column(signed(np.concatenate(own)), map(len, own))],
            [*KEY, "n_words", "kept_sha256", "seeds"])


def _stretches(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each text whose seed is among the shared ones."""
    for rows, texts in text_blocks(batches):
        words = split_words(*text_bytes(texts))
        seeds = run_least(run_hashes(words.hashes, SEED_WORDS), length - SEED_WORDS + 1)
        whole = run_hashes(words.hashes, length)
        text_a, text_b = _word_sequences(words)
        keys = {c: rows.column(c).to_numpy(zero_copy_only=False) for c in KEY}
        for i, shared in enumerate(rows.column("seeds")):
            a, b = words.first[i], words.first[i + 1] - length + 1
            if b <= a or (text_a[i], text_b[i]) != (keys["text_a"][i], keys["text_b"][i]):
                continue  # a row that shares its id with another text
            wanted = shared.values.to_numpy(zero_copy_only=False).view(np.uint64)
            at = np.flatnonzero(np.isin(seeds[a:b], wanted))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(whole[a + at])), *(pa.array(np.full(len(at), keys[c][i])) for c in KEY),
                 pa.array(at, pa.int32())], ["stretch", *KEY, "start"])


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        text_a, text_b = _word_sequences(split_words(*text_bytes(texts)))
        same = ((text_a == rows.column("text_a").to_numpy(zero_copy_only=False))
                & (text_b == rows.column("text_b").to_numpy(zero_copy_only=False)))
        removed, digests = [], []
        for text, starts in zip(texts, rows.column("starts")):
            words = text.as_py().encode().split()
            at = starts.values.to_numpy(zero_copy_only=False)
            # A text that merely shares the id has other places; its row is dropped below.
            edges = np.bincount(at, minlength=len(words) + length + 1).astype(np.int64)
            edges[length:] -= edges[:-length].copy()
            gone = np.cumsum(edges)[:len(words)] > 0
            removed.append(int(gone.sum()))
            digests.append(sha256(b" ".join(w for w, g in zip(words, gone) if not g)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [*(rows.column(c) for c in KEY), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
            [*KEY, "removed", "rest_sha256"]).filter(pa.array(same))
