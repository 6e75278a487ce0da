"""Near-duplicate texts: circulant MinHash finds candidates, full shingle sets confirm them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.llm.bits import BITS, bit_table, held_by
from spendweave.llm.components import connected_components
from spendweave.llm.textblocks import (LOWER, list_column, mix, run_hashes, signed, split_words,
                                       text_blocks, text_bytes)
from spendweave.plans.storage import materialize

# Shingles are folded onto this many places, which the permutations reorder.
PLACES = 1 << 20
ROWS_PER_BAND = 6
# Share of the pairs exactly at the threshold that may share no band.
MISSED = 1e-5


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id, kept.

    A text's set holds its distinct runs of `shingle_words` words in lower
    case (A-Z only); a shorter text is one shingle. Two texts are linked when
    100 * shared >= percent * all shingles of both. component_id is the
    smallest id reachable over links; kept marks the row that carries it.

    Null and empty texts, and texts of white space, have no shingles and are
    linked with nothing. Rows that share an id count as one document with
    several texts. A row without an id takes its component from equal texts
    and is kept only when none of them has an id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                        F.col(text_column).alias("text"))
    profiles = materialize(texts.mapInArrow(
        _profiler(shingle_words, band_count(percent / 100)),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "profiles")
    # Texts with equal sets form a class; only one of each class is compared with others.
    classes = materialize(profiles.where("n_shingles > 0").groupBy("set_a", "set_b")
                          .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"),
                               F.first("bands").alias("bands")), "classes")
    components = _class_components(texts, classes.where("doc IS NOT NULL"), shingle_words, percent)
    members = (profiles.drop("bands")
               .join(classes.select("set_a", "set_b", "doc"), ["set_a", "set_b"], "left")
               .join(components.withColumnRenamed("node", "doc"), "doc", "left"))
    component = F.coalesce("component", "doc", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"),
                          F.col("doc_id").eqNullSafe(component).alias("kept"))


def band_count(similarity: float) -> int:
    """Bands needed so that a pair of this similarity shares one, but for a share of MISSED."""
    return math.ceil(math.log(MISSED) / math.log(1 - similarity ** ROWS_PER_BAND))


def _class_components(texts: DataFrame, classes: DataFrame, shingle_words: int,
                      percent: int) -> DataFrame:
    """Components over the confirmed links between classes.

    Texts that agree on a band share a bucket. Each member is first compared
    with the bucket's most central one, which joins a group of copies with one
    link per member instead of all pairs. What then still stands apart from
    that member is compared by rare shingles.

    The most central text has the most company over all its buckets. Among
    edited copies that is the one nearest to their source, so it is alike
    enough to nearly every text that is alike to any of them.
    """
    buckets = classes.select("doc", "n", F.posexplode("bands").alias("band", "key"))
    sizes = buckets.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    crowded = materialize(buckets.join(sizes, ["band", "key"]), "buckets")
    company = crowded.groupBy("doc").agg(F.sum("size").alias("company"))
    heads = (crowded.join(company, "doc").groupBy("band", "key")
             .agg(F.min(F.struct(-F.col("company"), "doc", "n")).alias("head")))
    shared = materialize(crowded.join(heads, ["band", "key"])
                         .select("band", "key", "doc", "n", F.col("head.doc").alias("head"),
                                 F.col("head.n").alias("head_n")), "bucket-heads")
    # A bit table picks the texts where they are read; joining them would shuffle them all.
    wanted = texts.sparkSession.sparkContext.broadcast(
        bit_table(shared.select(F.shiftleft("doc", 64 - BITS).alias("key")).distinct()))
    sets = materialize(texts.where("doc_id IS NOT NULL")
                       .mapInArrow(_set_reader(shingle_words, wanted), "doc long, shingles array<long>"), "shingle-sets")
    alike = f"100 * least(n, head_n) >= {percent} * greatest(n, head_n)"
    links = _confirmed(shared.where("doc <> head").where(alike), sets, percent)
    components = connected_components(links)
    at = components.select(F.col("node").alias("doc"), F.col("component").alias("doc_in"))
    at_head = components.select(F.col("node").alias("head"), F.col("component").alias("head_in"))
    apart = materialize(shared.join(at, "doc", "left").join(at_head, "head", "left")
                        .where("coalesce(doc_in, doc) <> coalesce(head_in, head)")
                        .select("band", "key", "doc"), "apart")
    mates = shared.join(apart.select("band", "key").distinct(), ["band", "key"], "left_semi")
    pairs = _pairs_by_rare_shingles(
        sets.join(mates.select("doc").distinct(), "doc", "left_semi"),
        apart.select("doc").distinct(), percent)
    return connected_components(links.union(_confirmed(pairs, sets, percent)))


def _pairs_by_rare_shingles(sets: DataFrame, wanted: DataFrame, percent: int) -> DataFrame:
    """All pairs (doc, head) that can be alike enough, with doc among the wanted ones.

    With the shingles of both texts in one order, rarest first, two sets that
    share at least `least` shingles must share one among the first
    n - least + 1 of each. Edited copies of one text start with their own
    edits, so they meet only where they share some of these.
    """
    items = sets.select("doc", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = items.groupBy("shingle").agg(F.count("*").alias("texts"))
    first = F.expr(f"slice(array_sort(collect_list(struct(texts, shingle))), 1, "
                   f"n - cast(ceil({percent} * n / 100) as int) + 1)")
    rare = materialize(items.join(counts, "shingle").groupBy("doc", "n").agg(first.alias("rare"))
                       .select("doc", "n", F.posexplode("rare").alias("place", "item"))
                       .select("doc", "n", "place", "item.shingle"), "rare-shingles")
    others = rare.select(F.col("doc").alias("head"), F.col("n").alias("head_n"),
                         F.col("place").alias("head_place"), "shingle")
    least = f"ceil({percent} * (n + head_n) / {100 + percent})"
    return (rare.join(wanted, "doc", "left_semi").join(others, "shingle")
            .where(f"doc <> head AND place <= n - {least} AND head_place <= head_n - {least}"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among candidate pairs (doc, head) whose full sets are alike enough."""
    pairs = pairs.select(F.greatest("doc", "head").alias("b"), F.least("doc", "head").alias("a"))
    both = (pairs.distinct()
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("of_a")), "a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return materialize(both.withColumn("shared", shared)
                       .where(100 * F.col("shared") >=
                              percent * (F.size("of_a") + F.size("of_b") - F.col("shared")))
                       .select("a", "b").distinct(), "links")


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    data, offsets = text_bytes(texts)
    words = split_words(LOWER[data], offsets)
    whole = run_hashes(words.hashes, n)
    for start, end in zip(words.first[:-1], words.first[1:]):
        if end - start >= n:
            yield np.unique(whole[start:end - n + 1])
        else:
            yield run_hashes(words.hashes[start:end], int(end - start))[:1]


@lru_cache
def _permutations(shifts: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and for each place the second one's values under every shift."""
    random = np.random.Generator(np.random.PCG64(2021))
    first, second = (random.permutation(PLACES).astype(np.uint32) for _ in range(2))
    circle = np.concatenate([second, second[:shifts]])
    return first, np.lib.stride_tricks.sliding_window_view(circle, shifts)


def signature(shingles: np.ndarray, shifts: int) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least value under the second permutation shifted by k."""
    first, shifted = _permutations(shifts)
    places = first[(shingles & np.uint64(PLACES - 1)).astype(np.int64)]
    least = np.full(shifts, PLACES, np.uint32)
    for i in range(0, len(places), 4096):
        np.minimum(least, shifted[places[i:i + 4096]].min(axis=0), out=least)
    return least


def _profiler(n: int, bands: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "n_shingles", "set_a", "set_b", "bands"]

    def profile(batches):
        weights = mix(np.arange(bands * ROWS_PER_BAND)) | np.uint64(1)
        for rows, texts in text_blocks(batches):
            sizes, keys, found = [], [], []
            for shingles in shingle_sets(texts, n):
                sizes.append(len(shingles))
                keys.append((mix(shingles).sum(dtype=np.uint64),
                             mix(~shingles).sum(dtype=np.uint64)))
                if len(shingles):
                    values = signature(shingles, len(weights)).astype(np.uint64) * weights
                    found.append(mix(values.reshape(bands, -1).sum(axis=1, dtype=np.uint64)))
            keys = signed(np.array(keys, np.uint64).reshape(-1, 2))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                list_column(signed(np.concatenate(found or [np.zeros(0, np.uint64)])),
                            (bands * (size > 0) for size in sizes))], names)

    return profile


def _set_reader(n: int, wanted: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Shingle sets of the documents whose ids the bit table `wanted` lets through."""
    def chosen(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            yield batch.filter(pa.array(held_by(wanted.value, ids << np.uint64(64 - BITS))))

    def read(batches):
        for rows, texts in text_blocks(chosen(batches)):
            sets = list(shingle_sets(texts, n))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), list_column(signed(np.concatenate(sets)), map(len, sets))],
                ["doc", "shingles"])

    return read
