"""Phrases whose words belong together: the best-scored ones of each language.

Phrases grow word by word, most promising first. The counts of a phrase's first
words bound the score and count of every phrase that begins with them, as the
counts of its last words do for those that end with them. So only pairs that can
still lead among the best are grown by a third word, and the search ends when
the best of a language lie above all that was left ungrown.

Tasks pass on only the runs of words that a bit table of fixed size lets through. The
tables can let too much through, never too little, so all counts are exact. Words are
known by 64-bit hashes, which take their language in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendweave.llm.bits import bit_table, held_by
from spendweave.llm.textblocks import IS_SPACE, LOWER, mix, signed, split_words, text_blocks, text_bytes
from spendweave.plans.storage import materialize

# Bytes that end a piece: phrases don't reach across them.
IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
# Words or runs of words that a task holds before it counts them.
HELD = 3_000_000
SCALE = 1_000_000


@lru_cache(maxsize=10_000)
def _language_seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())


class _Block:
    """Words of some texts: their hashes and the piece that each stands in, in order."""

    def __init__(self, rows: pa.RecordBatch, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        self.data = LOWER[data]
        self.words = split_words(self.data, offsets, IS_SPACE | IS_BREAK)
        seeds = np.array([_language_seed(x) for x in rows.column("lang").to_pylist()], np.uint64)
        texts_of = np.repeat(np.arange(len(texts)), np.diff(self.words.first))
        self.hashes = mix(self.words.hashes ^ seeds[texts_of])
        self.texts = texts_of
        # Both parts only grow, so a sum stays the same exactly while both do.
        self.pieces = np.cumsum(IS_BREAK[data])[self.words.start] + texts_of if len(texts_of) else texts_of


def _counted(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Place of one row of each distinct kind, and how many rows each kind has."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        more, distinct = pd.factorize(column)
        codes, _ = pd.factorize(codes * max(1, len(distinct)) + more)
    sample = np.zeros(codes.max() + 1 if len(codes) else 0, np.int64)
    sample[codes] = np.arange(len(codes))
    return sample, np.bincount(codes, minlength=len(sample))


Filter = Callable[[list[np.ndarray]], np.ndarray]


def count_runs(docs: DataFrame, length: int, allowed: Filter | None = None) -> DataFrame:
    """(h1 .. h<length>, a): how often each run of `length` words stands within pieces of all texts.

    `allowed` gets the run's words as columns and marks those to count.
    """
    names = [f"h{i + 1}" for i in range(length)]

    def batch(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held)]
        sample, count = _counted(columns)
        return pa.RecordBatch.from_arrays([pa.array(signed(c[sample])) for c in columns] + [pa.array(count)], [*names, "a"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, texts in text_blocks(batches):
            block = _Block(rows, texts)
            n = len(block.hashes) - length + 1
            if n < 1:
                continue
            whole = block.pieces[:n] == block.pieces[length - 1:]
            columns = [block.hashes[i:i + n][whole] for i in range(length)]
            if allowed:
                let = allowed(columns)
                columns = [c[let] for c in columns]
            held.append(columns)
            size += len(columns[0])
            if size > HELD:
                yield batch(held)
                held, size = [], 0
        if size:
            yield batch(held)

    partial = docs.mapInArrow(run, ", ".join(f"{n} long" for n in [*names, "a"]))
    return partial.groupBy(*names).agg(F.sum("a").alias("a"))


def pair_key(first: Column, second: Column) -> Column:
    """One 64-bit value for a pair of words; _pair_keys() gives the same in numpy."""
    return first.bitwiseXOR(F.shiftleft(second, 13))


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << np.uint64(13))


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(SCALE * a * a / (left * right)), exact also where products pass 64 bits."""
    wide = lambda c: c.cast("decimal(38,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * wide(a) * wide(a), wide(left) * wide(right))


def _best(rows: DataFrame, most: int, *order: Column) -> DataFrame:
    """The first `most` rows of each language with their rank; spread first, so no task sorts a whole language."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64("h1", "h2"), F.lit(parts)))
    first = spread.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order)))
    last = (first.where(F.col("_rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))))
    return last.where(F.col("rank") <= most).drop("_part", "_rank")


def _edges(rows: DataFrame, place: int) -> DataFrame:
    """Per language the score and count of the row at `place`; all rows lie above where there are fewer."""
    at = F.col("rank") == place
    return (_best(rows.select("lang", "h1", "h2", "score", "a"), place, F.desc("score"), F.desc("a"))
            .groupBy("lang").agg(F.coalesce(F.max(F.when(at, F.col("score"))), F.lit(-1)).alias("edge_score"),
                                 F.coalesce(F.max(F.when(at, F.col("a"))), F.lit(-1)).alias("edge_a")))


def _above(value: Column) -> Column:
    """Whether a score and the row's count reach the edge, ties included."""
    return (value > F.col("edge_score")) | ((value == F.col("edge_score")) & (F.col("a") >= F.col("edge_a")))


def collocations(docs: DataFrame, most: int = 2000, least: int = 10, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """The best `most` phrases of 2 or 3 words per language: lang, rank, phrase, a, l, r, n, score.

    a is how often the phrase stands in the texts, l and r how often its parts do when it
    is cut where that scores lowest (of equal cuts the first), and n counts the language's
    words. Phrases need `least` occurrences. A pair is left out when a phrase of three words
    that holds it occurs half as often or more. Equal scores rank by a, then by the phrase.

    Words are in lower case (A-Z) and end at white space; phrases don't cross punctuation or
    line ends. Null texts are empty and a null language is 'und'. Rows count as often as they
    occur, and other columns are not read.
    """
    docs = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"))
    words = materialize(_word_counts(docs), "words")
    common = words.where(F.col("f") >= least).select("h", "lang", "f")
    known = docs.sparkSession.sparkContext.broadcast(bit_table(common.select(F.col("h").alias("key"))))
    in_common = lambda columns: np.logical_and.reduce([held_by(known.value, c) for c in columns])
    pairs = count_runs(docs, 2, in_common).where(F.col("a") >= least)
    pairs = (pairs.join(common.select(F.col("h").alias("h1"), "lang", F.col("f").alias("l")), "h1")
             .join(common.select(F.col("h").alias("h2"), F.col("f").alias("r")), "h2"))
    pairs = materialize(pairs.withColumn("score", score(F.col("a"), F.col("l"), F.col("r"))), "pairs")

    found, place = [], 2 * most
    while not pairs.isEmpty():
        grown = materialize(_grow(docs, pairs, place, least), "phrases")
        settled = materialize(grown.groupBy("lang").agg(F.count_if("stays").alias("n"), F.min("edge_a").alias("edge"))
                              .where((F.col("n") >= most) | (F.col("edge") < 0)).select("lang"), "settled")
        found.append(grown.where("stays").join(settled, "lang", "left_semi"))
        pairs = pairs.join(settled, "lang", "left_anti")
        place *= 8
    if not found:
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    phrases = reduce(DataFrame.unionByName, found).drop("edge_score", "edge_a")
    # Ties at the end of the list are kept until their texts can order them.
    first = materialize(phrases.join(_edges(phrases, most), "lang").where(_above(F.col("score"))), "best")
    named = _with_text(docs, first)
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (_best(named, most, F.desc("score"), F.desc("a"), F.asc("phrase")).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _word_counts(docs: DataFrame) -> DataFrame:
    """(h, lang, f): how often each word of each language occurs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            block = _Block(rows, texts)
            sample, count = _counted([block.hashes])
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(block.hashes[sample])), rows.column("lang").take(pa.array(block.texts[sample])),
                 pa.array(count)], ["h", "lang", "f"])

    return docs.mapInArrow(run, "h long, lang string, f long").groupBy("h", "lang").agg(F.sum("f").alias("f"))


def _grow(docs: DataFrame, pairs: DataFrame, place: int, least: int) -> DataFrame:
    """All phrases that reach the score and count of the pair at `place`, with `stays` telling the
    ones that no longer phrase covers: lang, h1, h2, h3, a, l, r, score, stays, edge_score, edge_a.

    A phrase that begins with a pair occurs a times at most, where a is the pair's count, and scores
    SCALE * a / l at most, where l counts the pair's first word; likewise for its last two words. Pairs
    above the edge are grown both ways in any case, as a longer phrase may cover them.
    """
    edges = materialize(_edges(pairs, place), "edges")
    near = pairs.join(edges, "lang")
    bound = lambda f: F.expr(f"{SCALE} * a div {f}")
    keys = lambda rows: bit_table(rows.select(pair_key(F.col("h1"), F.col("h2")).alias("key")))
    tables = docs.sparkSession.sparkContext.broadcast(
        [keys(near.where(_above(c))) for c in (bound("l"), bound("r"), F.col("score"))])

    def promising(columns: list[np.ndarray]) -> np.ndarray:
        begins, ends, best = tables.value
        first, last = _pair_keys(*columns[:2]), _pair_keys(*columns[1:])
        return held_by(begins, first) & held_by(ends, last) | held_by(best, first) | held_by(best, last)

    triples = materialize(count_runs(docs, 3, promising).where(F.col("a") >= least), "triples")
    cut = lambda *names: pairs.select(*[F.col(old).alias(new) for old, new in zip(("h1", "h2", "a", "l", "r", "lang"), names)])
    scored = (triples.join(cut("h1", "h2", "f12", "f1", "f2", "lang"), ["h1", "h2"])
              .join(cut("h2", "h3", "f23", "_f2", "f3"), ["h2", "h3"]))
    early, late = score(F.col("a"), F.col("f1"), F.col("f23")), score(F.col("a"), F.col("f12"), F.col("f3"))
    scored = scored.withColumns({"early": early, "late": late}).withColumn("is_early", F.col("early") <= F.col("late"))
    pick = lambda a, b: F.when(F.col("is_early"), F.col(a)).otherwise(F.col(b))
    longer = (scored.select("lang", "h1", "h2", "h3", "a", pick("f1", "f12").alias("l"), pick("f23", "f3").alias("r"),
                            pick("early", "late").alias("score"), F.lit(True).alias("stays"))
              .join(edges, "lang").where(_above(F.col("score"))))
    inside = F.inline(F.array(F.struct(F.col("h1").alias("h1"), F.col("h2").alias("h2")),
                              F.struct(F.col("h2").alias("h1"), F.col("h3").alias("h2"))))
    covering = triples.select("a", inside).groupBy("h1", "h2").agg(F.max("a").alias("longest"))
    short = near.where(_above(F.col("score"))).join(covering, ["h1", "h2"], "left")
    return longer.unionByName(short.select(
        "lang", "h1", "h2", F.lit(None).cast("long").alias("h3"), "a", "l", "r", "score",
        (F.coalesce(F.col("longest"), F.lit(0)) * 100 < F.col("a") * 50).alias("stays"), "edge_score", "edge_a"))


def _with_text(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases with their text, read from the documents for the words that occur in them."""
    used = phrases.select(F.explode(F.array("h1", "h2", "h3")).alias("key")).where("key IS NOT NULL").distinct()
    table = docs.sparkSession.sparkContext.broadcast(bit_table(used))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            block = _Block(rows, texts)
            wanted = np.flatnonzero(held_by(table.value, block.hashes))
            wanted = wanted[_counted([block.hashes[wanted]])[0]]
            data = block.data.tobytes()
            spans = zip(block.words.start[wanted].tolist(), block.words.end[wanted].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(signed(block.hashes[wanted])),
                                              pa.array([data[a:b].decode() for a, b in spans], pa.string())], ["h", "word"])

    words = materialize(docs.mapInArrow(run, "h long, word string").distinct(), "phrase-words")
    for i in (1, 2, 3):
        phrases = phrases.join(words.select(F.col("h").alias(f"h{i}"), F.col("word").alias(f"w{i}")), f"h{i}", "left")
    return phrases.withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3")).drop("w1", "w2", "w3")
