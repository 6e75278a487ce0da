"""Document fingerprints from closed syncmers, and the likeness of two fingerprints.

A run of ANCHOR bytes is an anchor when the least hash among its inner runs of
INNER bytes stands first or last. That depends on the run alone, so a passage
keeps its anchors wherever it stands. Anchors are at most ANCHOR - INNER bytes
apart; a fingerprint holds, for each, the distance from the one before (6 bits)
and 18 bits of its hash, as four base64 characters.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.llm.textblocks import mix, run_hashes, run_least

ANCHOR, INNER = 24, 6


def fingerprint(text: str) -> str:
    """The anchors of a text; the whole text is the only one where no run is an anchor, and '' has none."""
    data = np.frombuffer(text.encode(), np.uint8)
    values, places = mix(data), np.zeros(0, np.int64)
    if len(data) > ANCHOR:
        inner, n = run_hashes(values, INNER), len(data) - ANCHOR + 1
        least = run_least(inner, ANCHOR - INNER + 1)[:n]
        places = np.flatnonzero((least == inner[:n]) | (least == inner[ANCHOR - INNER:][:n]))
        hashes = run_hashes(values, ANCHOR)[places]
    if not len(places):
        places = np.zeros(min(len(data), 1), np.int64)
        hashes = run_hashes(values, max(len(data), 1))[:1]
    gaps = np.diff(places, prepend=0).astype(np.uint64)
    codes = (gaps << np.uint64(18)) | (hashes & np.uint64(0x3FFFF))
    return b64encode(codes.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()).decode()


def anchors(mark: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a fingerprint's anchors."""
    codes = np.frombuffer(b64decode(mark), np.uint8).reshape(-1, 3).astype(np.int64) @ [65536, 256, 1]
    return np.cumsum(codes >> 18), codes & 0x3FFFF


def likeness(one: str, other: str) -> float:
    """Share of the longer fingerprint's anchors that the other has in matching places (0 to 1).

    Places match directly or after the shift that most of the anchors found
    once in both texts agree on. Two empty fingerprints are alike.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    (at, hashes), (other_at, other_hashes) = anchors(one), anchors(other)
    single = lambda h: np.unique(h, return_index=True, return_counts=True)
    (a, i, n), (b, j, m) = single(hashes), single(other_hashes)
    _, x, y = np.intersect1d(a[n == 1], b[m == 1], assume_unique=True, return_indices=True)
    shifts, counts = np.unique(other_at[j[m == 1][y]] - at[i[n == 1][x]], return_counts=True)
    there = other_at << 18 | other_hashes
    found = np.isin(at << 18 | hashes, there)
    if len(shifts):
        found |= np.isin((at + shifts[counts.argmax()]) << 18 | hashes, there)
    return min(1.0, float(found.sum()) / max(len(at), len(other_at)))


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, compared with each other and with the next text.

    The edited text ends in the beginning of the next document's text instead
    of its own second half. Documents follow each other by id (rows without
    one first, equal ids by text), and the first follows the last. Null texts
    count as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.where("doc_id IS NOT NULL")
                      .approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    bounds = F.array(*(F.lit(int(c)) for c in cuts)).cast("array<bigint>")
    rows = rows.withColumn("part", F.size(F.filter(bounds, lambda c: c <= F.col("place"))))
    # The last document of a part continues in the next part: that one's first row is copied here.
    firsts = sorted(tuple(r) for r in rows.groupBy("part").agg(F.min("place")).collect())
    ahead = [(part, firsts[(i + 1) % len(firsts)][1]) for i, (part, _) in enumerate(firsts)]
    copies = (rows.drop("part").join(F.broadcast(spark.createDataFrame(ahead, "part int, place long")), "place")
              .groupBy("part").agg(F.min("text").alias("text")))
    ordered = (rows.withColumn("copy", F.lit(False))
               .unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
               .repartitionByRange("part").sortWithinPartitions("part", "copy", "place", "text"))
    return ordered.select("doc_id", "text", "copy").mapInArrow(
        _compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double")


def _compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    doc = last = None
    for batch in batches:
        found = []
        for doc_id, text, copy in zip(*(batch.column(c) for c in ("doc_id", "text", "copy"))):
            text = text.as_py()
            mark = fingerprint(text)
            if last is not None:
                before, own = last
                half = len(before) // 2
                edited = before[:len(before) - half] + text[:half]
                changed = fingerprint(edited)
                found.append((doc, len(before), sha256(edited.encode()).hexdigest(), own, changed,
                              likeness(own, changed), likeness(own, mark)))
            doc, last = doc_id.as_py(), None if copy.as_py() else (text, mark)
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(zip(*found), [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])], names)
