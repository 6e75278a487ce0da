"""Toxicity by compression: which of two zstandard dictionaries codes a text's windows shorter?

Texts are first written in an alphabet of word beginnings: each word becomes
eight bytes that stand for its first LETTERS characters, in lower case. A window of such words is then compressed twice, with a dictionary drawn
from toxic text and with one drawn from ordinary text. Inflected forms share
their beginning, and a chance match of a few letters saves nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.llm.samples import labelled_texts
from spendweave.llm.textblocks import hash_spans, split_words, text_blocks, text_bytes

WINDOW_WORDS, LETTERS = 8, 4
# Bytes that a window must save, and the number of saved bytes told apart in a text.
LEAST_GAIN, STEPS = 3, 40
# Chance matches add up in texts of more words than this: their saved bytes count for less.
USUAL_WORDS = 100
COMMON = 300
# How many times as often a word beginning stands in toxic texts as in ordinary ones to count as typical.
TYPICAL = 6


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, and the score for each number of bytes that toxic windows save."""

    toxic: bytes
    ordinary: bytes
    scores: tuple[float, ...]


def beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and each text's first one."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    words = split_words(data, offsets)
    # Bytes that begin a character, and the end of the data for words that stand last.
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * LETTERS)
    after = letters[np.searchsorted(letters, words.start) + LETTERS]
    return hash_spans(data, words.start, np.minimum(words.end, after)), words.first


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=8 * WINDOW_WORDS, dict_size=len(dictionary), min_match=6, write_content_size=False,
        write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=content)


def saved_bytes(texts: pa.Array, toxic: zstandard.ZstdCompressor,
                ordinary: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text, the bytes that the toxic dictionary saves over the windows where it saves enough.

    In long texts they are divided by the square root of the length, as chance matches vary by that.
    """
    codes, first = beginnings(texts)
    step, total = 8 * WINDOW_WORDS, np.zeros(len(texts), np.int64)
    whole = codes.tobytes()
    for i, (a, b) in enumerate(zip((8 * first[:-1]).tolist(), (8 * first[1:]).tolist())):
        for at in range(a, b, step):
            window = whole[at:min(at + step, b)]
            gain = len(ordinary.compress(window)) - len(toxic.compress(window))
            if gain >= LEAST_GAIN:
                total[i] += gain
    longer = np.maximum(1, np.diff(first) / USUAL_WORDS)
    return np.round(total / np.sqrt(longer)).astype(np.int64)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Fit on the documents that `labels` (doc_id, toxic) names, at most `per_class` of each class.

    Rows without a label are ignored. The sample follows a hash of doc_id. One
    half of it fills the dictionaries, the other sets the scores. Without
    examples of both classes every text scores the share of toxic examples.
    """
    def sample(label: int) -> list[pa.Array]:
        rows = labelled_texts(docs, labels.where(F.col("toxic") == label), "toxic", per_class).select("text").toArrow()
        texts = rows.column("text").combine_chunks().cast(pa.large_string()).fill_null("")
        return [texts.take(pa.array(np.arange(half, len(texts), 2))) for half in (0, 1)]

    (toxic, toxic_check), (ordinary, ordinary_check) = sample(1), sample(0)
    counts = []
    for texts in (toxic, ordinary):
        codes, first = beginnings(texts)
        counts.append(Counter(c for a, b in zip(first[:-1], first[1:]) for c in np.unique(codes[a:b]).tolist()))
    of_toxic, of_ordinary = counts
    share = lambda c: (of_toxic[c] / max(1, len(toxic))) / ((of_ordinary[c] + 0.5) / max(1, len(ordinary)))
    typical = [c for c, n in of_toxic.most_common() if n >= max(4, 0.015 * len(toxic)) and share(c) >= TYPICAL]
    common = [c for c, _ in of_ordinary.most_common(COMMON) if c not in typical]
    fill = lambda values: np.array(values, np.uint64).tobytes() or bytes(8)
    content = fill(typical + common), fill(common)
    saved = [np.minimum(saved_bytes(t, *map(_compressor, content)), STEPS)
             for t in (toxic_check, ordinary_check)]
    hits, others = (np.bincount(s, minlength=STEPS + 1).astype(float) for s in saved)
    # Each step pools its neighbours above; more saved bytes never lower the score.
    prior = (hits.sum() + 0.5) / (hits.sum() + others.sum() + 1)
    known = [(hits[0] + prior) / (hits[0] + others[0] + 1)]
    for k in range(1, STEPS + 1):
        near = slice(max(1, k - 2), k + 3)
        known.append((hits[near].sum() + prior) / (hits[near].sum() + others[near].sum() + 1))
    return ToxicityModel(*content, tuple(np.maximum.accumulate(known).tolist()))


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """(doc_id, score) of every row, from its whole text; null and empty texts score as texts without signs."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(model.toxic), _compressor(model.ordinary)
        scores = np.array(model.scores)
        for rows, texts in text_blocks(batches):
            found = scores[np.minimum(saved_bytes(texts, *pair), STEPS)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(run, "doc_id long, score double"))
