"""Byte-pair encoding of whole texts by distinct words, and decoding by an id-to-piece table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendweave.llm.textblocks import IS_SPACE, hash_spans, list_column, text_blocks, text_bytes
from spendweave.llm.wordids import joined, word_table


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """(doc_id, ids array<int>): the ids that a byte-level BPE tokenizer file gives to each text.

    Null and empty texts have no ids. One row per input row, whatever its id.
    """
    def run(batches):
        for rows, texts in text_blocks(batches):
            ids, counts = encoded(texts, tokenizer)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), list_column(ids, counts, pa.int32())], ["doc_id", "ids"])

    return _texts(docs, id_column, text_column).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded_docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) of (doc_id, ids); null ids give an empty text, unknown ids an error."""
    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            lists = ids.fill_null(pa.scalar([], ids.type)) if ids.null_count else ids
            counts = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            data, sizes = decoded(lists.flatten().to_numpy(zero_copy_only=False), counts, tokenizer)
            ends = np.cumsum(sizes)
            texts = [data[a:b].tobytes().decode(errors="replace") for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded_docs.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_tokens, and SHA-256 of its ids (decimal, comma-joined) and decoded text."""
    return _texts(docs, id_column, text_column).mapInArrow(
        _digester(tokenizer), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))


def _digester(tokenizer: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for rows, texts in text_blocks(batches):
            ids, counts = encoded(texts, tokenizer)
            decimals, starts, lengths = _decimals(tokenizer)
            digits = joined(decimals, starts[ids], lengths[ids])
            id_digests = _digests(digits, _sums(lengths[ids], counts), 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), id_digests,
                 _digests(*decoded(ids, counts, tokenizer))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _digests(data: np.ndarray, sizes: np.ndarray, cut: int = 0) -> pa.Array:
    """SHA-256 of each text's bytes, without its last `cut` bytes."""
    ends = np.cumsum(sizes)
    return pa.array([sha256(data[a:max(a, b - cut)]).hexdigest()
                     for a, b in zip(ends - sizes, ends)], pa.string())


def encoded(texts: pa.Array, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a block of texts, and how many each text has."""
    data, offsets = text_bytes(texts)
    start, end, first = words_with_spaces(data, offsets)
    ids, lengths = word_table(tokenizer).encode(data, start, end, hash_spans(data, start, end))
    return ids, _sums(lengths, np.diff(first))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive groups of the given sizes, which may be 0."""
    totals, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


def words_with_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the white space before them: starts, ends, and each text's first word.

    The tokenizer never joins white space to what stands before it, so a text
    may be cut before a white-space byte that follows another character. It
    also counts some characters outside ASCII as white space; all of those
    have the lead bytes C2 and E1-E3, after which no cut is made.
    """
    back = lambda k: np.concatenate([np.zeros(min(k, len(data)), np.uint8), data[:-k]])
    last, second, third = back(1), back(2), back(3)
    solid = (((last > 0x20) & (last < 0x7F))
             | ((last >= 0x80) & (second >= 0xC3) & (second < 0xE0))
             | ((last >= 0x80) & (second >= 0x80) & (second < 0xC0) & ((third == 0xE0) | (third >= 0xE4))))
    cut = IS_SPACE[data] & solid
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(cut)
    return start, np.append(start[1:], len(data))[:len(start)], np.searchsorted(start, offsets)


def decoded(ids: np.ndarray, counts: np.ndarray, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes behind the ids, by a join with the table of pieces, and each text's length."""
    pieces, starts, lengths = _pieces(tokenizer)
    return joined(pieces, starts[ids], lengths[ids]), _sums(lengths[ids], counts)


def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.array([len(x) for x in entries], np.int64)
    return np.frombuffer(b"".join(entries), np.uint8), np.cumsum(lengths) - lengths, lengths


@lru_cache(maxsize=2)
def _pieces(tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of every id. The vocabulary writes a byte that has no visible character of its
    own as the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    loaded = Tokenizer.from_file(tokenizer)
    return _table([bytes(byte_of[c] for c in loaded.id_to_token(i) or "")
                   for i in range(loaded.get_vocab_size())])


@lru_cache(maxsize=2)
def _decimals(tokenizer: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _table([b"%d," % i for i in range(Tokenizer.from_file(tokenizer).get_vocab_size())])
