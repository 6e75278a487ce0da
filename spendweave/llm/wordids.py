"""Token ids of words: each distinct word is encoded once and its ids are joined back by position."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def joined(items: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches items[start:start + length], one after another."""
    before = np.cumsum(lengths) - lengths
    return items[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class WordTable:
    """The distinct words that a worker has met, by hash, with the ids of each.

    It starts anew once it holds more than `most` words, so its memory is
    bounded; a word met again later is then simply encoded again.
    """

    def __init__(self, path: str, most: int = 2_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
               hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words data[start:end], in order, and how many each word has.

        `hashes` are those of exactly these bytes, as all users of the table share its words.
        """
        codes, distinct = pd.factorize(hashes)
        if len(self.hashes) > self.most:
            self._clear()
        sample = np.zeros(len(distinct), np.int64)
        sample[codes[::-1]] = np.arange(len(codes))[::-1]
        place = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != distinct[inside]
        if new.any():
            self._add(distinct[new], data.tobytes(), start[sample[new]], end[sample[new]])
            place = np.searchsorted(self.hashes, distinct)
        lengths = self.lengths[place][codes]
        return joined(self.ids, self.starts[place][codes], lengths), lengths

    def _add(self, hashes: np.ndarray, text: bytes, start: np.ndarray, end: np.ndarray) -> None:
        words = [text[a:b].decode() for a, b in zip(start.tolist(), end.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        order = np.argsort(hashes)
        place = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, place, hashes[order])
        self.starts = np.insert(self.starts, place, starts[order])
        self.lengths = np.insert(self.lengths, place, lengths[order])


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """This worker's table for a tokenizer file, kept between its tasks."""
    return WordTable(path)
