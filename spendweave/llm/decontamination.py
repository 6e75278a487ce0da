"""Benchmark passages inside documents, also with small edits.

The CGK embedding reads a text by a random walk: each step writes the current
character and moves on or stays, as a random bit for that step and character
says. Texts within a small edit distance become texts within a small Hamming
distance, so samples of a few steps often agree. Windows of documents are
looked up by such samples among all windows of the items, in as many
repetitions as it takes to find RECALL of the items with all the edits allowed.
Where a window agrees, the PIECE bytes of the item around it are compared first,
then the whole item by its exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendweave.llm.textblocks import IS_SPACE, LOWER, mix, text_blocks, text_bytes


class Search(NamedTuple):
    """How items of `least` bytes or more are searched for: steps of a walk, those sampled, bytes between walks."""

    least: int
    window: int
    samples: int
    stride: int


# An item uses the first that it is long enough for.
SEARCHES = (Search(64, 32, 14, 16), Search(32, 24, 12, 4), Search(16, 8, 4, 1))
# Share of the items to be found when they have as many edits as allowed.
RECALL = 0.98
# Bytes of an item compared first, and how many times the allowed share of edits they may have.
PIECE, UNEVEN = 64, 1.5
# Bytes of benchmark text searched for in one pass over the documents.
PASS_BYTES = 1 << 20
_SEEN_BITS = 20
# Bytes of letters and digits, those of letters beyond ASCII among them.
_IN_WORD = [bytes([b]).isalnum() or b >= 0x80 for b in range(256)]


def find_passages(docs: DataFrame, items: DataFrame, edits: float = 0.2, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, distance, item_size) for every item that a text holds.

    An item counts as held when some stretch of the text is at most `edits` of
    the item's size away in bytes inserted, deleted or replaced; case (A-Z)
    and the kind of white space do not matter. Items shorter than 16 bytes
    count only where they stand unedited as whole words. Null and blank items
    and null texts are ignored. A large benchmark is searched for in several
    passes of PASS_BYTES.
    """
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().orderBy("item_id", "text")
        wanted = [(r["item_id"], _plain(np.frombuffer(r["text"].encode(), np.uint8)).tobytes()) for r in part.collect()]
        rows = texts.mapInArrow(_finder([w for w in wanted if w[1].strip()], edits),
                                "doc_id long, item_id long, distance int, item_size int")
        found = rows if found is None else found.union(rows)
    return found


def _plain(data: np.ndarray) -> np.ndarray:
    return np.where(IS_SPACE[data], np.uint8(0x20), LOWER[data])


def embedded_samples(data: np.ndarray, starts: np.ndarray, search: Search, repetition: int) -> np.ndarray:
    """Hash of the sampled steps of the walk over each window data[start:start + search.window]."""
    sampled, moves = _walk(search, repetition)
    keys = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), 8192):
        at, key = starts[i:i + 8192].astype(np.int64), np.uint64(0)
        for step in range(search.window):
            letters = data.take(at)
            if sampled[step]:
                key = key * np.uint64(0x9E3779B97F4A7C15) + letters
            at += moves[step].take(letters)
        keys[i:i + 8192] = mix(key)
    return keys


@lru_cache
def _walk(search: Search, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """Which steps are sampled, and whether each step moves on after each byte.

    A walk takes one step for each byte of the window, so it stays inside.
    """
    # One sample in each of equal stretches of the walk.
    shift = (mix(np.arange(search.samples) + 1000 * (repetition + 1)) >> np.uint64(40)) / 2**24
    sampled = np.zeros(search.window, bool)
    sampled[((np.arange(search.samples) + shift) * search.window / search.samples).astype(int)] = True
    moves = mix(np.arange(256 * search.window) + (repetition << 20)) >> np.uint64(63)
    return sampled, moves.astype(np.uint8).reshape(search.window, 256)


def closest(item: bytes, text: bytes) -> int:
    """The least edit distance between the item and any stretch of the text (bit-parallel)."""
    places: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(across | up), up & across
        distance += bool(more & last) - bool(less & last)
        best = min(best, distance)
        more, less, equal = more << 1, less << 1, equal | down
        up, down = (less | ~(equal | more)) & every, more & equal & every
    return best


class _Patterns:
    """Edit distances of many pairs of item and text at once, by the steps of closest() on 64-bit words."""

    def __init__(self, items: list[bytes]) -> None:
        self.items, self.sizes = items, np.array([len(t) for t in items])
        self.words = -(-self.sizes // 64)
        self.first = np.cumsum(self.words) - self.words
        self.places = np.zeros((int(self.words.sum()), 256), np.uint64)
        for item, first in zip(items, self.first):
            at = np.arange(len(item))
            np.bitwise_or.at(self.places, (first + at // 64, np.frombuffer(item, np.uint8)),
                             np.uint64(1) << (at % 64).astype(np.uint64))

    def closest(self, which: np.ndarray, data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """closest(item, data[low:high]) for each of the items `which`."""
        found = np.empty(len(which), np.int64)
        for words in np.unique(self.words[which]):
            group = np.flatnonzero(self.words[which] == words)
            group = group[np.argsort((high - low)[group], kind="stable")]
            for i in range(0, len(group), 2048):
                some = group[i:i + 2048]
                # Each step over numpy arrays costs as much as a few texts one by one.
                if len(some) < 16 * words:
                    found[some] = [closest(self.items[w], data[a:b].tobytes())
                                   for w, a, b in zip(which[some], low[some], high[some])]
                else:
                    found[some] = self._together(which[some], int(words), data, low[some], high[some])
        return found

    def _together(self, which: np.ndarray, words: int, data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        one, top = np.uint64(1), np.uint64(63)
        up, down = np.full((words, len(which)), ~np.uint64(0)), np.zeros((words, len(which)), np.uint64)
        last = ((self.sizes[which] - 1) % 64).astype(np.uint64)
        distance = self.sizes[which].copy()
        best, rows = distance.copy(), self.first[which] * 256
        places = self.places.ravel()
        for step in range(int((high - low).max(initial=0))):
            at = low + step
            letters = rows + data.take(at, mode="clip")
            more_in = less_in = np.uint64(0)
            for k in range(words):
                equal = places.take(letters + 256 * k)
                either = equal | down[k]
                equal |= less_in
                across = (((equal & up[k]) + up[k]) ^ up[k]) | equal
                more, less = down[k] | ~(across | up[k]), up[k] & across
                if k == words - 1:
                    distance += ((more >> last) & one).astype(np.int64) - ((less >> last) & one).astype(np.int64)
                more_out, less_out = more >> top, less >> top
                more, less = (more << one) | more_in, (less << one) | less_in
                up[k], down[k] = less | ~(either | more), more & either
                more_in, less_in = more_out, less_out
            best = np.where(at < high, np.minimum(best, distance), best)
        return best


class _Index:
    """Windows of all items of one size class, by their samples in each repetition."""

    def __init__(self, items: list[bytes], search: Search, edits: float) -> None:
        self.search, self.tables = search, []
        sizes = np.array([len(t) for t in items])
        # The last piece of an item ends with it.
        cuts = [[*range(0, len(t) - PIECE, PIECE), max(0, len(t) - PIECE)] for t in items]
        self.pieces = _Patterns([t[c:c + PIECE] for t, at in zip(items, cuts) for c in at])
        self.cuts, many = np.concatenate(cuts), np.array([len(at) for at in cuts])
        self.first_piece, self.last_piece = np.cumsum(many) - many, np.cumsum(many) - 1
        self.most = np.ceil(UNEVEN * edits * self.pieces.sizes).astype(np.int64)
        counts = sizes - search.window + 1
        self.owner = np.repeat(np.arange(len(items)), counts)
        self.offset = np.arange(len(self.owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.data = np.frombuffer(b"".join(items), np.uint8)
        self.begin = (np.cumsum(sizes) - sizes)[self.owner] + self.offset

    def table(self, repetition: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted samples of all windows, the window of each, and which first bits occur."""
        while len(self.tables) <= repetition:
            keys = embedded_samples(self.data, self.begin, self.search, len(self.tables))
            order, seen = np.argsort(keys, kind="stable"), np.zeros(1 << _SEEN_BITS, bool)
            seen[(keys >> np.uint64(64 - _SEEN_BITS)).astype(np.int64)] = True
            self.tables.append((keys[order], order, seen))
        return self.tables[repetition]

    def places(self, data: np.ndarray, offsets: np.ndarray, repetition: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, item, where it would begin) for every window of the texts that agrees with one of an item.

        Windows start `stride` bytes apart, in each repetition at other places.
        """
        known, window, seen = self.table(repetition)
        stride = self.search.stride
        room = np.diff(offsets) - self.search.window
        phase = np.minimum(repetition * 5 % stride, np.maximum(room, 0))
        counts = np.where(room >= 0, (room - phase) // stride + 1, 0)
        text = np.repeat(np.arange(len(room)), counts)
        starts = (offsets[:-1] + phase)[text] + stride * (np.arange(len(text)) - (np.cumsum(counts) - counts)[text])
        for i in range(0, len(starts), 1 << 16):
            start, of = starts[i:i + (1 << 16)], text[i:i + (1 << 16)]
            keys = embedded_samples(data, start, self.search, repetition)
            some = np.flatnonzero(seen[(keys >> np.uint64(64 - _SEEN_BITS)).astype(np.int64)])
            low, high = (np.searchsorted(known, keys[some], side) for side in ("left", "right"))
            n = high - low
            at = window[np.repeat(low - np.cumsum(n) + n, n) + np.arange(int(n.sum()))]
            some = np.repeat(some, n)
            yield self._likely(data, offsets, of[some], self.owner[at], start[some] - self.offset[at], self.offset[at])

    def _likely(self, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, item: np.ndarray, begin: np.ndarray,
                offset: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places where the piece around the window is close to the text."""
        piece = np.minimum(self.first_piece[item] + (offset + self.search.window // 4) // PIECE, self.last_piece[item])
        text, item, piece, begin = _distinct(np.array([text, item, piece, begin // 8 * 8]))
        at, most = begin + self.cuts[piece], self.most[piece]
        low = np.maximum(offsets[text], at - most)
        high = np.minimum(offsets[text + 1], at + 8 + self.pieces.sizes[piece] + most)
        near = self.pieces.closest(piece, data, low, high) <= most
        return text[near], item[near], begin[near]


def repetitions(items: list[bytes], search: Search, edits: float, copies: int = 500) -> int:
    """The repetitions that find RECALL of the items, each alone in a text and with all the edits allowed."""
    random = np.random.Generator(np.random.PCG64(5))
    chosen = [items[i] for i in random.permutation(len(items))[:copies]]
    owner = np.arange(copies) % len(chosen)
    texts = [_edited(chosen[i], int(edits * len(chosen[i])), random) for i in owner]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    slack = np.array([int(edits * len(chosen[i])) + 1 for i in owner])
    index, found = _Index(chosen, search, edits), np.zeros(copies, bool)
    for k in count():
        if found.mean() >= RECALL:
            return k
        if k == 500:
            raise ValueError(f"items with a share of {edits} edits are too unlike the original to be searched for")
        for text, item, begin in index.places(data, offsets, k):
            found[text[(item == owner[text]) & (abs(begin - offsets[text]) <= slack[text])]] = True


def _edited(item: bytes, edits: int, random: np.random.Generator) -> bytes:
    """The item after so many bytes were replaced, inserted or deleted at random."""
    letters = bytearray(item)
    for _ in range(edits):
        i, kind = int(random.integers(len(letters))), random.integers(3)
        letters[i:i + (kind != 1)] = b"" if kind == 2 else item[(j := int(random.integers(len(item)))):j + 1]
    return bytes(letters)


def _short_items(items: list[tuple[int, bytes]]) -> ahocorasick.Automaton:
    """Finds all short items in one pass over a text, whose bytes are given as characters."""
    names = defaultdict(list)
    for name, item in items:
        names[item.strip().decode("latin-1")].append((name, len(item)))
    automaton = ahocorasick.Automaton()
    for item, same in names.items():
        automaton.add_word(item, (len(item), same))
    automaton.make_automaton()
    return automaton


def _whole_words(automaton: ahocorasick.Automaton, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, item, size) of the short items that stand in the texts with no letter or digit beside them."""
    whole = data.tobytes().decode("latin-1")
    for text, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for last, (size, same) in automaton.iter(whole, low, high):
            begin, end = last + 1 - size, last + 1
            if (begin == low or not _IN_WORD[data[begin - 1]]) and (end == high or not _IN_WORD[data[end]]):
                yield from ((text, name, length) for name, length in same)


def _finder(items: list[tuple[int, bytes]], edits: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    classes = defaultdict(list)
    short = [item for item in items if len(item[1]) < SEARCHES[-1].least]
    for item in items:
        if len(item[1]) < SEARCHES[-1].least:
            continue
        classes[next(s for s in SEARCHES if len(item[1]) >= s.least)].append(item)
    rounds = {search: repetitions([t for _, t in group], search, edits) for search, group in classes.items()}

    def run(batches):
        indexes = [(_Index(texts := [t for _, t in group], search, edits), _Patterns(texts), np.array([i for i, _ in group]), rounds[search])
                   for search, group in classes.items()]
        words = _short_items(short) if short else None
        for rows, texts in text_blocks(batches):
            data, offsets = text_bytes(texts)
            data = _plain(data)
            best: dict[tuple[int, int, int], int] = dict.fromkeys(_whole_words(words, data, offsets), 0) if short else {}
            for index, patterns, names, times in indexes:
                slack = (edits * patterns.sizes).astype(np.int64) + 1
                tried = np.zeros((3, 0), np.int64)
                for k in range(times):
                    for text, item, begin in index.places(data, offsets, k):
                        # One place stands for all that are less than `slack` apart.
                        tried = _distinct(np.hstack([tried, [text, item, begin // slack[item]]]))
                text, item, begin = tried
                begin = begin * slack[item]
                low = np.maximum(offsets[text], begin - slack[item])
                high = np.minimum(offsets[text + 1], begin + patterns.sizes[item] + 3 * slack[item])
                distance = patterns.closest(item, data, low, high)
                for i in np.flatnonzero(distance <= edits * patterns.sizes[item]):
                    key = (int(text[i]), int(names[item[i]]), int(patterns.sizes[item[i]]))
                    best[key] = min(int(distance[i]), best.get(key, int(distance[i])))
            ids = rows.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array([k[0] for k in best], pa.int64())), pa.array([k[1] for k in best], pa.int64()),
                 pa.array(list(best.values()), pa.int32()), pa.array([k[2] for k in best], pa.int32())],
                ["doc_id", "item_id", "distance", "item_size"])

    return run


def _distinct(columns: np.ndarray) -> np.ndarray:
    """The distinct columns of a table, sorted."""
    columns = columns[:, np.lexsort(columns[::-1])]
    return columns[:, np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))[:columns.shape[1]]]
