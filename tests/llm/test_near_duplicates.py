"""Near duplicates against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from spendweave.llm.near_duplicates import near_duplicates


def expected(rows, n, percent):
    """Sets, links and components by comparing every pair."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in combinations(zip((i for i, _ in rows), sets), 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {(i, len(s), root(i), root(i) == i) for (i, _), s in zip(rows, sets)}


def chained_rows():
    """Made-up texts: chains of small edits, a large group of copies, short and odd ones."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdeé", k=4))
    rows, text = [], [word() for _ in range(60)]
    for _ in range(40):
        text = list(text)
        text[pick.randrange(len(text))] = word()
        rows.append(" ".join(text))
    rows += [" ".join(text).upper()] * 30 + ["one", "ONE", "one two", "two\tone", "", " \n", None, "ß É", "ß é"]
    shared = [word() for _ in range(40)]
    rows += [" ".join(shared + [word() for _ in range(25)]) for _ in range(30)]
    rows += ["a " * 5000, "a " * 4000 + "b"]
    pick.shuffle(rows)
    return list(enumerate(rows, 7))


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_equals_all_pairs(documents, n, percent):
    rows = chained_rows()
    found = near_duplicates(documents(rows), shingle_words=n, percent=percent).collect()
    assert {tuple(r) for r in found} == expected(rows, n, percent)
    assert len(found) == len(rows)


def test_odd_tables(spark, documents):
    assert near_duplicates(documents([])).collect() == []
    rows = documents([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, None)])
    found = near_duplicates(rows.withColumnRenamed("lang", "component_id")).collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 2, 1, True), (1, 2, 1, True), (None, 0, None, True), (None, 2, 1, False)]
