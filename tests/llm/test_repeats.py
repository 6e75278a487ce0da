"""Removed passages against a direct search over all stretches."""

import random
from hashlib import sha256

from spendweave.llm.repeats import remove_repeats


def expected(rows, length):
    first, out = {}, set()
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for k in range(len(words) - length + 1):
            key = tuple(words[k:k + length])
            first[key] = min(first.get(key, i), i)
    for i, words in split:
        gone = set()
        for k in range(len(words) - length + 1):
            if first[tuple(words[k:k + length])] < i:
                gone.update(range(k, k + length))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.add((i, len(words), len(gone), sha256(kept).hexdigest()))
    return out


def test_equals_direct_search(documents):
    """Made-up texts that share passages of many lengths, within and across documents."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abé", k=5))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 200, 12)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(pick.randrange(4)):
            passage = pick.choice(passages)
            cut = pick.randrange(len(passage))
            words += [word() for _ in range(pick.randrange(30))] + pick.choice([passage, passage[:cut], passage[cut:]])
        rows.append((1000 - 3 * i, pick.choice([" ", "\n", " \t"]).join(words)))
    rows += [(2, None), (3, ""), (4, "x " * 300), (5, "x " * 120), (6, rows[0][1]), (7, rows[0][1]), (8, "x " * 49)]
    found = remove_repeats(documents(rows).repartition(4)).collect()
    assert {tuple(r) for r in found} == expected(rows, 50) and len(found) == len(rows)


def test_odd_tables(documents):
    assert remove_repeats(documents([])).collect() == []
    long, other = "w " * 60, "v " * 60
    rows = documents([(5, long), (5, long), (5, other), (None, long), (6, other + "u")])
    found = remove_repeats(rows.withColumnRenamed("source", "seeds")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in found) == [
        ("5", 60, 0), ("5", 60, 0), ("5", 60, 0), ("6", 61, 60), ("None", 60, 0)]
