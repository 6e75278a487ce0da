"""Benchmark passages: verbatim and edited ones are found, others are not; made-up texts."""

import random

import pytest

from spendweave.llm.decontamination import closest, find_passages

pick = random.Random(6)
prose = lambda n: " ".join("".join(pick.choices("abcdefgh", k=pick.randrange(2, 9))) for _ in range(n))


def test_closest_equals_table():
    for _ in range(200):
        item, text = ("".join(pick.choices("abc", k=pick.randrange(lo, 12))).encode() for lo in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert closest(item, text) == min(row)


def edited(text, share):
    letters = list(text)
    for _ in range(int(share * len(text))):
        i = pick.randrange(len(letters))
        letters[i:i + pick.randrange(2)] = pick.choice(["", "x", "yz"[:1]])
    return "".join(letters)


def test_finds_leaks_only(spark, documents):
    items = [(i, prose(pick.randrange(5, 60))) for i in range(60)]
    bench = spark.createDataFrame([*items, items[3], (90, None), (None, "x" * 50), (91, "tiny"), (92, "")], "item_id long, text string")
    rows, wanted = [], set()
    for i, text in items:
        for share in (0, 0, 0.03):
            rows.append((len(rows), prose(pick.randrange(80)) + " " + edited(text, share).upper().replace(" ", "\n") + " " + prose(30)))
            wanted.add((rows[-1][0], i))
        rows.append((len(rows), prose(300)))
    rows += [(len(rows), None), (len(rows) + 1, ""), (len(rows) + 2, "tiny"), (len(rows) + 3, items[0][1])]
    wanted |= {(rows[-1][0], 0), (rows[-2][0], 91)}
    found = find_passages(documents(rows).withColumnRenamed("lang", "item_id"), bench).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    exact = {p for p in wanted if p[0] % 4 != 2 or p[0] >= 240}
    assert pairs <= wanted and exact <= pairs
    assert len(pairs) >= 0.95 * len(wanted) and len(found) == len(pairs)


@pytest.mark.parametrize("share", [0.1, 0.15, 0.2])
def test_finds_what_a_full_comparison_finds(spark, documents, share):
    """Every item stands in one text with as many edits; each text is compared with each item."""
    items = [(i, prose(40)[:random.Random(i).randrange(20, 220)]) for i in range(80)]
    texts = [(i, prose(9) + " " + edited(item, share) + " " + prose(9)) for i, item in items]
    right = {(d, i) for d, text in texts for i, item in items if closest(item.encode(), text.encode()) <= 0.2 * len(item)}
    found = {(r.doc_id, r.item_id) for r in find_passages(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(right) >= 75 and found <= right and len(found) >= 0.95 * len(right)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents([(1, "a" * 90)]), none).collect() == []
    assert find_passages(documents([]), none).collect() == []


def test_short_items_stand_as_whole_words(spark, documents):
    bench = spark.createDataFrame([(1, "Tea"), (2, "é so"), (3, " "), (4, "tea"), (5, "42")], "item_id long, text string")
    texts = [(1, "steam, teas"), (2, "(TEA)"), (3, "été so\té\nso"), (4, "a"), (5, "x42 tea."), (6, "4"), (7, "2 42")]
    found = {(r.doc_id, r.item_id, r.distance) for r in find_passages(documents(texts), bench).collect()}
    assert found == {(2, 1, 0), (2, 4, 0), (3, 2, 0), (5, 1, 0), (5, 4, 0), (7, 5, 0)}
