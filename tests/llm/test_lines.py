"""Shared lines against a plain count in Python."""

from collections import defaultdict

import pytest

from spendweave.llm.lines import drop_common_lines

WHITE = " \t\n\x0b\f\r"
LONG = "All rights reserved by the owners of this page"


def expected(rows, min_chars=40, min_docs=5):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or doc_id == max(holders[key(x)], key=lambda i: (i is not None, i or 0))]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("rows", [
    [(i, f"own line {i}\n  {LONG if i % 2 else LONG.upper()}\t\nend\n") for i in range(7)],
    [(i, f"{LONG}\n{LONG}") for i in range(5)] + [(9, None), (10, ""), (11, "\n\n"), (None, LONG)],
    [(i, LONG) for i in range(4)],
    [(i, f"é{LONG[:38]}\n{LONG[:39]}\nÄ{LONG[:39]}\r") for i in range(6)],
    [(3, LONG + "\nfirst"), (3, "second\n" + LONG), (3, LONG + "\nfirst"), (1, LONG), (2, "x\n" + LONG)],
    [(None, LONG), (None, LONG + "\na"), (None, "b\n" + LONG), (None, "c\n" + LONG), (None, "d\n" + LONG)],
], ids=["case and white space", "repeats, null and empty", "below the count", "characters", "repeated ids", "null ids"])
def test_matches_a_plain_count(documents, rows):
    found = drop_common_lines(documents(rows)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_long_text_and_clashing_columns(documents):
    """A text of 200,000 lines, every other one shared, in a table with columns named like the operator's own."""
    many = "\n".join(LONG if i % 2 else f"line {i}" for i in range(200_000))
    rows = [(0, many)] + [(i, LONG) for i in range(1, 6)]
    docs = documents(rows).selectExpr("*", "'x' AS key", "1 AS keeper", "2 AS dropped", "3 AS n_lines")
    found = {r.doc_id: r for r in drop_common_lines(docs).collect()}
    assert (found[0].n_lines, found[0].n_dropped) == (200_000, 100_000)
    assert found[0].text == "\n".join(f"line {i}" for i in range(0, 200_000, 2))
    assert found[5].text == LONG


def test_empty_table(documents):
    assert drop_common_lines(documents([])).collect() == []
