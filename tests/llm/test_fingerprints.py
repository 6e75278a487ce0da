"""Fingerprints: equal for equal texts, alike for edited ones, unlike for others."""

import random
from hashlib import sha256

from spendweave.llm.fingerprints import ANCHOR, INNER, anchors, compare_with_edits, fingerprint, likeness

pick = random.Random(4)
prose = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))


def test_likeness():
    text, other = prose(4000), prose(4000)
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert likeness(fingerprint(text), fingerprint(other)) < 0.02
    assert 0.4 < likeness(fingerprint(text), fingerprint(text[:2000] + other[:2000])) < 0.6
    assert likeness(fingerprint(text), fingerprint("new words first " + text)) > 0.95
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_different_short_texts_are_unlike():
    texts = {prose(n) for n in range(1, 60) for _ in range(20)}
    marks = {fingerprint(t) for t in texts}
    assert "" not in marks and len(marks) >= len(texts) - 5


def test_anchors_are_close_and_free_of_context():
    for text in (prose(3000), "a" * 500, "ab" * 300):
        places, _ = anchors(fingerprint(text))
        assert max(b - a for a, b in zip(places, places[1:])) <= ANCHOR - INNER
    inner = prose(300)
    marks = [set(anchors(fingerprint(prose(n) + inner + prose(50)))[1]) for n in (0, 77)]
    assert set(anchors(fingerprint(inner))[1]) <= marks[0] & marks[1]


def test_every_document_meets_the_next(documents):
    texts = [prose(pick.randrange(200)) for _ in range(60)] + [None, "", "é", prose(9000)]
    rows = [(7 * i, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in compare_with_edits(documents(rows[::-1]).repartition(6)).collect()}
    assert len(found) == len(rows)
    for k, (i, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == fingerprint(text)
        assert found[i].near_next == likeness(fingerprint(text), fingerprint(after))


def test_odd_tables(documents):
    assert compare_with_edits(documents([])).collect() == []
    assert compare_with_edits(documents([(1, "alone")])).first().near_next == 1
    rows = documents([(None, "a"), (3, "b"), (3, "b"), (3, "c")]).withColumnRenamed("lang", "part")
    assert compare_with_edits(rows).count() == 4
