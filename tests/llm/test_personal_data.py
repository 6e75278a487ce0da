"""Personal data against Python's own regular expressions, on made-up texts."""

import random
import re
from hashlib import sha256

from spendweave.llm.personal_data import find_personal_data, mask_personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, hit):
    digits = [int(c) for c in hit if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in hit.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, rule) in enumerate(RULES.items())
             for m in re.finditer(rule, text or "") if right(kind, m[0])]
    return [s for *_, s in sorted(found)]


def test_base_spans(documents):
    pick = random.Random(8)
    bits = ["a@b.c", "_d@e.f", "@", ".", " ", "-", "+1 (275) 555-2469", "4111 1111 1111 1111", "4111111111111112", "é😀",
            "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "0010.1.1.1", "+", "7", "(", "word", "\n", "x.y@mail7.example.com", "00"]
    texts = ["".join(pick.choices(bits, k=pick.randrange(12))) for _ in range(300)]
    texts += [None, "", "1" * 30_000, "1 " * 20_000, "a" * 50_000 + "@", "+" * 2000 + "1" * 2000, "a.b@c" * 2000]
    found = {r.doc_id: r for r in find_personal_data(documents(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        spans = expected(text)
        row = found[i]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest(), text
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(k) for s in spans) for k in RULES]
        assert set(spans) <= set(row.spans.split(",")) | {""}


def test_secrets_and_masking(documents):
    """Made-up credentials; ordinary words with digits stay."""
    secret = 'é token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" end'
    texts = [secret, "password=e3b3ed3cc8548923d6 a@b.com", "plain words only", None] + ["see chapter-2-section4 now"] * 5
    docs = documents(list(enumerate(texts)))
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert found[0].spans == "secret:11:51" and found[1].spans == "secret:9:27,email:28:35"
    assert all(found[i].spans == "" for i in range(2, 9))
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    text = {r.doc_id: r.text for r in masked.collect()}
    assert text[0] == 'é token = "<secret>" end' and text[1] == "password=<secret> <email>"
    assert [text[i] for i in range(2, 9)] == texts[2:]


def test_odd_tables(documents):
    assert find_personal_data(documents([])).collect() == []
    rows = documents([(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c")]).withColumnRenamed("lang", "base")
    assert [r.n_email for r in find_personal_data(rows).collect()] == [1, 1, 1]


def test_many_spans_in_one_text(documents):
    """Time must not grow with the square of the matches; overlapping spans are masked once."""
    text = "é😀 " + "a@b.co 10.0.0.1 x " * 40_000 + "me@10.0.0.7.example +1 275 555 2469 end"
    docs = documents([(1, text)])
    found = find_personal_data(docs).first()
    assert (found.n_email, found.n_ip, found.n_phone) == (40_001, 40_001, 1)
    assert found.base_sha256 == sha256(",".join(expected(text)).encode()).hexdigest()
    masked = mask_personal_data(docs).first().text
    assert masked == "é😀 " + "<email> <ip> x " * 40_000 + "<email> <phone> end"
