"""Phrases against a plain count of all runs of words in Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendweave.llm import collocations as co


def expected(rows, most, least=10):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) == 1 or a < least:
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        covered = len(words) == 2 and any(
            n >= least and 100 * n >= 50 * a for p, n in counts.items()
            if len(p) == 4 and p[0] == lang and (list(p[1:3]) == words or list(p[2:]) == words))
        if not covered:
            out.append((lang, " ".join(words), a, counts[lang, *words[:k]], counts[lang, *words[k:]], sizes[lang], score))
    ranked = []
    for lang in sizes:
        best = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:most]
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(best)]
    return sorted(ranked)


def texts(seed, n, vocabulary):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)] + ["é", "Über", "a"]
    fixed = ["new york city", "Red  Tape\tworm", "el niño", "x y z"]
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else words[int(len(words) * rng.random() ** 3)] for _ in range(60)]
        yield "".join(p + rng.choice([" ", " ", " ", " ", ", ", "\n", ". "]) for p in parts), rng.choice(["en", "en", "fr", None])


@pytest.mark.parametrize("most", [3, 40, 2000])
def test_matches_a_plain_count(spark, most):
    """Small lists make the search end early or go on for several rounds; all must agree."""
    rows = [*texts(1, 500, 60), (None, "en"), ("", "fr"), (" ,. \t", "en"), ("A" * 100_000 + " long word", "en")]
    rows += [("copy of one text, again and again", "de")] * 300
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS h1", "2 AS a", "'x' AS score")
    found = co.collocations(docs, most)
    assert sorted(map(tuple, found.collect())) == expected(rows, most)


def test_products_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_007, 3_000_000_000_011, 4_000_000_000_037
    row = spark.range(1).select(co.score(F.lit(a), F.lit(left), F.lit(right)).alias("s")).first()
    assert row.s == 1_000_000 * a * a // (left * right)


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
