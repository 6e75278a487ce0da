"""Personal data and secrets in texts, found with Spark expressions only.

Fixed patterns with their checks give the base spans: email, ip, card, phone.
Secrets (passwords, tokens, keys) have no sure pattern. Three labelers vote on
each candidate: its own form (regex), the word before it (gazetteer) and the
punctuation between them (context). Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is; its posteriors then
train a naive Bayes classifier of spans, which decides.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendweave.plans.storage import materialize

KINDS = ("email", "ip", "card", "phone", "secret")

# A match may start only where a run of its first characters starts, or right after the last match:
# it could not succeed further on in the run, and long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{12,}+",
}
SECRET_NAMES = ("password", "passwd", "pwd", "pass", "token", "secret", "key", "apikey", "api_key",
                "access_key", "secret_key", "auth", "bearer", "credential", "credentials")
LABELERS = ("form", "name", "mark")
FEATURES = (*LABELERS, "size", "letters")
SPAN = "struct<start: int, rank: int, end: int>"
# Characters of the pieces that masked texts are put together from.
PIECE = 1024


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_secret.

    spans lists kind:start:end (code points, end exclusive) by start, then kind;
    base_sha256 is the digest of that list without secrets. Null texts count as
    empty, which have no spans.
    """
    found = _found(docs, id_column, text_column)
    secrets = F.filter("secrets", _is_secret(_span_classifier(found)))
    everything = F.concat("base", F.transform(secrets, lambda s: s["span"]))
    counts = [_count(rank).alias(f"n_{KINDS[rank]}") for rank in range(4)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(everything).alias("spans"), F.size(secrets).cast("long").alias("n_secret"))


def mask_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same rows with each found span replaced by its kind in angle brackets, like <email>.

    Of overlapping spans the first is replaced and the rest of the other goes with it.
    """
    found = _found(docs, id_column, text_column, keep=docs.columns)
    secrets = F.transform(F.filter("secrets", _is_secret(_span_classifier(found))), lambda s: s["span"])
    text = F.col("row")[text_column]

    def mask(whole):
        """What stands between the spans, cut from pieces of the text so that its length doesn't count for each span."""
        def between(low, high):
            inside = lambda piece: F.greatest(low - piece * PIECE, F.lit(0))
            return F.when(high > low, F.array_join(F.transform(
                F.sequence(F.floor(low / PIECE).cast("int"), F.floor((high - 1) / PIECE).cast("int")),
                lambda piece: F.substring(F.get(whole["pieces"], piece), inside(piece) + 1, high - piece * PIECE - inside(piece))),
                "")).otherwise("")

        ends = _running(F.transform(whole["spans"], lambda s: s["end"]), F.greatest)
        # One entry more than spans: after the last one comes the rest of the text.
        return F.array_join(F.zip_with(whole["spans"], F.concat(F.array(F.lit(0)), ends), lambda s, at: F.when(
            s.isNull(), between(at, whole["size"])).when(s["start"] >= at, F.concat(
                between(at, s["start"]), F.lit("<"), _kind(s), F.lit(">"))).otherwise("")), "")

    masked = _bound(F.struct(F.array_sort(F.concat("base", secrets)).alias("spans"), F.length(text).alias("size"),
                             F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)).alias("pieces")), mask)
    nothing = (F.size("base") + F.size(secrets)) == 0
    return found.select(*(F.when(nothing, text).otherwise(masked).alias(c) if c == text_column
                          else F.col("row")[c].alias(c) for c in docs.columns))


def _count(rank: int) -> Column:
    return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")


def _kind(span: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), span["rank"] + 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", _kind(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _matches(kind: str) -> Column:
    """Matches of a kind's pattern: their text, start, end, and the 24 characters before."""
    hits = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    gaps = F.split("text", PATTERNS[kind], -1)
    # The gap after the last match has no match of its own.
    pieces = F.filter(F.arrays_zip(hits.alias("hit"), gaps.alias("gap")), lambda p: p["hit"].isNotNull())

    def place(found):
        ends = _running(F.transform(found, lambda p: F.length(p["gap"]) + F.length(p["hit"])), lambda a, b: a + b)
        return F.zip_with(found, ends, lambda p, end: F.struct(
            p["hit"].alias("hit"), (end - F.length(p["hit"])).alias("start"), end.alias("end"),
            F.right(p["gap"], F.lit(24)).alias("before")))

    return _bound(pieces, place)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each entry joined with all before it (sums, for instance), in a few passes over the array.

    After the pass with step k every entry covers the 2 * k entries that end with it.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(31)])
    return F.aggregate(steps, values, lambda done, k: F.when(k < F.size(done), F.transform(
        done, lambda x, i: F.when(i >= k, join(x, F.get(done, i - k))).otherwise(x))).otherwise(done))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, with the digits of the result added up."""
    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), lambda d, i: F.when(
        i % 2 == 1, F.translate(d, "0123456789", "0246813579")).otherwise(d).cast("int"))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    size = F.length(_digits(hit))
    if kind == "ip":
        return hit.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return size.between(12, 19) & _luhn(_digits(hit))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _span(match: Column, kind: str) -> Column:
    return F.struct(match["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), match["end"].alias("end"))


def _base_spans(kind: str) -> Column:
    return F.transform(F.filter(_matches(kind), lambda m: _valid(kind, m["hit"])), lambda m: _span(m, kind))


def _candidate(match: Column) -> Column:
    """A possible secret with its labelers' votes (0 or 1) and what the classifier sees of it."""
    hit, before = match["hit"], match["before"]
    name = F.lower(F.regexp_extract(before, r"([A-Za-z_]+)[^A-Za-z0-9]{0,5}$", 1))
    votes = {"form": hit.rlike("^[0-9a-f]{16,}$|^[A-Za-z0-9+/_-]{20,}$") & (F.length(F.regexp_replace(hit, "[^0-9]", "")) > 2),
             "name": name.isin(*SECRET_NAMES), "mark": before.rlike("[=:]\\s?[\"']?$")}
    size = F.least(F.floor(F.length(hit) / 8), F.lit(6)).cast("int")
    letters = F.when(hit.rlike("^[0-9a-f]+$"), 0).when(hit.rlike("[_/+-]"), 1).otherwise(2)
    return F.struct(_span(match, "secret").alias("span"), *(v.cast("int").alias(k) for k, v in votes.items()),
                    size.alias("size"), letters.alias("letters"))


def _found(docs: DataFrame, id_column: str, text_column: str, keep: list[str] | None = None) -> DataFrame:
    """Per row, its base spans and candidate secrets, written once for training and deciding."""
    row = [F.struct(*(F.col(c) for c in keep)).alias("row")] if keep else []
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"), *row)
    none = F.array().cast(f"array<{SPAN}>")
    base = [F.when(F.col("text").rlike(sign), _base_spans(kind)).otherwise(none) for kind, sign in (("email", "@"), ("ip", r"[0-9]\.[0-9]"), ("card", "[0-9]"), ("phone", r"\+[0-9]"))]
    secrets = F.when(F.col("text").rlike("[0-9]"), F.transform(_matches("secret"), _candidate))
    rows = rows.select("doc_id", F.concat(*base).alias("base"),
                       F.coalesce(secrets, F.array()).alias("secrets"), *(["row"] if keep else []))
    return materialize(rows, "personal-data")


def reliabilities(patterns: list[Row], rounds: int = 100) -> tuple[dict[tuple[int, ...], float], float]:
    """The probability behind each vote pattern, and the share of true candidates.

    `patterns` has one row (votes, n) for each combination that occurs, eight
    at most. Labelers start out as right in nine of ten cases.
    """
    right = {1: [0.9] * len(LABELERS), 0: [0.1] * len(LABELERS)}
    share, belief, total = 0.5, {}, sum(p["n"] for p in patterns)
    for _ in range(rounds if total else 0):
        for p in patterns:
            like = {c: (share if c else 1 - share) * math.prod(
                r if p[k] else 1 - r for k, r in zip(LABELERS, right[c])) for c in (0, 1)}
            belief[tuple(p[k] for k in LABELERS)] = like[1] / (like[0] + like[1])
        weight = lambda p, c: p["n"] * (b if c else 1 - b) if (b := belief[tuple(p[k] for k in LABELERS)]) is not None else 0
        for c in (0, 1):
            mass = sum(weight(p, c) for p in patterns)
            start = 0.9 if c else 0.1
            right[c] = [(sum(weight(p, c) for p in patterns if p[k]) + start) / (mass + 1) for k in LABELERS]
        share = (sum(weight(p, 1) for p in patterns) + 0.5) / (total + 1)
    return belief, share


def _span_classifier(found: DataFrame) -> dict[tuple[str, int], float]:
    """Log-odds that each feature value adds, learned from the posteriors of all candidates."""
    seen = (found.select(F.explode("secrets").alias("s")).select(*(F.col(f"s.{f}").alias(f) for f in FEATURES))
            .groupBy(*FEATURES).agg(F.count("*").alias("n")).collect())  # 2 * 2 * 2 * 7 * 3 rows at most
    votes: dict[tuple[int, ...], int] = {}
    for row in seen:
        key = tuple(row[k] for k in LABELERS)
        votes[key] = votes.get(key, 0) + row["n"]
    belief, share = reliabilities([dict(zip(LABELERS, k), n=n) for k, n in votes.items()])
    sums: dict[tuple[str, int], list[float]] = {}
    mass = [1.0, 1.0]
    for row in seen:
        yes = belief[tuple(row[k] for k in LABELERS)]
        for c, part in ((1, yes), (0, 1 - yes)):
            mass[c] += row["n"] * part
            for f in FEATURES:
                sums.setdefault((f, row[f]), [0.5, 0.5])[c] += row["n"] * part
    odds = {k: math.log(v[1] / mass[1]) - math.log(v[0] / mass[0]) for k, v in sums.items()}
    return odds | {("all", 0): math.log(share / (1 - share))}


def _is_secret(odds: dict[tuple[str, int], float]):
    def decide(candidate: Column) -> Column:
        total = F.lit(odds[("all", 0)])
        for (feature, value), weight in odds.items():
            if feature != "all":
                total = total + F.when(candidate[feature] == value, weight).otherwise(0.0)
        return total > 0
    return decide
