"""Personal data: fixed patterns, plus secrets found by a classifier trained from labelers that vote. Column functions only."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pattern finds what its comment says, left to right without overlap. A match may begin only where no character that could
# begin it comes before, or where the last match ended: it's the same match, found without trying each place inside a long run.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # [A-Za-z0-9_/+-]{16,} with a digit and a letter
    "secret": r"(?:(?<![A-Za-z0-9_/+-])|\G)(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+",
}
BASE = ["email", "ip", "card", "phone"]
#: A text without this character has no match.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Names that secrets are assigned to.
GAZETTEER = ["api", "auth", "bearer", "credential", "key", "passwd", "password", "pwd", "secret", "token"]
CONTEXT = 24
#: Numbers that are added up at once.
LOT = 256
#: Code points of the parts that a text is cut into before it is redacted.
PART = 1024


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: from the right, every other digit is doubled."""
    def value(k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + value(k)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.substring(F.concat(F.lit("000"), p), -3, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it stands in lambdas, which compute what they hold for every element."""
    return F.get(F.transform(F.array(value), use), 0)


def running_totals(values: Column) -> Column:
    """Sums of the first 1, 2, ... elements; ``values`` is a bound array. Added up in lots, as each step copies the sums before it."""
    def lot(k: Column) -> Column:
        return F.aggregate(F.slice(values, k * LOT + 1, F.lit(LOT)), F.array(F.lit(0)), lambda sums, v: F.array_append(sums, F.element_at(sums, -1) + v))

    def joined(lots: Column) -> Column:
        before = F.aggregate(lots, F.array(F.lit(0)), lambda sums, own: F.array_append(sums, F.element_at(sums, -1) + F.element_at(own, -1)))
        shifted = F.zip_with(lots, F.slice(before, F.lit(1), F.size(lots)), lambda own, start: F.transform(F.slice(own, F.lit(2), F.size(own)), lambda v: v + start))
        return F.flatten(shifted)

    return bound(F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / LOT).cast("int")), lot), joined)


def spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind: start and end (code points, end exclusive), the match and a little text on either side."""
    pattern = F.lit(PATTERNS[kind])
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string,after:string>>")

    def placed(x: Column) -> Column:
        return bound(F.zip_with(F.slice(x["gaps"], F.lit(1), F.size(x["found"])), x["found"], lambda gap, hit: F.length(gap) + F.length(hit)), lambda sizes: bound(
            running_totals(sizes), lambda ends: F.transform(x["found"], lambda hit, k: F.struct(
                (F.get(ends, k) - F.length(hit)).alias("start"), F.get(ends, k).alias("end"), hit.alias("found"),
                F.right(F.get(x["gaps"], k), F.lit(CONTEXT)).alias("before"), F.left(F.get(x["gaps"], k + 1), F.lit(1)).alias("after")))))

    every = bound(F.struct(F.split(text, PATTERNS[kind], -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found")), placed)
    there = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
    return F.when(there & (F.regexp_count(text, pattern) > 0), F.filter(every, lambda s: _valid(kind, s["found"]))).otherwise(none)


def votes(span: Column) -> dict[str, Column]:
    """What each labeler says of a possible secret: 1 for, 0 against."""
    found, before = span["found"], F.lower(span["before"])
    return {
        "hexadecimal": found.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
        "named": before.rlike("(?:" + "|".join(GAZETTEER) + r")[\w-]*\W{0,6}$"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike(r"[\"'`]$") & span["after"].isin('"', "'", "`"),
    }


def features(span: Column) -> dict[str, Column]:
    """What the final classifier sees: the votes and the form of the string."""
    digits = F.length(F.regexp_replace(span["found"], "[^0-9]", "")) / F.length(span["found"])
    return votes(span) | {"long": F.length(span["found"]) >= 32, "many_digits": digits >= 0.2, "words": span["found"].rlike("[/_-]")}


def reliabilities(table: list[tuple[tuple[int, ...], int]], labelers: int, rounds: int = 50) -> list[float]:
    """Expectation-maximisation over (votes, count): how likely each row of votes is for a true span.

    Each labeler has a rate of votes for true and for false spans, independent of the others; no true labels are needed.
    """
    belief = [(sum(v[:labelers]) + 0.5) / (labelers + 1) for v, _ in table]
    for _ in range(rounds):
        rates = []
        for side in (belief, [1 - b for b in belief]):
            weight = [n * b for (_, n), b in zip(table, side)]
            total = sum(weight)
            rates.append((total + 1, [(sum(w for (v, _), w in zip(table, weight) if v[k]) + 1) / (total + 2) for k in range(labelers)]))
        belief = []
        for v, _ in table:
            true, false = (math.log(prior) + sum(math.log(r if x else 1 - r) for r, x in zip(rate, v)) for prior, rate in rates)
            belief.append(1 / (1 + math.exp(max(min(false - true, 500), -500))))
    return belief


def train(table: list[tuple[tuple[int, ...], int]], belief: list[float], rounds: int = 300) -> list[float]:
    """Logistic regression of the beliefs on the features, by gradient steps; the intercept comes last."""
    size = len(table[0][0]) + 1 if table else 1
    weights, total = [0.0] * size, sum(n for _, n in table) or 1
    for _ in range(rounds):
        step = [0.001 * w for w in weights]
        for (x, n), b in zip(table, belief):
            row = (*x, 1)
            error = n / total * (1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, row)))) - b)
            step = [s + error * v for s, v in zip(step, row)]
        weights = [w - 2 * s for w, s in zip(weights, step)]
    return weights


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: every piece of personal data in each whole text, as an array of (rank, kind, start, end).

    Emails, addresses, cards and phone numbers come from fixed patterns and checks, and always stay. Other strings that could be
    secrets are put to labelers (form, a gazetteer of names before them, context). Expectation-maximisation over all
    documents learns how far each can be trusted, and a classifier trained on the result decides. Only counts by combination of
    features, at most 128 rows, come to the driver.

    Offsets count code points; spans are ordered by kind (email, ip, card, phone, secret), then start. Null or empty text has none. The text is read twice. ``spans`` replaces a column of that
    name; all others stay, one row per input row.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    seen = docs.select(F.explode(spans(body, "secret")).alias("span"))
    names = list(features(F.col("span")))
    counts = seen.select(*[c.cast("int").alias(n) for n, c in features(F.col("span")).items()]).groupBy(*names).count().orderBy(*names).collect()
    table = [(tuple(r[n] for n in names), r["count"]) for r in counts]
    weights = train(table, reliabilities(table, 4)) if table else [0.0] * (len(names) + 1)

    def convinced(span: Column) -> Column:
        return reduce(Column.__add__, [c.cast("int") * w for c, w in zip(features(span).values(), weights)]) + weights[-1] > 0

    def named(rank: int, kind: str) -> Column:
        every = spans(body, kind)
        return F.transform(every if kind in BASE else F.filter(every, convinced), lambda s: F.struct(
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return docs.withColumn("spans", F.concat(*[named(*k) for k in enumerate(PATTERNS)]))


def redact(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of spans that overlap, the first and longest is named."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def between(parts: Column, start: Column, end: Column) -> Column:
        """Taken from the parts around it, as substring counts from the start of what it is given."""
        first = F.floor(start / PART).cast("int")
        near = F.array_join(F.slice(parts, first + 1, F.floor(end / PART).cast("int") - first + 1), "")
        return F.substring(near, start - first * PART + 1, end - start)

    def cleaned(x: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            piece = F.when(s["start"] >= state["end"], F.concat(between(x["parts"], state["end"], s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
            return F.struct(F.greatest(state["end"], -s["back"]).alias("end"), F.array_append(state["out"], piece).alias("out"))

        def lot(state: Column, k: Column) -> Column:
            own = F.aggregate(F.slice(x["ordered"], k * LOT + 1, F.lit(LOT)), F.struct(state["end"].alias("end"), none.alias("out")), step)
            return bound(own, lambda own: F.struct(own["end"].alias("end"), F.array_append(state["out"], F.array_join(own["out"], "")).alias("out")))

        none = F.array().cast("array<string>")
        lots = F.sequence(F.lit(0), F.floor((F.size(x["ordered"]) - 1) / LOT).cast("int"))
        return F.aggregate(lots, F.struct(F.lit(0).alias("end"), none.alias("out")), lot,
                           lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["end"] + 1, F.length(text))))

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    return F.when(F.size(found) > 0, bound(F.struct(ordered.alias("ordered"), parts.alias("parts")), cleaned)).otherwise(text)
