"""Personal data in texts: patterns, and a classifier trained on weak labels.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Looser ones propose further card and phone numbers.  For each
proposal labelers vote yes, no or not at all: by pattern, by a gazetteer of
number ranges, and by the words around it.  Expectation maximisation over the
counts of vote combinations estimates how reliable each labeler is.  The
resulting probabilities train a naive Bayes classifier on the span's form, which
decides on the proposals; what the strict patterns found always stays.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import read

KINDS = ("email", "ip", "card", "phone")
#: Possessive groups match like greedy ones here, but need no stack for long texts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A number in groups, without a country code; those of 8 to 12 digits are proposed.
LOCAL_PHONE = r"(?<![0-9+]|[0-9+][.,:/-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{2,8}+(?:[\x20./-][0-9]{2,8}+)*+(?![0-9])"
#: First digits of card issuers, and of country and area codes; a calendar date is no phone number.
RANGES = {
    "card": "^(?:3[47]|4|5[1-5]|2[2-7]|6[05])",
    "phone": "^(?!(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])[0-3][0-9])(?![0-3][0-9][0-3][0-9](?:19|20)[0-9]{2}$)0?[1-9]",
}
CUES = {
    "card": r"(?i)\b(?:card|credit|visa|payment|carte|karte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|rufnummer|handy|téléphone|tél|appelez|teléfono|móvil|llame)\b",
}
#: Signs of a program, table or identifier next to a number.
TECHNICAL = r"[=\"'|#_/<>{}\\]"
CONTEXT = 30
ROUNDS = 20
#: Most frequent forms of spans that the classifier weighs; others count as neutral.
FORMS = 200


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of a pattern's matches; offsets count code points."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def step(so_far: Column, i: Column) -> Column:
        start = so_far["at"] + F.length(F.get(between, i))
        value = F.get(found, i)
        end = start + F.length(value)
        item = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(item)).alias("spans"))

    places = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(places, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda x: x["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def small_parts(value: Column) -> Column:
    """Whether every number of a dotted address is at most 255."""
    plain = F.transform(F.split(value, r"\."), lambda x: F.lpad(F.regexp_replace(x, "^0+", ""), 3, "0"))
    long = F.exists(F.split(value, r"\."), lambda x: F.length(F.regexp_replace(x, "^0+", "")) > 3)
    return ~long & F.forall(plain, lambda x: x <= "255")


def labelled(kind: str, spans: Column, text: Column, sure: bool) -> Column:
    """Kind, offsets, votes (1, -1 or 0, one for each labeler) and form of each span."""

    def one(x: Column) -> Column:
        number = digits(x["value"])
        around = F.substring(text, F.greatest(x["start"] - CONTEXT, F.lit(0)) + 1, x["end"] - x["start"] + 2 * CONTEXT)
        beside = F.substring(text, F.greatest(x["start"] - 2, F.lit(0)) + 1, x["end"] - x["start"] + 4)
        by_range = F.when(number.rlike(RANGES[kind]), "1").otherwise("-1")
        by_words = F.when(around.rlike(CUES[kind]), "1").when(beside.rlike(TECHNICAL), "-1").otherwise("0")
        # How long the groups are tells phone numbers from dates; their context is part of the form, as many other numbers look alike.
        shape = F.left(F.regexp_replace(x["value"], "[0-9]" if kind == "phone" else "[0-9]+", "0"), F.lit(20))
        context = [by_words] if kind == "phone" else []
        # A missing country code is no evidence against a phone number, a wrong checksum is against a card.
        by_pattern = "1" if sure else "0" if kind == "phone" else "-1"
        return F.struct(
            F.lit(kind).alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
            F.lit(sure).alias("sure"),
            F.concat_ws(",", F.lit(by_pattern), by_range, by_words).alias("votes"),
            F.array(F.length(number).cast("string"), F.left(number, F.lit(1)), shape, *context).alias("form"),
        )

    return F.transform(spans, one)


def reliabilities(counts: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that a span is personal data, for each combination of votes.

    Expectation maximisation with independent labelers, each with its own rates
    of yes, no and no vote for true and for false spans.
    """
    chance = {v: min(max(0.5 + 0.2 * sum(v), 0.05), 0.95) for v in counts}
    for _ in range(ROUNDS):
        mass = {True: 1.0, False: 1.0}
        rates = defaultdict(lambda: 0.1)
        for v, n in counts.items():
            for truth, p in ((True, chance[v]), (False, 1 - chance[v])):
                mass[truth] += n * p
                for i, vote in enumerate(v):
                    rates[truth, i, vote] += n * p
        for v in counts:
            weight = {}
            for truth in mass:
                weight[truth] = mass[truth]
                for i, vote in enumerate(v):
                    weight[truth] *= rates[truth, i, vote] / (mass[truth] + 0.3)
            chance[v] = weight[True] / (weight[True] + weight[False])
    return chance


def classifier(spans: DataFrame, kind: str):
    """Learn from labelled ``spans`` and return a test of a span's ``form`` as a column function."""
    spans = spans.where(F.col("kind") == kind)
    votes = spans.groupBy("votes").count().collect()  # at most 2 * 2 * 3 combinations
    if not votes:
        return lambda form: F.lit(False)
    chance = reliabilities({tuple(map(int, r["votes"].split(","))): r["count"] for r in votes})
    soft = F.create_map(*(F.lit(x) for v, p in chance.items() for x in (",".join(map(str, v)), p)))
    weighed = spans.select(soft[F.col("votes")].alias("p"), F.posexplode("form").alias("i", "value"))
    forms = weighed.groupBy("i", "value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
    rows = forms.orderBy(F.desc(F.expr("yes + no")), "i", "value").limit(FORMS).collect()
    yes, no = (sum(r[k] for r in rows if r["i"] == 1) for k in ("yes", "no"))
    weight = {f"{r['i']} {r['value']}": math.log((r["yes"] + 0.5) / (yes + 1) * (no + 1) / (r["no"] + 0.5)) for r in rows}
    known = F.create_map(*(F.lit(x) for item in weight.items() for x in item))
    prior = math.log((yes + 1) / (no + 1))

    def accepts(form: Column) -> Column:
        part = lambda i: F.coalesce(known[F.concat(F.lit(f"{i} "), F.get(form, F.lit(i)))], F.lit(0.0))
        return part(0) + part(1) + part(2) + part(3) + prior > 0

    return accepts


def joined(spans: Column) -> Column:
    """kind:start:end of each span, by kind as listed, then by start."""
    order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
    keyed = F.transform(spans, lambda x: F.struct(order[x["kind"]].alias("i"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text: ``doc_id``, ``strict`` and ``added``.

    Reads ``doc_id`` and ``text``; a null text counts as empty.  Both results
    are arrays of (kind, start, end) with offsets in code points, the end
    exclusive: what the strict patterns found, and what the classifier added.
    """
    text = F.col("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = rows.select(
        "doc_id",
        "text",
        matches(text, EMAIL).alias("email"),
        F.filter(matches(text, IP), lambda x: small_parts(x["value"])).alias("ip"),
        F.filter(matches(text, CARD), lambda x: F.length(digits(x["value"])) <= 19).alias("numbers"),
        F.filter(matches(text, PHONE), lambda x: F.length(digits(x["value"])).between(9, 15)).alias("phone"),
        F.filter(matches(text, LOCAL_PHONE), lambda x: F.length(digits(x["value"])).between(8, 12)).alias("local"),
    )
    valid = lambda x: F.call_function("luhn_check", digits(x["value"]))
    strict = F.concat("phone", "email", "ip", "numbers")
    apart = lambda x: ~F.exists(strict, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    plain = lambda kind: F.transform(kind, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    weak = F.concat(
        labelled("card", F.filter("numbers", valid), text, True),
        labelled("card", F.filter("numbers", lambda x: ~valid(x)), text, False),
        labelled("phone", F.col("phone"), text, True),
        labelled("phone", F.filter("local", apart), text, False),
    )
    found = found.select("doc_id", F.concat(plain("email"), plain("ip")).alias("plain"), weak.alias("weak")).checkpoint()
    spans = found.select(F.inline("weak"))
    accepts = {kind: classifier(spans, kind) for kind in RANGES}
    bare = lambda items: F.transform(items, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    wanted = lambda x: ~x["sure"] & F.when(x["kind"] == "card", accepts["card"](x["form"])).otherwise(accepts["phone"](x["form"]))
    return found.select(
        "doc_id",
        F.concat("plain", bare(F.filter("weak", lambda x: x["sure"]))).alias("strict"),
        bare(F.filter("weak", wanted)).alias("added"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("strict", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined(F.col("strict")), 256).alias("base_sha256"),
        joined(F.concat("strict", "added")).alias("spans"),
    )
