"""Allow or block web addresses by rules and, where none fits, by a character model.

The rules' own verdicts are the examples.  Two variable-order Markov models
learn the accepted and the rejected addresses; an address without a rule is
allowed if its mean log-likelihood ratio per character reaches a threshold
that examples outside the learned folds set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import held_out, read

#: Start of host and path, and verdict.  A host covers its subdomains.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters, 0 for any digit, the signs /.- and _ for all others, start and end.
SYMBOLS = 33
#: Characters the models look back; at most SYMBOLS^(ORDER+1) = 1.2 million sequences exist.
ORDER = 3
FOLDS, TEST_FOLD = 5, 0
STEPS = 50


def host_of(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end, with A-Z in lower case."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, else null."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda x: -len(x[0])):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        fits.append(
            F.when(inside & path.startswith(slash + start), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        )
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def sequences(address: Column) -> Column:
    """Every character of an address after its ORDER predecessors."""
    plain = F.regexp_replace(F.regexp_replace(F.translate(address, UPPER, LOWER), "[0-9]", "0"), "[^a-z0/.-]", "_")
    padded = F.concat(F.lit("^" * ORDER), plain, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(plain) + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def likelihood_ratios(counts: DataFrame) -> DataFrame:
    """``ratio`` of each sequence ``s``: log of its last character's probability, accepted over rejected.

    ``counts`` has how often each sequence occurs in ``accepted`` and
    ``rejected`` addresses.  Each order is smoothed by the next lower one in
    proportion to the number of different characters seen after the context.
    """
    kinds = ("accepted", "rejected")
    lower = None
    for size in range(1, ORDER + 2):
        now = counts.groupBy(F.right("s", F.lit(size)).alias("s")).agg(*(F.sum(k).alias(k) for k in kinds))
        context = F.left("s", F.lit(size - 1))
        totals = now.groupBy(context.alias("context")).agg(
            *(F.sum(k).alias(f"{k}_total") for k in kinds), *(F.count_if(F.col(k) > 0).alias(f"{k}_kinds") for k in kinds)
        )
        now = now.withColumn("context", context).join(totals, "context")
        if lower is None:
            now = now.withColumns({f"{k}_less": F.lit(1 / SYMBOLS) for k in kinds})
        else:
            now = now.withColumn("shorter", F.right("s", F.lit(size - 1))).join(lower, "shorter")
        p = {}
        for k in kinds:
            seen, total, less = F.col(f"{k}_kinds"), F.col(f"{k}_total"), F.col(f"{k}_less")
            p[k] = F.when(total > 0, (F.col(k) + seen * less) / (total + seen)).otherwise(less)
        if size > ORDER:
            return now.select("s", F.log(p["accepted"] / p["rejected"]).alias("ratio"))
        lower = now.select(F.col("s").alias("shorter"), *(p[k].alias(f"{k}_less") for k in kinds))


def threshold(scored: DataFrame) -> float:
    """Score that best parts accepted from rejected addresses, each kind counted as one half.

    Scores are counted in steps of 1/STEPS, so a few thousand rows reach the driver.
    """
    step = F.round(F.col("score") * STEPS).cast("long").alias("step")
    rows = scored.groupBy(step).agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")).collect()
    accepted, rejected = sum(x["a"] for x in rows), sum(x["r"] for x in rows)
    if not accepted or not rejected:
        return 0.0
    wrong, best = 1.0, []
    rows.sort(key=lambda x: x["step"])
    for below, x in zip([None, *rows], rows):  # all from x on are allowed
        if below:
            wrong += below["a"] / accepted - below["r"] / rejected
        best.append((round(wrong, 9), (x["step"] + (below or x)["step"]) / 2 / STEPS))
    return min(best)[1]


def judge(pages: DataFrame, rules=RULES) -> DataFrame:
    """Verdict on every address: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score``.

    Reads ``page_id`` and ``url``.  A null address or one without :// has an
    empty host and path.  ``rule`` is null where the model decided.  If the
    rules accept or reject no address at all, the model has nothing to compare
    and allows the rest.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    named = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    named = named.withColumn("fit", rule_of(F.col("host"), F.col("path"), rules))
    accepted = F.col("fit.verdict") == "allow"
    learned = F.col("fit").isNotNull() & ~held_out(F.col("page_id"), FOLDS, TEST_FOLD)
    parts = named.select(
        "page_id", accepted.alias("accepted"), learned.alias("learned"), F.explode(sequences(F.concat("host", "path"))).alias("s")
    )
    counts = parts.groupBy("s").agg(
        F.count_if(F.col("learned") & F.col("accepted")).alias("accepted"),
        F.count_if(F.col("learned") & ~F.col("accepted")).alias("rejected"),
    )
    ratios = likelihood_ratios(counts.checkpoint())
    # At most SYMBOLS^(ORDER+1) short rows, however many addresses there are.
    scores = parts.join(F.broadcast(ratios), "s").groupBy("page_id").agg(F.avg("ratio").alias("score")).checkpoint()
    examples = named.where(F.col("fit").isNotNull() & held_out(F.col("page_id"), FOLDS, TEST_FOLD))
    least = threshold(examples.select("page_id", accepted.alias("accepted")).join(scores, "page_id"))
    model = F.when(F.col("score") >= least, "allow").otherwise("block")
    return named.join(scores, "page_id").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", model).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every crawled page."""
    return judge(read(spark, folder, "pages"))
