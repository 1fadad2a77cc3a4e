"""Accept or reject URLs by rules, and by a character language model where no rule fits.

*Rules* name a host and the beginning of a path.  A rule fits its host and all
subdomains if the URL's path starts with the rule's; the longest one wins.

*Model*: URLs that a rule allows and URLs that a rule blocks each train a
Markov model over characters.  A character's probability given the
characters before it is smoothed by the one given a shorter context, down to no
context, so each model uses as long a context as it has seen.  A URL's score is
the difference of its log-likelihoods under both models, divided by its length.

*Calibration*: every fifth ruled URL (by hash) trains nothing.  The score that
best parts the allowed from the blocked among them is the limit for all others.

Counts cover every ruled URL and stay in Spark tables, as do the scores of
character sequences, so nothing here is bounded by one machine's memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sketchgrid import paths

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START = "\x02"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path, such as ``example.com/en/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(text: Column, length: int) -> Column:
    """Each character of ``text`` with the ``length - 1`` characters before it."""
    padded = F.concat(F.lit(START * (length - 1)), text)
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(padded, i, F.lit(length))))


def gram_scores(train: DataFrame, asked: DataFrame, length: int, prior: float = 1.0) -> DataFrame:
    """gram and score: the log-ratio of its last character's probabilities under both models.

    ``train`` has text and allowed (boolean); ``asked`` has the distinct grams to score.
    """
    counts = (
        train.select("allowed", F.explode_outer(_grams(F.col("text"), length)).alias("gram"))
        .where(F.col("gram").isNotNull()).groupBy("gram")
        .agg(F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no"))
    )
    ends = counts.select("yes", "no", F.explode(F.transform(F.sequence(F.lit(1), F.lit(length)),
                                                            lambda k: F.substr("gram", F.lit(length + 1) - k))).alias("end"))
    ends = paths.save_table(ends.groupBy("end").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")), "url-counts")
    before = F.substr("end", F.lit(1), F.length("end") - 1)
    # Written out, so that the join can split the empty context, which every sequence has.
    contexts = paths.save_table(
        ends.groupBy(before.alias("context")).agg(F.sum("yes").alias("yes_all"), F.sum("no").alias("no_all")), "url-contexts")

    parts = asked.select("gram", F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(length)),
                                                          lambda k: F.substr("gram", F.lit(length + 1) - k))).alias("order", "end"))
    known = (
        parts.join(ends, "end", "left").withColumn("context", before).join(contexts, "context", "left")
        .select("gram", F.struct("order", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("yes", "no", "yes_all", "no_all")]).alias("seen"))
        .groupBy("gram").agg(F.array_sort(F.collect_list("seen")).alias("seen"))
    )
    chance = lambda n, total: F.aggregate("seen", F.lit(1 / 256), lambda p, s: (s[n] + p * prior) / (s[total] + prior))
    return known.select("gram", (F.log(chance("yes", "yes_all")) - F.log(chance("no", "no_all"))).alias("score"))


def best_limit(scored: DataFrame) -> float:
    """The score that least mistakes allowed for blocked URLs and the reverse, both classes weighing alike."""
    bin_ = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))), 2)
    rows = sorted(scored.groupBy(bin_.alias("bin")).agg(
        F.count_if("allowed").alias("yes"), F.count_if(~F.col("allowed")).alias("no")).collect())
    yes, no = np.array([r["yes"] for r in rows], float), np.array([r["no"] for r in rows], float)
    if not yes.sum() or not no.sum():
        return 0.0
    missed = np.concatenate(([0], np.cumsum(yes))) / yes.sum()
    passed = 1 - np.concatenate(([0], np.cumsum(no))) / no.sum()
    errors = missed + passed
    bins = np.array([r["bin"] for r in rows])
    between = np.concatenate(([bins[0] - 0.01], (bins[1:] + bins[:-1]) / 2, [bins[-1] + 0.01]))
    return float(between[errors <= errors.min() + 1e-12].mean())


def judge_urls(pages: DataFrame, rules: dict[str, str], length: int = 6) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score (null where a rule decides) per page.

    ``pages`` needs page_id and url; ``rules`` maps each rule to its verdict.
    A URL that is null or has no ``://`` has an empty host and path; it is
    allowed, as is any URL when no rule gives the models anything to learn.
    Repeated rows are judged alike, and each comes back.
    """
    url = F.col("url")
    verdicts = F.create_map(*[F.lit(x) for kv in rules.items() for x in kv])
    table = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    table = table.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "path"))
    table = paths.save_table(table.withColumn("allowed", F.element_at(verdicts, F.col("rule")) == "allow"), "url-rules")

    ruled, held_back = F.col("rule").isNotNull(), F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    texts = table.where(~ruled | held_back).groupBy("text").agg(F.max("allowed").alias("allowed"))
    grams = paths.save_table(texts.select("text", "allowed", F.explode_outer(_grams(F.col("text"), length)).alias("gram"))
                             .where(F.col("gram").isNotNull()), "url-grams")
    by_gram = paths.save_table(gram_scores(table.where(ruled & ~held_back), grams.select("gram").distinct(), length), "url-gram-scores")
    scored = grams.join(by_gram, "gram").groupBy("text", "allowed").agg(F.avg("score").alias("score"))
    scored = paths.save_table(scored, "url-scores")
    limit = best_limit(scored.where(F.col("allowed").isNotNull()))
    method = F.when(F.col("score") < limit, F.lit("block")).otherwise("allow")
    free = scored.where(F.col("allowed").isNull()).select("text", "score")
    return table.join(free, "text", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(F.element_at(verdicts, F.col("rule")), method).alias("verdict"), "score")
