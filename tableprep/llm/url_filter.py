"""URL filters: host and path rules, and a character language-model ratio for the rest.

Two variable-order Markov models over characters are built from the URLs that
the rules accept and reject.  Each gives a character's probability after up to
``ORDER`` characters; a context not seen in training backs off to a shorter
one (Witten-Bell smoothing).  A URL's score is the mean difference of the two
log-likelihoods for each character, so long URLs are not favoured.  The cut is
calibrated on URLs held out from training: it lies halfway between the scores
that all but ``ERRORS`` of the accepted ones exceed and all but ``ERRORS`` of
the rejected ones stay below, and never above the former.

The models hold every context of the training URLs, without a cap.  A null URL
and one without ``://`` have an empty host and path and are scored as empty.
If the rules accept or reject no URL, there is no ratio and all the rest is
allowed.  Repeated URLs get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.llm.expressions import let
from tableprep.llm.storage import stored, table

ORDER = 4
ERRORS = 0.05
#: The probability of a character that no model has seen.
UNSEEN = 1 / 256

#: Rule (host and path): verdict.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null or without it."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(rest: Column) -> Column:
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)


def path(rest: Column) -> Column:
    return F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent domain, and whose path starts the URL's; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        within = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(within & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def character_windows(text: Column) -> Column:
    """Each character of a text, and its end, with the ``ORDER`` characters before it."""
    marked = F.concat(F.lit("\x02" * ORDER), text, F.lit("\x03"))
    return let(
        F.split(marked, ""),
        lambda c: F.transform(F.sequence(F.lit(0), F.length(marked) - ORDER - 1), lambda i: F.concat(*[c[i + j] for j in range(ORDER + 1)])),
    )


def _orders(window: Column) -> Column:
    """The window's last character after each of its contexts, the shortest first."""
    contexts = [F.struct(F.lit(n).alias("n"), F.substring(window, ORDER + 1 - n, n).alias("context")) for n in range(ORDER + 1)]
    return F.array(*contexts)


def fit_ratio(training: DataFrame, wanted: DataFrame) -> DataFrame:
    """``ratio``, the log of accepted to rejected probability, for each window of ``wanted``.

    training: ``window`` and ``accepted`` (boolean), a row for each occurrence.
    """
    count = lambda accepted: F.count(F.when(F.col("accepted") == accepted, 1))
    seen = training.groupBy("window").agg(count(True).alias("a"), count(False).alias("r"))
    last = F.substring("window", ORDER + 1, 1)
    counts = (
        seen.select("a", "r", last.alias("char"), F.explode(_orders(F.col("window"))).alias("o"))
        .groupBy(F.col("o.context").alias("context"), "char")
        .agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
    )
    kinds = lambda name: F.count(F.when(F.col(name) > 0, 1))
    contexts = counts.groupBy("context").agg(
        F.sum("a").alias("all_a"), F.sum("r").alias("all_r"), kinds("a").alias("kinds_a"), kinds("r").alias("kinds_r")
    )

    def probability(found: Column, name: str) -> Column:
        def step(shorter: Column, x: Column) -> Column:
            return (x[name] + x["kinds_" + name] * shorter) / (x["all_" + name] + x["kinds_" + name])

        return F.aggregate(F.filter(found, lambda x: x["all_" + name] > 0), F.lit(UNSEEN), step)

    parts = wanted.select("window", last.alias("char"), F.explode(_orders(F.col("window"))).alias("o")).select("window", "char", "o.*")
    found = (
        parts.join(contexts, "context")
        .join(counts, ["context", "char"], "left")
        .fillna(0, ["a", "r"])
        .groupBy("window")
        .agg(F.sort_array(F.collect_list(F.struct("n", "a", "r", "all_a", "all_r", "kinds_a", "kinds_r"))).alias("found"))
    )
    return found.select("window", (F.ln(probability(F.col("found"), "a")) - F.ln(probability(F.col("found"), "r"))).alias("ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """``id`` and ``score`` of each URL; urls: ``id``, ``text`` and ``accepted`` (null if not known), one row an id.

    A fifth of the known URLs is left out of training, to calibrate the cut.
    """
    windows = urls.select("id", "accepted", F.explode(character_windows(F.col("text"))).alias("window"))
    training = windows.filter(F.col("accepted").isNotNull() & ~held_out(F.col("id"))).select("accepted", "window")
    ratios = fit_ratio(training, windows.select("window").distinct())
    keyed = windows.select("id", F.xxhash64("window").alias("key"))
    return keyed.join(ratios.select(F.xxhash64("window").alias("key"), "ratio"), "key").groupBy("id").agg(F.avg("ratio").alias("score"))


def held_out(url_id: Column) -> Column:
    return F.pmod(url_id, F.lit(5)) == 0


def judge_urls(pages: DataFrame, url: str = "url", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Set ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for the rows of ``pages``; other columns stay."""
    rest = after_scheme(F.col(url))
    rows = pages.select(
        F.struct(*[F.col(f"`{name}`") for name in pages.columns if name not in ("host", "path", "rule", "verdict", "score")]).alias("page"),
        rest.alias("text"),
        host(rest).alias("host"),
        path(rest).alias("path"),
        F.xxhash64(rest).alias("id"),
    )
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], F.lit(None).cast("string"))
    known = rows.select("id", "text", (by_rule == "allow").alias("accepted"))
    known = known.groupBy("id").agg(F.first("text").alias("text"), F.first("accepted").alias("accepted"))
    scores = stored(score_urls(known).join(known.select("id", "accepted"), "id"), "url-scores")
    held = scores.filter(held_out(F.col("id")))
    quantile = lambda accepted, share: F.percentile_approx(F.when(F.col("accepted") == accepted, F.col("score")), share, 10000)
    low, high = quantile(True, ERRORS), quantile(False, 1 - ERRORS)
    cut = held.agg(F.least(low, (low + high) / 2).alias("cut"))
    judged = rows.join(scores.select("id", "score"), "id", "left").crossJoin(F.broadcast(cut))  # one row
    method = F.when(F.col("score") < F.col("cut"), "block").otherwise("allow")
    return judged.select("page.*", "host", "path", "rule", F.coalesce(by_rule, method).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on the URL of each page, by the longest matching rule or else by the models."""
    pages = table(spark, tables, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")
