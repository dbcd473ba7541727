"""Quality rules whose cutoffs hold a bound on the good documents they reject.

Each rule rejects the documents whose statistic lies beyond a cutoff.  The
cutoffs are chosen for each stratum (language) from labelled documents, from
lenient to strict.  A cutoff passes if an exact binomial test says that the
rule rejects less than its share of the risk among good documents; testing
stops at the first cutoff that fails, so the steps along one rule need no
correction, and the level is split over all rules and strata (Bonferroni).
With probability ``1 - error`` at least, all rules together reject no more
than ``risk`` of the good documents in any stratum.

A stratum with too few good labelled documents gets no cutoffs: nothing is
rejected there by these rules.  A null text has no words; a null language is a
stratum of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from tableprep.llm.expressions import by_hash_and_position, hashed, let, low_bits, windows, words
from tableprep.llm.storage import stored, table

SYMBOLS = "#*$%&|<>"
RISK = 0.02
ERROR = 0.05
STEPS = 200

#: Rule name: the statistic of which high values are bad, on a scale from 0 to 1.
RULES = {
    "symbols": lambda: F.col("n_symbols") / (F.col("word_chars") + 1),
    "repeated_lines": lambda: F.col("n_dup_lines") / (F.col("n_lines") + 1),
    "repeated_words": lambda: F.col("n_repeat_words") / (F.col("n_words") + 1),
    "long_words": lambda: F.least(F.col("word_chars") / (F.col("n_words") + 1) / 40, F.lit(1.0)),
    "capitals": lambda: F.col("n_capitals") / (F.col("word_chars") + 1),
}


def words_in_repeated_windows(items: Column, width: int = 3) -> Column:
    """How many words lie in a run of ``width`` words that the text has more than once."""

    def covered(keys: Column, mask: Column) -> Column:
        same = lambda a, b: a.bitwiseXOR(b).between(F.lit(0), mask)
        twice = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1)))
        starts = F.sort_array(F.transform(twice, lambda k: k.bitwiseAND(mask)))
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, i: F.least(F.coalesce(F.get(s, i + 1) - at, F.lit(width)), F.lit(width))),
                F.lit(0).cast("bigint"),
                lambda total, x: total + x,
            ),
        )

    return let(
        windows(hashed(items), width),
        lambda w: let(low_bits(F.size(w)), lambda mask: let(by_hash_and_position(w, mask), lambda k: covered(k, mask))),
    )


def text_statistics(text: Column) -> Column:
    """Counts over a whole text as one struct; all are 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return let(
        words(text),
        lambda w: let(
            lines,
            lambda line: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                without(SYMBOLS).cast("bigint").alias("n_symbols"),
                (F.size(line) - F.size(F.array_distinct(line))).cast("bigint").alias("n_dup_lines"),
                words_in_repeated_windows(w).alias("n_repeat_words"),
                F.size(line).cast("bigint").alias("n_lines"),
                without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("bigint").alias("n_capitals"),
            ),
        ),
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series after eight steps up, exact to about 13 digits."""
    z = n + 9.0
    series = (z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    steps = F.lit(0.0)
    for i in range(1, 9):
        steps = steps + F.ln(n + float(i))
    return series - steps


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), for k below the mean; summed from its largest term down.

    Terms below 1e-17 of the largest are left out; the sum has at most as many
    terms as ten standard deviations.
    """
    k, n = k.cast("double"), n.cast("double")
    log_term = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    terms = F.least(k, F.ceil(10 * F.sqrt(n * (p * (1 - p)))) + 40).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return let(term, lambda t: F.struct(t.alias("term"), (done["sum"] + t).alias("sum")))

    steps = F.when(terms > 0, F.sequence(F.lit(0), terms - 1)).otherwise(F.array().cast("array<int>"))
    return F.exp(log_term) * F.aggregate(steps, start, add, lambda done: done["sum"])


def fit_cutoffs(good: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR, steps: int = STEPS) -> DataFrame:
    """The strictest safe cutoff of each rule in each stratum, from the statistics of good documents.

    Returns ``stratum``, ``rule`` and ``cutoff``; a document is rejected if its
    statistic is at least the cutoff.
    """
    share = risk / len(RULES)
    scores = good.select(
        F.col(stratum).alias("stratum"),
        F.inline(F.array(*[F.struct(F.lit(name).alias("rule"), value().alias("value")) for name, value in RULES.items()])),
    )
    # A cutoff i / steps rejects the steps from i on; i runs down from steps, which is above all values but 1.
    counts = scores.groupBy("stratum", "rule", F.floor(F.col("value") * steps).cast("int").alias("step")).agg(F.count("*").alias("n"))
    grid = counts.select("stratum", "rule").distinct().select("stratum", "rule", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    grid = grid.join(counts.withColumnRenamed("stratum", "s"), F.expr("stratum <=> s") & grid.rule.eqNullSafe(counts.rule) & grid.step.eqNullSafe(counts.step), "left").select(
        grid.stratum, grid.rule, grid.step, F.coalesce("n", F.lit(0)).alias("n")
    )
    totals = counts.groupBy("stratum", "rule").agg(F.sum("n").alias("total"))
    strata = F.greatest(F.count_distinct(F.coalesce(F.col("stratum"), F.lit(""))), F.lit(1))
    level = totals.agg((F.lit(error / len(RULES)) / strata).alias("level"))
    down = W.Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    tested = (
        grid.withColumn("rejected", F.sum("n").over(down))
        .join(totals.select(F.col("stratum").alias("s"), F.col("rule").alias("r"), "total"), F.expr("stratum <=> s and rule = r"))
        .crossJoin(F.broadcast(level))  # one row
        .withColumn(
            "passes",
            F.when(F.col("rejected") >= share * F.col("total"), False).otherwise(
                binomial_tail(F.col("rejected"), F.col("total"), share) <= F.col("level")
            ),
        )
        .withColumn("all_pass", F.min("passes").over(down))
    )
    return tested.filter("all_pass").groupBy("stratum", "rule").agg((F.min("step") / steps).alias("cutoff"))


def apply_cutoffs(documents: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Set ``broken_rules``: the names of the rules by which the method rejects a document; other columns stay."""
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rows = documents.drop("broken_rules").select(
        F.struct("*").alias("document"),
        F.col(stratum).alias("of"),
        F.struct(*[value().alias(name) for name, value in RULES.items()]).alias("values"),
    )
    broken = F.array_compact(F.array(*[F.when(F.col("values")[name] >= F.col("cutoffs")[name], F.lit(name)) for name in RULES]))
    return rows.join(by_stratum, F.expr("of <=> stratum"), "left").select("document.*", broken.alias("broken_rules"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of each document, and whether it passes the base rule and the risk-controlled rules."""
    documents = table(spark, tables, "documents").select("doc_id", "lang", text_statistics(F.col("text")).alias("s"))
    documents = stored(documents.select("doc_id", "lang", "s.*"), "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    documents = documents.withColumn("base_failed", failed)
    good = table(spark, tables, "labels").filter("quality = 1").select("doc_id")
    good = documents.filter(~failed).join(good, "doc_id", "left_semi")
    judged = apply_cutoffs(documents, fit_cutoffs(good, "lang"), "lang")
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"),
        "broken_rules",
    )
