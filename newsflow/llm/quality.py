"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule rejects documents whose measure exceeds a cutoff. Candidate cutoffs are fixed beforehand and
tested on labelled documents, per stratum (language), from the mildest to the strictest: a cutoff is certified
if an exact binomial test refutes, at the error level left after correction for all strata and rules, that it
rejects more than its share of ``risk`` (the rules share it equally) of the good documents. Testing in a fixed order stops at the first failure, so the
number of cutoffs costs nothing. Among certified cutoffs, the one that removes most bad documents for the good
ones it loses is used; a stratum with too few labels keeps everything.

Everything runs as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.stage import stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Cutoffs per measure, from the mildest to the strictest.
CUTOFFS = {
    "symbols_per_word": [2.0, 1.5, 1.0, 0.75, 0.5, 0.35, 0.25, 0.15, 0.1],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_words": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
}
RISK = 0.02  # of the good documents of a stratum that all rules together may reject
ERROR = 0.05  # chance that any certified cutoff breaks that promise
GOOD_WEIGHT = 5  # bad documents that a cutoff must remove for each good one
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in 3-word windows that occur twice or more in the text) and
    n_lines (lines with a word) in place of the text. A null text has none of these."""
    whole = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in (*MEASURES, "n_lines", text)]
    out = docs.select(
        *kept,
        F.char_length(without(whole, BLANKS)).cast("long").alias("word_chars"),
        (F.char_length(whole) - F.char_length(without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
        F.filter(F.split(whole, "\n"), lambda x: without(x, BLANKS) != "").alias("_lines"),
        F.filter(F.split(whole, r"[ \t-\r]+"), lambda w: w != "").alias("_words"))
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    out = out.select(
        *kept, "word_chars", "n_symbols", F.size("_words").cast("long").alias("n_words"), F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), windows.alias("_windows"))
    # only texts that repeat a window sort their windows together with their places
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda w, i: F.coalesce(w["h"] == F.get("_sorted", i + 1)["h"], F.lit(False)) | (
        (i > 0) & (w["h"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["h"])))
    out = out.withColumn("_places", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("_sorted", "_windows")
    # each place adds the words that the next one does not cover
    covered = F.aggregate(
        "_places", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_places")


def base_failed() -> Column:
    """Too short to judge, or mostly repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rule_values() -> dict[str, Column]:
    return {
        "symbols_per_word": F.col("n_symbols") / F.greatest("n_words", F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }


def log_factorial(n: Column) -> Column:
    """ln n!: a sum up to 30, Stirling's series beyond (exact to twelve digits)."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * 3.141592653589793 * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5)))
    few = F.aggregate(F.sequence(F.lit(1), F.least(x, F.lit(30)).cast("int")), F.lit(0.0), lambda a, i: a + F.log(i.cast("double")))
    return F.when(n <= 30, few).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float, terms: int = 2000) -> Column:
    """P(X <= k) for X binomial(n, p) and k below the mean, else 1. The terms fall from k down; what lies beyond
    ``terms`` of them is bounded by a geometric series, so the result is never too small."""
    q = (1 - p) / p
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    total = F.aggregate(
        F.sequence(F.lit(0), F.least(k, F.lit(terms)).cast("int")), F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct((a["sum"] + a["term"]).alias("sum"), (a["term"] * (k - i) / (n - k + i + 1) * q).alias("term")))
    ratio = k / (n - k + 1) * q
    rest = F.when(k > terms, total["term"] / (1 - ratio)).otherwise(0.0)
    return F.when(k < n * p, F.least(F.lit(1.0), first * (total["sum"] + rest))).otherwise(1.0)


def choose_cutoffs(labelled: DataFrame, cutoffs: dict[str, list[float]] = CUTOFFS, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The cutoff of each stratum and rule that has a certified one: stratum, rule, cutoff, and the good and bad
    documents that it rejects. ``labelled`` has stratum, good (boolean) and a column for each rule."""
    tests = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), sum((F.col(rule) > c).cast("int") for c in steps).alias("passed"))
        for rule, steps in cutoffs.items()]))
    counts = labelled.select("stratum", "good", tests.alias("t")).groupBy("stratum", "t.rule", "t.passed").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    steps = F.create_map(*[x for rule, s in cutoffs.items() for x in (F.lit(rule), F.array(*map(F.lit, s)))])
    # a document that exceeds j cutoffs exceeds the j strictest; step i (from 1, the mildest) rejects those with
    # at least size - i + 1
    table = counts.groupBy("stratum", "rule").agg(
        F.sum("good").alias("n"), F.collect_list(F.struct("passed", "good", "bad")).alias("cells"),
    ).withColumn("steps", steps[F.col("rule")]).select("stratum", "rule", "n", "cells", F.posexplode("steps").alias("i", "cutoff"), "steps")
    beyond = F.filter("cells", lambda c: c["passed"] >= F.size("steps") - F.col("i"))
    total = lambda name: F.aggregate(beyond, F.lit(0).cast("long"), lambda a, c: a + c[name])
    table = table.select("stratum", "rule", "i", "cutoff", "n", total("good").alias("good"), total("bad").alias("bad"))
    strata = labelled.agg(F.count_distinct("stratum")).first()[0]
    level = error / (max(1, strata) * len(cutoffs))
    order = Window.partitionBy("stratum", "rule").orderBy("i")
    certified = table.withColumn("holds", F.min(binomial_tail(F.col("good"), F.col("n"), risk / len(cutoffs)) <= level).over(order))
    gain = F.col("bad") - GOOD_WEIGHT * F.col("good")
    return certified.filter("holds").groupBy("stratum", "rule").agg(F.max_by(
        F.struct("cutoff", "good", "bad"), F.struct(gain, -F.col("i"))).alias("best")).select("stratum", "rule", "best.*").filter(
            F.col("bad") > GOOD_WEIGHT * F.col("good"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` without text, with the measures, base_failed, rejected_by (rules whose cutoff the document
    exceeds) and kept.

    ``labels`` has doc_id and quality (1: good, 0: bad); null and other labels are left out, and a document with
    several counts as good if one says so. Documents without a stratum share one. Empty texts fail."""
    own = [*MEASURES, "n_lines", "base_failed", "rejected_by", "kept", "_stratum"]
    table = docs.drop(*own).withColumn("_stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
    table = stored(measure(table).withColumn("base_failed", base_failed()), "quality-measures")
    values = rule_values()
    known = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = table.filter("not base_failed").select("doc_id", F.col("_stratum").alias("stratum"), *[v.alias(k) for k, v in values.items()]).join(
        known, "doc_id").withColumn("good", F.col("quality") == 1)
    chosen = choose_cutoffs(labelled).groupBy(F.col("stratum").alias("_stratum")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    exceeded = [F.when(v > F.col("_cutoffs")[k], k) for k, v in values.items()]
    return (table.join(chosen, "_stratum", "left").withColumn("rejected_by", F.array_compact(F.array(*exceeded)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0)).drop("_stratum", "_cutoffs"))
