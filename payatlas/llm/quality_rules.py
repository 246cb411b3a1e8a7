"""Heuristic quality rules over whole texts, as one Spark projection.

A table of thresholds says which length, symbol, stop-word and line ratios a
document may have.  The table is compiled into a single Boolean expression
over measures that Spark's own functions compute, so no Python runs.

Null and empty texts have no words; they fail.  Texts in languages without a
stop-word list, and short ones, are not held to the stop-word rule.  Rows are judged one by
one, so repeated rows get the same verdict, and columns beside ``text`` and
``lang`` pass through whatever their names.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.llm.common import documents

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Shorter texts may lack stop words by chance.
MIN_WORDS_FOR_STOP_WORDS = 30

STOP_WORDS = {
    "en": "a an and are as at be by for from in is it of on or that the this to was with",
    "de": "als auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "es": "con de del el en es la las los no para por que se su un una y",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
}


class Rule(NamedTuple):
    """A measure and the range it must lie in; None leaves a side open."""
    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_length", 2.0, 20.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_line_share", None, 0.5),
)


def passes(rules: tuple[Rule, ...]) -> Column:
    """The rule table as one expression; a measure without a value passes."""
    bounds = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    bounds += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(Column.__and__, [F.coalesce(b, F.lit(True)) for b in bounds], F.lit(True))


def _five_word_keys() -> Column:
    """A hash of every five consecutive words, in order."""
    return F.when(F.size("words") >= 5, F.transform(
        F.slice("words", 1, F.size("words") - 4),
        lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, 5)))))


def _covered_words(starts: Column) -> Column:
    """Words that five-word windows at these sorted places cover together."""
    steps = F.zip_with(starts, F.slice(starts, 2, F.size(starts)),
                       lambda at, following: F.coalesce(F.least(following - at, F.lit(5)), F.lit(5)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Each row of ``docs`` as column ``row``, with its measures and verdict."""
    languages = {k: v.split() for k, v in STOP_WORDS.items()}
    stop_words = sorted({w for words in languages.values() for w in words})
    text, is_line = F.coalesce("text", F.lit("")), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    split = docs.select(
        F.struct("*").alias("row"), text.alias("text"), F.col("lang").alias("lang"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.filter(F.split(text, "\n"), is_line).alias("lines"))
    counted = split.select(
        "row", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(stop_words))).alias("n_stop_words"),
        _five_word_keys().alias("keys"))
    # Few texts repeat a window: only theirs are sorted to find the places.
    ordered = counted.withColumn("keys", F.when(
        F.size(F.array_distinct("keys")) < F.size("keys"),
        F.sort_array(F.transform("keys", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))))
    same = lambda x, i: F.get("keys", i)["key"] == x["key"]
    repeated = F.transform(
        F.filter("keys", lambda x, i: F.coalesce(same(x, i + 1), F.lit(False))
                 | F.coalesce((i > 0) & same(x, i - 1), F.lit(False))), lambda x: x["at"])
    measured = ordered.withColumn("starts", F.sort_array(repeated)).select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(_covered_words(F.col("starts")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.try_divide("word_chars", "n_words").alias("mean_word_length"),
        F.try_divide("n_symbols", "n_words").alias("symbols_per_word"),
        F.when(F.col("lang").isin(list(languages)) & (F.col("n_words") >= MIN_WORDS_FOR_STOP_WORDS),
               F.try_divide("n_stop_words", "n_words")).alias("stop_word_share"),
        F.try_divide("n_dup_lines", "n_lines").alias("repeated_line_share"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    A filter would be pushed below the projections and repeat their work for
    every word, so the rows that pass are unpacked instead.
    """
    return judge(docs, rules).select(F.inline(F.when(F.col("kept"), F.array("row"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(documents(spark, folder)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "mean_word_length", "symbols_per_word", "stop_word_share", "repeated_line_share")
