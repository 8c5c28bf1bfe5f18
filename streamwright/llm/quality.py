"""Quality rules applied as a short-circuit cascade.

Every rule is a condition that rejects a text.  A document is rejected as soon
as one rule applies, so the order of the rules changes the work, never the
result: the rules' costs and rejection rates are measured on a sample, and
those that reject most per second come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwright.llm.groups import store
from streamwright.llm.text import BREAKS, count_of, let, repeated_words, words
from streamwright.session import new_work_dir

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 10
SAMPLE_ROWS = 2000  # to measure the rules only; every document is judged


def _written(text: Column) -> Column:
    """Characters of the text that are not white space."""
    return F.length(F.translate(text, BREAKS + " ", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    filled = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, BREAKS + " ", "")) > 0)
    return let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _stutters(text: Column) -> Column:
    """Over 3 in 10 words repeat the word before them."""
    again = lambda x: F.size(F.filter(x, lambda w, i: F.coalesce(F.get(x, i - 1) == w, F.lit(False))))
    return let(words(text), lambda x: 10 * again(x) > 3 * F.size(x))


BASE_RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda text: F.size(words(text)) < MIN_WORDS,
    "repeated_passages": lambda text: let(words(text), lambda x: 100 * repeated_words(x) > 20 * F.size(x)),
}
RULES: dict[str, Callable[[Column], Column]] = {
    # markup, tables and symbol noise: over one symbol in 10 words
    "symbols": lambda text: 10 * count_of(text, SYMBOLS) > F.size(words(text)),
    # over 3 in 10 written characters are capitals
    "capitals": lambda text: 10 * count_of(text, CAPITALS) > 3 * _written(text),
    "stutter": _stutters,
    # over half of the lines repeat an earlier one
    "repeated_lines": lambda text: 2 * duplicate_lines(text) > F.size(F.split(text, "\n", -1)),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Column], Column]], text_col: str) -> list[str]:
    """Names of ``rules`` by documents rejected per second, measured on a sample."""
    spark, rows = docs.sparkSession, docs.count()
    if not rows:
        return list(rules)
    sample = store(docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
                   .sample(min(1.0, SAMPLE_ROWS / rows), seed=1), f"{new_work_dir(spark, 'quality')}/sample")
    worth = {}
    for name, rule in rules.items():
        query = sample.agg(F.count_if(rule(F.col("text"))))
        query.first()  # compiles the rule
        began = time.perf_counter()
        rejected = query.first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def cascade(text: Column, rules: dict[str, Callable[[Column], Column]], order: list[str]) -> Column:
    """Whether no rule rejects ``text``; later rules are not computed once one does."""
    return reduce(lambda rest, name: F.when(rules[name](text), False).otherwise(rest), reversed(order), F.lit(True))


def accepted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with the same columns.

    A null text counts as empty and is rejected for having few words.
    """
    rules = BASE_RULES | RULES
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.where(cascade(text, rules, order_rules(docs, rules, text_col)))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every row.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words, or
    too many in repeated passages) and ``kept`` (no rule rejects the text).  A
    null text counts as empty; ids may be null or repeat; other columns are
    not read.
    """
    order = order_rules(docs, RULES, text_col)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counts = let(words(text), lambda x: F.struct(F.size(x).cast("long").alias("n_words"), repeated_words(x).alias("n_repeat_words")))
    counted = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), counts.alias("counts"))
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > 20 * n)
    return counted.select("doc_id", n.alias("n_words"), _written(F.col("text")).alias("word_chars"),
                          count_of(F.col("text"), SYMBOLS).alias("n_symbols"), duplicate_lines(F.col("text")).alias("n_dup_lines"),
                          repeated.alias("n_repeat_words"), failed.alias("base_failed"),
                          F.when(failed, False).otherwise(cascade(F.col("text"), RULES, order)).alias("kept"))
