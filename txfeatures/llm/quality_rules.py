"""Quality rules: a threshold table compiled into one projection over the text.

The measures of a text (length, symbols, stop words, lines, repeats) and the
verdict of every rule are plain Spark expressions, so a scan, one projection
and no shuffle decide all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.jobs.common import raw_table
from txfeatures.llm.expressions import SPACE_CLASS, WORD_CLASS, array_sum, bind, words

SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of the corpus languages (English, German, French, Spanish).
STOP_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was were which with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "avec dans de des du elle est et il la le les pas pour qui que sur un une "
    "con del el en es las lo los más no para por se su un una y"
)


class Rule(NamedTuple):
    """A text passes when ``low <= numerator / denominator <= high`` (an open end is None).

    A zero denominator counts as one.
    """

    name: str
    numerator: str
    denominator: str | None
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.2),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.03, None),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", None, 0.5),
)


def repeated_trigram_words(tokens: Column) -> Column:
    """How many words lie in a 3-word window found twice or more (first occurrence included).

    Windows are sorted by a 64-bit hash, so equal ones become neighbours; the words that
    the repeated windows cover are then counted from their sorted positions.
    """
    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("p"))))

    def repeated(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        hits = F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(hits, lambda x: x["p"]))

    def covered(p: Column) -> Column:
        return array_sum(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))).cast("long")))

    return bind(bind(bind(tokens, windows), repeated), covered)


def text_measures(text: Column, stop_words: Sequence[str]) -> Column:
    """A struct of the counts that rules refer to; a null text counts as empty."""
    body = F.coalesce(text, F.lit(""))
    long = lambda c, name: c.cast("long").alias(name)

    def of_lines(lines: Column) -> Column:
        return F.struct(long(F.size(lines), "n_lines"),
                        long(F.size(lines) - F.size(F.array_distinct(lines)), "n_dup_lines"))

    def of_words(w: Column) -> Column:
        return F.struct(
            long(F.size(w), "n_words"),
            long(F.length(F.regexp_replace(body, f"{SPACE_CLASS}+", "")), "word_chars"),
            long(F.length(body) - F.length(F.regexp_replace(body, f"{SYMBOLS}+", "")), "n_symbols"),
            long(F.size(F.filter(w, lambda x: x.isin(*stop_words))), "n_stop_words"),
            repeated_trigram_words(w).alias("n_repeat_words"),
            bind(F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD_CLASS)), of_lines).alias("lines"))

    return bind(words(text), of_words)


def compile_rules(measures: dict[str, Column], rules: Sequence[Rule]) -> Column:
    """The names of the rules that a text breaks, as one array expression."""
    def broken(rule: Rule) -> Column:
        value = measures[rule.numerator].cast("double")
        if rule.denominator:
            value = value / F.greatest(measures[rule.denominator], F.lit(1))
        low = value < rule.low if rule.low is not None else F.lit(False)
        high = value > rule.high if rule.high is not None else F.lit(False)
        return F.when(low | high, F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = tuple(STOP_WORDS.split()),
                  min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per input row: its id, measures, base verdict, broken rules and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated 3-word windows. Null and empty texts
    have zero counts and fail. Repeated rows give repeated results; other input columns are
    ignored, whatever their names; an empty table gives an empty result.
    """
    m = docs.select(F.col(id_col), text_measures(F.col(text_col), stop_words).alias("m"))
    flat = m.select(id_col, "m.n_words", "m.word_chars", "m.n_symbols", "m.lines.n_dup_lines", "m.n_repeat_words",
                    "m.n_stop_words", "m.lines.n_lines")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measures = {c: F.col(c) for c in flat.columns if c != id_col}
    return (flat.withColumns({"base_failed": failed, "broken_rules": compile_rules(measures, rules)})
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"),
                    "broken_rules", "n_stop_words", "n_lines"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return score_quality(raw_table(spark, base_dir, "documents"))
