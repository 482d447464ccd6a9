"""Quality rules for texts: measures and a table of thresholds in one projection.

All measures are built-in column expressions, so a scan of the texts is the whole
job: nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a an and are as at be by for from in is it of on or that the this to was what with
auf das dem den der des die ein eine für ist mit nicht sich und von zu
avec dans de des du elle en est et la le les par pas pour que qui sur un une
al con del el en es la las lo los no para por que se su una y
""".split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``least`` <= measure <= ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


# A text without enough words or with mostly repeated phrases fails whatever the others say.
BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_share", most=0.5),
)
RULES = (
    Rule("n_words", most=1_000_000),
    Rule("word_length", least=2, most=15),
    Rule("symbol_share", most=0.05),
    Rule("stop_share", least=0.1),
    Rule("duplicate_line_share", most=0.4),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word phrases that the text has twice or more."""
    phrases = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))

    def places(s: Column) -> Column:
        twin = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(s, lambda x, k: twin(x, k - 1) | twin(x, k + 1)), lambda x: x["i"])

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda x, k: F.coalesce(F.least(F.get(p, k + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        # Equal phrases are neighbours once sorted; most texts have none and skip that.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long"))
                .otherwise(_let(F.sort_array(_let(placed, places)), covered)))
    return _let(phrases, count)


def measures(text: Column) -> Column:
    """A struct of all measures of a text; a null text is measured as empty."""
    text = F.coalesce(text, F.lit(""))
    solid = F.length(text) - F.regexp_count(text, F.lit(SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        stop = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("repeated"),
                        F.size(stop).alias("stop"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct"))

    def shares(m: Column) -> Column:
        words, rows = m["words"], m["lines"]
        share = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
        return F.struct(
            words["n_words"].alias("n_words"), m["chars"].cast("long").alias("word_chars"),
            m["symbols"].cast("long").alias("n_symbols"),
            (rows["n"] - rows["distinct"]).cast("long").alias("n_dup_lines"),
            words["repeated"].alias("n_repeat_words"),
            share(words["repeated"], words["n_words"]).alias("repeat_share"),
            share(m["chars"], words["n_words"]).alias("word_length"),
            share(m["symbols"], m["chars"]).alias("symbol_share"),
            share(words["stop"], words["n_words"]).alias("stop_share"),
            share(rows["n"] - rows["distinct"], rows["n"]).alias("duplicate_line_share"))
    return _let(F.struct(_let(F.array_remove(F.split(text, SPACE), ""), of_words).alias("words"),
                         solid.alias("chars"), F.regexp_count(text, F.lit(SYMBOL)).alias("symbols"), _let(lines, of_lines).alias("lines")), shares)


def broken(rules: tuple[Rule, ...], measured: Column) -> Column:
    """Whether a text breaks any rule of a table."""
    found = F.lit(False)
    for rule in rules:
        if rule.least is not None:
            found |= measured[rule.measure] < rule.least
        if rule.most is not None:
            found |= measured[rule.measure] > rule.most
    return found


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES) -> DataFrame:
    """``docs`` with a struct ``quality``: all measures, ``base_failed`` and ``kept``.

    ``kept`` holds if a text breaks no rule. A null or empty text has no words
    and is not kept. An older column ``quality`` is replaced.
    """
    measured = docs.withColumn("quality", measures(F.col("text")))
    quality = F.col("quality")
    failed = broken(base, quality)
    return measured.withColumn("quality", quality.withField("base_failed", failed)
                               .withField("kept", ~(failed | broken(rules, quality))))
