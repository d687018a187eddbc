"""Line-first quality rules, in DataFrame expressions only.

Every line of a document is judged on its own: navigation bars, symbol noise, shouting,
word loops, boilerplate notices and long runs without any sentence mark fail. Failed lines
are removed, and a document that loses too much of its text that way is rejected. Two
rules look at the whole text: it needs a minimum of words, and not too many of them may
stand in repeated three-word windows.

A null or empty text has no words and is rejected; its cleaned text is empty. Repeated rows
are judged alike. Input rows travel in a struct column of their own, so extra columns may
have any name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.expressions import SPACE_CLASS, bind, words
from landfall.sources.tables import read_table

#: A line that matches one of these fails.
LINE_RULES = {
    "navigation": r"^(?:[^|»›•\n]*[|»›•]){3}",
    "symbol_noise": r"(?:[#*$%&<>~^=_]{3}[^#*$%&<>~^=_]*){3}",
    "shouting": r"(?:!!+[^!]*){3}",
    "word_loop": r"(?:^|\s)(\S+)(?:\s\1){3}(?:\s|$)",
    "boilerplate": r"(?i)^.{0,80}(?:all rights reserved|cookie policy|terms of (?:use|service)|privacy policy|subscribe to our|click here|(?:licensed|released) under|is licensed under).{0,80}$",
    "no_sentence": r"^(?:[^\s.!?;:…。]+\s+){12}[^.!?;:…。]*$",
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_share: float = 0.4
    repeat_window: int = 3


def _upper(value: Column) -> Column:
    return F.shiftright(value, 32)


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words stand in a window of `width` words that the text holds at least twice.

    Windows are sorted by a 32-bit hash packed with their position. Only neighbours that
    agree there are compared by a 64-bit hash as well, so texts without repeats cost one
    sort of plain numbers.
    """

    def window(position: Column, over: Column, hashed) -> Column:
        return hashed(*[F.get(over, position + offset) for offset in range(width)])

    def neighbours(keys: Column, same) -> Column:
        return F.filter(keys, lambda x, i: F.coalesce(same(F.get(keys, i + 1), x), F.lit(False))
                        | F.coalesce(F.when(i > 0, same(F.get(keys, i - 1), x)), F.lit(False)))

    def covered(starts: Column) -> Column:
        gains = F.transform(starts, lambda p, i: F.when(i == 0, F.lit(width)).otherwise(
            F.least(F.lit(width), p - F.get(starts, i - 1))))
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def count(over: Column) -> Column:
        first_words = F.slice(over, F.lit(1), F.greatest(F.size(over) - (width - 1), F.lit(0)))
        packed = F.sort_array(F.transform(first_words, lambda _, i: F.shiftleft(
            window(i, over, F.hash).cast("long"), 32).bitwiseOR(i.cast("long"))))
        return bind(packed, lambda keys: bind(
            neighbours(keys, lambda a, b: _upper(a) == _upper(b)), lambda suspects: bind(
                F.sort_array(F.transform(suspects, lambda x: bind(
                    x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"),
                    lambda i: F.struct(window(i, over, F.xxhash64).alias("key"), i.alias("at"))))),
                lambda exact: bind(
                    F.sort_array(F.transform(neighbours(exact, lambda a, b: a["key"] == b["key"]), lambda x: x["at"])),
                    covered))))

    return bind(tokens, count).cast("long")


def line_passes(line: Column) -> Column:
    """False for a line that a rule fails; blank lines pass."""
    failed = F.lit(False)
    for pattern in LINE_RULES.values():
        failed = failed | line.rlike(pattern)
    return ~failed


def measure(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Each input row as `document`, beside `quality`: counts, verdicts and the cleaned text."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    staged = documents.select(F.struct("*").alias("document")).withColumn("quality", F.struct(
        words(text).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bind(F.filter(lines, lambda x: x.rlike(f"[^{SPACE_CLASS[1:-1]}]")),
             lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
    ))
    quality = F.col("quality")
    counted = staged.withColumn("quality", F.struct(
        F.size(quality["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(quality["words"], "")).cast("long").alias("word_chars"),
        quality["n_symbols"].alias("n_symbols"),
        quality["n_dup_lines"].alias("n_dup_lines"),
        repeated_window_words(quality["words"], rules.repeat_window).alias("n_repeat_words"),
        quality["clean_text"].alias("clean_text"),
    ))
    base_failed = (quality["n_words"] < rules.min_words) | (
        100 * quality["n_repeat_words"] > rules.max_repeated_percent * quality["n_words"])
    lost = 1 - F.length(quality["clean_text"]) / F.greatest(F.length(text), F.lit(1))
    return counted.withColumn("quality", F.struct(
        "quality.*", base_failed.alias("base_failed"),
        (~base_failed & (lost <= rules.max_lost_share)).alias("kept")))


def clean(documents: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The accepted documents, without their failed lines; same columns as the input."""
    kept = measure(documents, rules).filter("quality.kept")
    return kept.select(F.col("document").withField("text", F.col("quality.clean_text")).alias("document")).select("document.*")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    measured = measure(read_table(spark, folder, "documents").select("doc_id", "text"))
    return measured.select("document.doc_id", *[f"quality.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])
