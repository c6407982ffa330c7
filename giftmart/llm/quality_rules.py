"""Quality rules: a table of thresholds compiled into Spark expressions.

Every measure and every rule is a built-in expression over the text, so documents are
judged in the scan itself, with no shuffle and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from giftmart.llm.columns import beside_own_columns, with_computed

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = """the of and to in is it that was for with as be this are on by at from or an have not
der die und das den von zu mit ist des im dem nicht ein eine auf für als auch sich
le la les et des est dans un une du en que qui pour au sur par ne pas avec plus
el los las y del se por con para su al lo como más pero sus""".split()

# Rule, measure, least and largest value of a document that is kept (None: no limit).
THRESHOLDS = [
    ("short_words", "word_chars / n_words", 2.0, None),
    ("long_words", "word_chars / n_words", None, 15.0),
    ("symbols", "n_symbols / n_words", None, 0.1),
    ("stop_words", "n_stop_words / n_words", 0.02, None),
    ("repeated_lines", "n_dup_lines / n_word_lines", None, 0.5),
]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, windows: Column) -> Column:
    """Words in windows of three that the text holds twice or more.

    ``windows`` has a hash per window. Sorted by hash, equal windows are neighbours; their
    places, sorted again, tell how many words each adds to what the one before covers.
    """
    def covered(places: Column) -> Column:
        added = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_places(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: F.coalesce(w["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
                        | F.coalesce(w["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda w: w["i"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long"))
            .otherwise(let(let(ordered, repeated_places), covered)))


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use; all are 0 for a null or empty text."""
    text = F.coalesce("text", F.lit(""))
    words, windows, lines = F.col("_words"), F.col("_windows"), F.col("_lines")
    hashed = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        "n_word_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(words, windows),
    }
    split = (docs.withColumns({"_words": F.array_remove(F.split(text, SPACES), ""),
                               "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))})
             .withColumn("_windows", hashed))
    return (with_computed(split, {name: count.cast("long") for name, count in counts.items()})
            .drop("_words", "_windows", "_lines"))


def failed_rules(thresholds: list[tuple]) -> Column:
    """Names of the rules that a document breaks, from its measures."""
    failed = []
    for name, measure, least, most in thresholds:
        over, under = measure.split(" / ")
        value = F.try_divide(F.col(over), F.col(under))
        outside = F.lit(False)
        if least is not None:
            outside = outside | (value < least)
        if most is not None:
            outside = outside | (value > most)
        failed.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*failed))


@beside_own_columns
def apply_rules(docs: DataFrame, thresholds: list[tuple] | None = None) -> DataFrame:
    """Judge documents: adds the measures, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word
    windows. ``kept`` needs all rules of the table besides. A null or empty text has no
    words and fails. Repeated rows are judged each for itself, an empty table stays empty. Columns of
    the same names are replaced, all others kept.
    """
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return (with_measures(docs)
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats)
            .withColumn("failed_rules", failed_rules(THRESHOLDS if thresholds is None else thresholds))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
