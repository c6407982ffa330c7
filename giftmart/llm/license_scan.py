"""License scan: ordered signature rules over whole texts, in built-in Spark expressions.

A text becomes lower-case words with one space between them. A rule's pattern runs only
where the text contains its keyword, so most texts meet no pattern at all. Of overlapping
detections, one that lies within another of the same or a better priority is dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from giftmart.llm.columns import beside_own_columns, with_computed
from giftmart.llm.license_rules import BASE_PHRASES, STEMS, Rule, all_rules

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MARK = "\x01"  # a separator, so no text of words holds it
# How sure a detection of each priority makes the scan.
CONFIDENCE = [1.0, 0.9, 0.7, 0.5]


def spaced_words(text: Column) -> Column:
    """Lower-case words, each with a space before it, and one more at the end.

    Full lower-casing differs from A-Z only in letters beyond ASCII, which stay word characters.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " ")
    return F.concat(F.lit(" "), F.trim(plain), F.lit(" "))


def n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def spans(words: Column, pattern: Column | str) -> Column:
    """First word and end word (exclusive) of every match, in order.

    Matches are marked and the text is split at the marks: every second part is a match.
    """
    bounded = F.concat(F.lit("(?<= )(?:"), F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(")(?= )"))
    parts = F.split(F.regexp_replace(words, bounded, F.lit(f"{MARK}$0{MARK}")), MARK)
    # Between matches every word has one space more around it than within them.
    sizes = F.transform(parts, lambda part, i: n_spaces(part) + F.when(i % 2 == 1, 1).otherwise(-1))
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("match"), F.array().cast("array<struct<first:int,end:int>>").alias("found"))
    return F.aggregate(sizes, start, lambda seen, size: F.struct(
        (seen["at"] + size).alias("at"), (~seen["match"]).alias("match"),
        F.when(seen["match"], F.concat(seen["found"], F.array(F.struct(seen["at"].alias("first"), (seen["at"] + size).alias("end")))))
        .otherwise(seen["found"]).alias("found")), lambda seen: seen["found"])


def labelled_starts(words: Column, phrase: str, label: str) -> Column:
    return F.transform(spans(words, phrase), lambda s: F.struct(s["first"].alias("first"), F.lit(label).alias("label")))


def detections(words: Column, rules: list[Rule]) -> Column:
    """Spans of all rules whose keyword is present, with label and priority."""
    table = F.array(*[F.struct(F.lit(r.keyword).alias("keyword"), F.lit(r.pattern).alias("pattern"),
                               F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority")) for r in rules])
    keywords = F.array(*map(F.lit, sorted({r.keyword for r in rules})))
    present = F.filter(keywords, lambda keyword: F.contains(words, keyword))
    matched = lambda keys: F.filter(table, lambda r: F.array_contains(keys, r["keyword"]) & F.rlike(words, r["pattern"]))
    found = F.transform(F.array(F.when(F.col("_gate"), present)), lambda keys: F.when(F.size(keys) > 0, F.flatten(F.transform(
        matched(keys), lambda r: F.transform(spans(words, r["pattern"]), lambda s: F.struct(
            s["first"].alias("first"), (-s["end"]).alias("minus_end"), r["priority"].alias("priority"), r["label"].alias("label")))))))[0]
    return F.coalesce(found, F.array().cast("array<struct<first:int,minus_end:int,priority:int,label:string>>"))


def surviving(found: Column) -> Column:
    """Labels and best priority of detections that no other one suppresses.

    Sorted by start, longest first, a detection lies within an earlier one exactly if that
    one ends no sooner; so the farthest end per priority is all that has to be remembered.
    """
    start = F.struct(F.array(*[F.lit(0)] * len(CONFIDENCE)).alias("ends"), F.array().cast("array<string>").alias("labels"),
                     F.lit(len(CONFIDENCE)).alias("best"))

    def step(seen: Column, one: Column) -> Column:
        end = -one["minus_end"]
        within = F.array_max(F.slice(seen["ends"], F.lit(1), one["priority"] + 1)) >= end
        ends = F.transform(seen["ends"], lambda e, i: F.when(i == one["priority"], F.greatest(e, end)).otherwise(e))
        return F.when(within, seen).otherwise(F.struct(
            ends.alias("ends"), F.array_union(seen["labels"], F.array(one["label"])).alias("labels"),
            F.least(seen["best"], one["priority"]).alias("best")))

    return F.aggregate(F.sort_array(found), start, step)


@beside_own_columns
def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Find license phrases in documents.

    Adds n_words, n_base (places of base phrases), first_word and last_word (their smallest
    and largest start; null if there are none), base_labels and labels (distinct, sorted,
    comma-joined; base labels are never suppressed) and score, 0 to 1. A null or empty text
    has no words and no labels. Repeated rows are scanned each for itself, an empty table stays empty.
    Columns of the same names are replaced, all others kept.
    """
    words = F.col("_words")
    gate = reduce(Column.__or__, [F.contains(words, F.lit(stem)) for stem in STEMS])
    base = F.when(F.col("_gate") & words.rlike("(?<= )(?:" + "|".join(BASE_PHRASES) + ")(?= )"),
                  F.flatten(F.array(*[labelled_starts(words, phrase, label) for phrase, label in BASE_PHRASES.items()])))
    base_labels = F.coalesce(F.array_distinct(F.col("_base.label")), F.array().cast("array<string>"))
    found = (docs.withColumn("_words", spaced_words(F.col("text")))
             .withColumn("_gate", gate)
             .withColumns({"_base": base, "_found": detections(words, all_rules() if rules is None else rules)})
             .withColumn("_kept", surviving(F.col("_found"))))
    return with_computed(found, {
        "n_words": F.when(words == "  ", 0).otherwise(n_spaces(words) - 1).cast("long"),
        "n_base": F.coalesce(F.size("_base"), F.lit(0)).cast("long"),
        "first_word": F.array_min("_base.first").cast("long"),
        "last_word": F.array_max("_base.first").cast("long"),
        "base_labels": F.array_join(F.sort_array(base_labels), ","),
        "labels": F.array_join(F.sort_array(F.array_union(base_labels, F.col("_kept.labels"))), ","),
        "score": F.greatest(F.coalesce(F.get(F.array(*map(F.lit, CONFIDENCE)), F.col("_kept.best")), F.lit(0.0)),
                            F.when(F.size("_base") > 0, CONFIDENCE[-1]).otherwise(0.0))}) \
        .drop("_words", "_gate", "_base", "_found", "_kept")
