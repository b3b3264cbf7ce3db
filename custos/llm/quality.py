"""Quality rules: clean each text line by line, then reject texts that were mostly dirt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words.
BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
#: Notices that pages repeat around their text.
BOILERPLATE = r"(?i)\b(all rights reserved|copyright (\(c\)|©|\d{4})|licensed under|released under the .{1,40} licen[cs]e|under the .{1,60} licen[cs]e|terms of (use|service)|privacy policy|(accept|use[sd]?|our) cookies|cookie (policy|settings)|enable javascript|subscribe to our newsletter)\b"
#: Marks that stand between the entries of a menu.
MENU_MARKS = r"(?<![^\x20\x09-\x0D])[|›»>•·/](?![^\x20\x09-\x0D])"
#: Marks of any script that end a sentence or separate its parts: other punctuation, without what stands in or at single words.
SENTENCE_MARKS = r"""[\p{Po}&&[^"#%&'*/@\\§¶·•†‡]]"""


def _words(text: Column) -> Column:
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")


def repeated_words(words: Column, width: int = 8) -> Column:
    """Words within runs of ``width`` words that a text has twice or more, each counted once.

    Runs are compared by their 64-bit hashes. They are sorted only in texts that
    repeat any, so the cost of a long text doesn't grow with its square.
    """
    # Each step gets the one before as the variable of a function, so that it is computed once for each text.
    once = lambda value, then: F.element_at(F.transform(F.array(value), then), 1)
    runs = once(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.transform(F.sequence(F.lit(1), F.size(hashes) - (width - 1)), lambda i: F.xxhash64(F.slice(hashes, i, width))))

    def covered(sorted_runs: Column) -> Column:
        same = lambda x, i: (x["run"] == F.get(sorted_runs, i - 1)["run"]) | F.coalesce(x["run"] == F.get(sorted_runs, i + 1)["run"], F.lit(False))
        starts = F.array_sort(F.transform(F.filter(sorted_runs, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))
        step = lambda total, at: F.struct((total["n"] + F.least(F.lit(width), at - total["last"])).alias("n"), at.alias("last"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")), step, lambda total: total["n"])

    def counted(found: Column) -> Column:
        pairs = F.transform(found, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(once(F.array_sort(pairs), covered))

    return F.when(F.size(words) <= width, 0).otherwise(once(runs, counted)).cast("long")


def line_fails(line: Column) -> Column:
    """Whether a line is a menu, a notice, or no prose by its punctuation.

    A menu has a mark between words for every four of them, and three at least.
    Notices are short: a longer line that speaks of licences may be about them.
    Punctuation fails if one character in twelve is a symbol, if one word in three
    is followed by two exclamation marks, or if a line of over 40 words has no
    mark at all that ends a sentence or separates its parts.
    """
    # Counting is slower than finding, so each count comes after a search that seldom succeeds.
    n = F.regexp_count(line, F.lit(f"[^{BLANKS}]+"))
    marks = F.regexp_count(line, F.lit(MENU_MARKS))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    return (
        (F.rlike(line, F.lit(r"[|›»>•·/]")) & (marks >= 3) & (4 * marks >= n))
        | ((F.length(line) < 200) & F.rlike(line, F.lit(BOILERPLATE)))
        | (F.rlike(line, F.lit(f"[{SYMBOLS}]")) & (12 * symbols > F.length(line)))
        | (F.contains(line, F.lit("!!")) & (3 * F.regexp_count(line, F.lit("!!")) > n))
        | (~F.rlike(line, F.lit(SENTENCE_MARKS)) & (n > 40))
    )


def clean_lines(text: Column) -> Column:
    """The text without the lines that fail; null stays null."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line_fails(line)), "\n")


def quality(docs: DataFrame, text: str = "text", least_words: int = 20, most_repeated: int = 30, least_left: int = 50) -> DataFrame:
    """``docs`` with their measures, the text's clean lines and the verdict ``kept``.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` percent of
    them in repeated runs. ``kept``: not that, and at least ``least_left`` percent of
    the characters are in lines that pass. Null and empty texts have 0 for all
    measures and fail. Rows are judged alone, so ties and repeated rows need no
    rule. New columns replace those of the same name; all others stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(f"[^{BLANKS}]")))
    words = docs.withColumns({"_words": _words(whole), "_lines": lines, "clean_text": clean_lines(F.col(text))})
    measured = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
    })
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = 100 * F.length(F.coalesce("clean_text", F.lit(""))) >= least_left * F.length(whole)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left).drop("_words", "_lines")
