"""Heuristic quality rules as one Spark projection.

A table of thresholds on word counts, word lengths, symbols, repeated lines,
repeated phrases and stop words is compiled into one projection per document.
All statistics are built-in Spark functions on the row itself: no shuffle, no
join and no user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of the languages that the rules are meant for.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "a",
    "der", "die", "und", "den", "von", "zu", "mit", "ein", "eine",
    "de", "la", "le", "les", "et", "des", "un", "une", "du", "que",
    "el", "los", "en", "una", "por", "para", "del",
)

# Statistic, lowest and highest value that passes (None: no bound).
RULES = (
    ("n_words", 50, 100_000),
    ("mean_word_chars", 2, 20),
    ("symbols_per_word", None, 0.1),
    ("dup_line_ratio", None, 0.3),
    ("repeat_word_ratio", None, 0.5),
    ("n_stop_words", 2, None),
)


def _window_hashes(hashes: Column) -> Column:
    """From the hash of each word: a hash for each three successive words, at the position of the first."""
    windows = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))


def _keys_in_order(windows: Column) -> Column:
    """Each window's hash and position packed into one integer, sorted; null if no window repeats.

    The sort puts equal windows side by side, so a text costs n log n however
    often it repeats itself.
    """
    n = F.size(windows).cast("long")
    room = F.floor(F.lit(1 << 62) / n)
    packed = F.transform(windows, lambda h, i: F.pmod(h, room) * n + i)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(packed))


def _repeated_windows(windows: Column, keys: Column) -> Column:
    """Positions of the windows that equal another one, from the sorted ``keys``."""
    n = F.size(windows).cast("long")

    def same(key: Column, following: Column) -> Column:
        # Keys of equal windows lie less than n apart; the full hashes confirm it.
        return (following - key < n) & (
            F.get(windows, (key % n).cast("int")) == F.get(windows, (following % n).cast("int"))
        )

    repeated = F.filter(
        keys, lambda key, j: same(key, F.get(keys, j + 1)) | ((j > 0) & same(F.get(keys, j - 1), key))
    )
    return F.transform(repeated, lambda key: key % n)


def _words_in(starts: Column) -> Column:
    """Number of different words in the three-word windows that begin at ``starts``; 0 for null."""
    covered = F.array_union(
        F.array_union(starts, F.transform(starts, lambda i: i + 1)), F.transform(starts, lambda i: i + 2)
    )
    return F.coalesce(F.size(covered), F.lit(0))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics that the rules are about to each row; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (``#*$%&|<>``), ``n_lines`` and ``n_dup_lines`` (lines with a word; equal
    to an earlier one), ``n_repeat_words`` (words in three-word windows found
    at least twice, the first time included) and ``n_stop_words``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words, windows, keys, lines = (F.col(c) for c in ("_words", "_windows", "_keys", "_lines"))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    whole_lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""))
        .withColumn("_hashes", hashes)
        .withColumns({"_windows": _window_hashes(F.col("_hashes")), "_lines": whole_lines})
        .withColumn("_keys", _keys_in_order(windows))
        .withColumn("_starts", _repeated_windows(windows, keys))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.translate(body, " \t\n\u000b\f\r", "")).cast("long"),
                "n_symbols": (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long"),
                "n_lines": F.size(lines).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": _words_in(F.col("_starts")).cast("long"),
                "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
            }
        )
        .drop("_words", "_hashes", "_windows", "_lines", "_keys", "_starts")
    )


def _ratio(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def rule_projection(rules=RULES) -> Column:
    """The names of the rules that a row of :func:`text_statistics` breaks, as one array expression."""
    derived = {
        "mean_word_chars": _ratio("word_chars", "n_words"),
        "symbols_per_word": _ratio("n_symbols", "n_words"),
        "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
        "repeat_word_ratio": _ratio("n_repeat_words", "n_words"),
    }
    broken = []
    for name, low, high in rules:
        value = derived.get(name, F.col(name))
        outside = F.lit(False)
        if low is not None:
            outside = outside | (value < low)
        if high is not None:
            outside = outside | (value > high)
        broken.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*broken))


def apply_rules(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """Add the text statistics, ``broken_rules`` and ``kept`` (no rule broken) to each document.

    Null and empty texts have no words and break the rules with a lower
    bound. Each row is judged on its own text, so repeated rows get equal
    verdicts and an empty table gives no rows.
    """
    stats = text_statistics(docs, text).withColumn("broken_rules", rule_projection(rules))
    return stats.withColumn("kept", F.size("broken_rules") == 0)
