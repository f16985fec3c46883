"""Fill-in-the-middle training examples from plain texts.

A text is cut in three, and the pieces are put in another order with a mark
before each, so that a model learns to write the middle from both sides. One
match of ``(unit)*`` over the whole text keeps the end of every unit; the
number of units and both cuts are read from that list. Everything else (the
draws, the form, the assembly and the way back) is Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedroute.session import ship_package

# Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

# Any one character, line ends included.
CHARACTER = "."


@lru_cache(maxsize=8)
def _repeated(unit: str) -> regex.Pattern:
    return regex.compile(f"({unit})*", regex.DOTALL)


def unit_ends(text: str, unit: str = CHARACTER) -> list[int]:
    """Where each unit of ``text`` ends; fails if units do not cover the whole text."""
    match = _repeated(unit).fullmatch(text)
    if match is None:
        raise ValueError(f"text is not a series of {unit!r}: {text[:60]!r}")
    return match.ends(1)


def _draw(digest: Column, number: int) -> Column:
    """The given one of the first 8-digit groups of a hexadecimal digest, as an unsigned integer."""
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    rate: int = 90,
    suffix_first: int = 20,
    seed: int = 1,
    unit: str = CHARACTER,
    marks: tuple[str, str, str] = MARKS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    Both cuts fall between two of the text's ``n`` units (or at an end), each
    place being as likely as the others. ``rate`` % of the texts are put in
    another order: ``suffix_first`` % of those as suffix, prefix, middle (form
    ``spm``), the others as prefix, suffix, middle (``psm``). The rest stay
    ``plain``, and so do empty texts and texts that hold one of the ``marks``;
    they have no lengths. The draws depend only on ``seed`` and the id, so a
    rerun agrees.

    ``unit`` is a regular expression for the smallest piece that is never cut;
    units have to cover every text. Null texts count as empty. A row without an
    id stays plain; rows with equal ids share their draws. An empty table gives
    no rows, and other columns play no part.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n long, first long, second long")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, other in batches:
            rows = []
            for value, a, b in zip(texts, one.to_numpy(), other.to_numpy()):
                ends = unit_ends(value, unit)
                n = len(ends)
                first, second = sorted((int(a % (n + 1)), int(b % (n + 1))))
                rows.append((n, ends[first - 1] if first else 0, ends[second - 1] if second else 0))
            yield pd.DataFrame(rows, columns=["n", "first", "second"], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    value = F.coalesce(F.col(text), F.lit(""))
    zero = F.lit(0).cast("long")
    rows = docs.select(F.col(doc_id).alias("id"), value.alias("text"), digest.alias("digest"))
    one, other = (F.coalesce(_draw(F.col("digest"), i), zero) for i in range(2))
    rows = rows.select("id", "text", "digest", cuts("text", one, other).alias("cut"))
    marked = F.lit(False)
    for mark in marks:
        marked |= F.contains("text", F.lit(mark))
    plain = F.col("digest").isNull() | (F.col("text") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_draw(F.col("digest"), 3) % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(marks[0]), F.substring("text", F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(marks[2]), F.substring("text", (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(marks[1]), F.substring("text", (second + 1).cast("int"), F.length("text")))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
    )
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        F.col("id").alias("doc_id"),
        F.col("cut.n").alias("n"),
        "form",
        F.when(cut, first).alias("prefix_chars"),
        F.when(cut, second - first).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(output: Column | str, form: Column | str, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an ``output`` of the given ``form`` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    pieces = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    first, second, middle = (F.get(pieces, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(first, middle, second))
        .otherwise(F.concat(second, middle, first))
    )
