"""Rearrange texts so that a model learns to fill in their middle.

A text is cut in two places into prefix, middle and suffix, and the middle moves to
the end, each part behind its mark. The cuts come from a hash of the document's id,
so a run over the same documents gives the same examples. Some texts stay plain, as
do empty ones and those that hold a mark, since they could not be put together again.

Cuts are made after so many units. A unit is one code point, or whatever a pattern
matches from left to right, such as a word. A text is read in blocks of fixed size,
whose units and code points a Fenwick tree sums up; a descent through the tree leads
to the block of a cut, and only that block is read again for the exact place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 4096
# Of a hundred texts, so many are rearranged; of a hundred of those, so many begin with the suffix.
REARRANGED = 90
SUFFIX_FIRST = 20


class BlockTree:
    """Units and code points of a text's blocks, summed in a Fenwick tree."""

    def __init__(self, text: str, unit: re.Pattern | None = None):
        self.text, self.unit = text, unit
        # A unit counts in the block in which it ends; the next one is sought from there.
        self.resume = range(0, len(text), BLOCK)
        units = [min(BLOCK, len(text) - at) for at in self.resume]
        if unit:
            units, self.resume, end = [0] * len(units), list(self.resume), 0
            block = 0
            for match in unit.finditer(text):
                if match.end() == match.start():
                    continue
                while match.end() > (block + 1) * BLOCK:
                    block += 1
                    self.resume[block] = end
                units[block] += 1
                end = match.end()
        self.n_units = sum(units)
        self.sums = [0, *units]
        for k in range(1, len(self.sums)):
            above = k + (k & -k)
            if above < len(self.sums):
                self.sums[above] += self.sums[k]

    def cut_after(self, units: int) -> int:
        """The code points up to the end of the given number of units."""
        if units <= 0:
            return 0
        block, left = 0, units
        step = 1 << (len(self.sums).bit_length() - 1)
        while step:
            if block + step < len(self.sums) and self.sums[block + step] < left:
                block += step
                left -= self.sums[block]
            step >>= 1
        if not self.unit:
            return self.resume[block] + left
        for match in self.unit.finditer(self.text, self.resume[block]):
            left -= match.end() > match.start()
            if not left:
                return match.end()
        raise ValueError(f"the text has fewer than {units} units")


def find_cuts(text: str, one: int, other: int, unit: re.Pattern | None) -> tuple[int, int, int]:
    """The units of a text and its two cuts, in code points."""
    tree = BlockTree(text, unit)
    few, many = sorted((one % (tree.n_units + 1), other % (tree.n_units + 1)))
    return tree.n_units, tree.cut_after(few), tree.cut_after(many)


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearrange(docs: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """``docs`` with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``; a
    plain text has no lengths. ``unit`` is a Python pattern for units longer than a code
    point; what lies between two units goes with the later one. ``docs`` needs ``doc_id``
    and ``text``. A null text counts as an empty one, a null id as an id of its own;
    repeated rows give equal results. Columns named like the new ones are replaced, all
    others stay.
    """
    @F.pandas_udf("n long, first int, second int")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pattern = re.compile(unit) if unit else None
        for texts, one, other in batches:
            yield pd.DataFrame([find_cuts(*row, pattern) for row in zip(texts, one, other)], columns=["n", "first", "second"])

    text = F.coalesce("text", F.lit(""))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    plain = (text == "") | text.rlike(f"{PREFIX}|{SUFFIX}|{MIDDLE}") | (drawn[2] % 100 >= REARRANGED)
    form = F.when(plain, "plain").when(drawn[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")

    new = ["n", "form", "prefix_chars", "middle_chars", "output"]
    cut = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"), form.alias("form"), cuts(text, drawn[0], drawn[1]).alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.char_length("text"))
    return cut.select(
        *(F.col("row").getField(c).alias(c) for c in docs.columns if c not in new), F.col("cut.n").alias("n"), "form",
        F.when(F.col("form") != "plain", first).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))
