"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, also where ``then`` uses it in a lambda."""
    return F.transform(F.array(value), then)[0]


def whole_row(df: DataFrame) -> Column:
    """All columns of a row in one struct, so that their names cannot clash with others."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def count_words(text: Column) -> Column:
    """Words of a text, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
