"""Text helpers; all but :func:`loose_title` stay inside Spark's built-in expressions."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def simple_lower(text: Column | str) -> Column:
    """Unicode *simple* lower case: each code point mapped on its own.

    Spark's ``lower`` applies the full, context-sensitive mapping (a final
    capital sigma becomes a final small sigma, capital I with dot above
    becomes two code points).  Lower-casing character by character removes
    the context, and the one unconditional multi-character mapping is
    replaced first by its simple form.
    """
    t = F.col(text) if isinstance(text, str) else text
    per_char = F.array_join(F.transform(F.split(F.replace(t, F.lit("İ"), F.lit("i")), ""), lambda c: F.lower(c)), "")
    # Only these two capitals lower differently in context; other text takes the fast path.
    needs_care = (F.instr(t, "Σ") > 0) | (F.instr(t, "İ") > 0)
    return F.when(needs_care, per_char).otherwise(F.lower(t))


# Underscores and the characters with the Unicode property White_Space.
_BLANKS = re.compile("[_\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def _simple_fold(char: str) -> str:
    """Unicode simple case folding: the full one where it gives one character, else the lower case if that does."""
    if char == "\ufb05":  # the one ligature that folds to another
        return "\ufb06"
    return next((folded for folded in (char.casefold(), char.lower()) if len(folded) == 1), char)


def loosen(title: str) -> str:
    """``title`` composed (NFC) and case-folded, with each run of blanks or underscores as one blank and none at the ends."""
    composed = unicodedata.normalize("NFC", title)
    folded = composed.lower() if composed.isascii() else "".join(map(_simple_fold, composed))
    return _BLANKS.sub(" ", folded).strip(" ")


def loose_title(title: Column | str) -> Column:
    """:func:`loosen` as a column (null stays null); Spark has no function for the composed form."""

    @F.pandas_udf("string")
    def run(titles: pd.Series) -> pd.Series:
        return titles.map(loosen, na_action="ignore")

    return run(title)


def starts_with_literal(text: Column | str, prefix: str) -> Column:
    """Byte-for-byte prefix test; ``%`` and ``_`` in ``prefix`` are ordinary characters."""
    t = F.col(text) if isinstance(text, str) else text
    return t.startswith(F.lit(prefix))
