"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that is not a letter, a digit or white space (Unicode classes).
PUNCTUATION = r"(?U)[^\p{L}\p{Nd}\s]"


def simplify_text(c) -> Column:
    """Unicode lower case, with every character that is not a letter, digit or
    white space deleted (not replaced).  White space is kept as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(c), PUNCTUATION, "")


def tokenize_text(c) -> Column:
    """Simplified text split into maximal runs of non-white-space characters;
    no empty tokens, NULL stays NULL."""
    s = simplify_text(c)
    return F.when(s.isNotNull(), F.coalesce(F.regexp_extract_all(s, F.lit(r"(?U)(\S+)"), 1),
                                            F.array().cast("array<string>")))
