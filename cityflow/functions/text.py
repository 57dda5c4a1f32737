"""Word tokens: lower-case the text, then every maximal run of ASCII letters, digits and
underscore is a token. Every other character separates tokens, including accented
letters, CJK, emoji, apostrophes and white space, so ``don't`` gives ``don`` and ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: one or more of a-z, 0-9 and underscore, matched after lower-casing.
TOKEN_PATTERN = r"[a-z0-9_]+"


def tokens(text) -> Column:
    """Array of the tokens of ``text`` in order, repeats kept; empty for null text."""
    text = F.col(text) if isinstance(text, str) else text
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))
