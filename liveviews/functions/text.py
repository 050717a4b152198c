"""Word tokenizing for the sentence stream.

Sentences split on the single space character only; tabs, newlines and
punctuation stay inside tokens, so ``'dog.'`` and ``'dog'`` are different
words. Tokens are lower-cased with Spark's ``lower``, which applies the full,
locale-independent Unicode case mapping (``'İ'`` gives ``'i̇'``, final sigma is
respected).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(content: Column | str) -> Column:
    """Array of lower-cased, non-empty space-separated tokens (NULL for NULL)."""
    parts = F.split(F.lower(_col(content)), WORD_SEPARATOR, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def token_count(content: Column | str) -> Column:
    return F.coalesce(F.size(tokens(content)), F.lit(0))
