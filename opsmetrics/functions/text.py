"""String cleaning. Java regular expressions work on code points, so an
emoji or an accented letter counts as one character."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keep_letters(s: Column) -> Column:
    """Keep only ASCII letters A-Z and a-z; NULL stays NULL."""
    return F.regexp_replace(s, "[^A-Za-z]", "")


def strip_non_ascii(s: Column) -> Column:
    """Remove every code point above 127; ASCII digits, punctuation and
    white space stay in place. NULL stays NULL."""
    return F.regexp_replace(s, "[^\\x00-\\x7F]", "")
