"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip sees it: the White_Space property
# plus the four ASCII information separators U+001C..U+001F.
_UNICODE_SPACE = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only (tabs and no-break spaces stay)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c.cast("string"))


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, no-break spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _STRIP_PATTERN, "")


def match_key_part(col: Column | str) -> Column:
    """Normalise one component of a product matching key.

    NULL becomes '', the text is lower-cased, every run of characters that are
    neither letters nor digits becomes one space, and the ends are trimmed.
    Accents are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(F.coalesce(c, F.lit("")))
    return F.trim(F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " "))
