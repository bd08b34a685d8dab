"""Text and JSON column helpers.

Localised names are JSON objects keyed by language (``"2"``, ``"1"``,
``"cs"``); free attributes are JSON objects of text values.  Both are parsed
to ``map<string,string>`` so a key is looked up without re-parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT_MAP = "map<string,string>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove spaces (only the space character) at both ends."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces at both ends; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def json_map(c: Column | str) -> Column:
    """Parse a JSON object to ``map<string,string>``; JSON nulls stay NULL."""
    return F.from_json(_col(c), _TEXT_MAP)


def json_text(c: Column | str, key: str | Column) -> Column:
    """The text at ``key`` of a JSON object column, NULL if absent."""
    k = F.lit(key) if isinstance(key, str) else key
    return F.try_element_at(json_map(c), k)


def localized(c: Column | str, keys: Sequence[str], raw_fallback: bool = False) -> Column:
    """First present value among ``keys`` of a localised JSON name.

    Absent keys and JSON nulls are skipped; empty strings are kept.  With
    ``raw_fallback`` the unparsed JSON text is the last resort.
    """
    m = json_map(c)
    parts = [F.try_element_at(m, F.lit(k)) for k in keys]
    if raw_fallback:
        parts.append(_col(c))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def strip_number_prefix(c: Column | str) -> Column:
    """Drop a leading run of digits followed by white space ("510 Montáž")."""
    return F.regexp_replace(_col(c), r"^[0-9]+\s+", "")


def strip_code_prefix(c: Column | str) -> Column:
    """Drop a leading code: digits, optional white space, optional dash, optional white space."""
    return F.regexp_replace(_col(c), r"^[0-9]+\s*[-–—]?\s*", "")
