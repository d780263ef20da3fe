"""Text tests and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020, the set that Java's String.trim removes.
_LOW = r"\x00-\x20"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or holds only characters up to U+0020.

    Spark's ``trim`` removes spaces only, so tabs and carriage returns need a
    regular expression. Null stays null.
    """
    return _col(c).rlike(rf"\A[{_LOW}]*\z")


def trim_low(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends."""
    return F.regexp_replace(_col(c), rf"\A[{_LOW}]+|[{_LOW}]+\z", "")


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; other text is kept as is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def normalize_path(url: Column | str) -> Column:
    """Canonical page path of a URL as sent.

    Trims characters up to U+0020, drops a leading ``http://``/``https://``
    with its host, cuts the query string and fragment, removes a trailing
    ``/`` (but keeps the root), lower-cases ASCII letters and maps an empty
    result to ``/``.
    """
    p = trim_low(url)
    p = F.regexp_replace(p, r"^https?://[^/]*", "")
    p = F.regexp_replace(p, r"(?s)[?#].*$", "")
    p = F.when(p == F.lit("/"), p).otherwise(F.regexp_replace(p, r"/\z", ""))
    p = ascii_lower(p)
    return F.when(p == F.lit(""), F.lit("/")).otherwise(p)
