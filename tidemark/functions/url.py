"""Parts of URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def domain(url: Column | str) -> Column:
    """Host between ``://`` and the next ``/ ? # :``, white space or control character, in ASCII lower case; null without one."""
    host = F.regexp_extract(url, r"://([^/?#:\x00-\x20]*)", 1)
    return F.nullif(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))
