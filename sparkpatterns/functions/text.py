"""String helpers built on Spark's own (JVM-side, full Unicode) case mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize_first(s: Column) -> Column:
    """First character upper case, every other character lower case.

    Unlike ``initcap``, later words stay lower case. Nothing is trimmed, so a leading blank
    stays first. Case mapping is full (``'ß'`` becomes ``'SS'``) and locale-independent.
    """
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
