"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for a NULL key part, so that NULL parts still change the hash.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by ``-``.

    A NULL part is replaced by a fixed marker; dates render as yyyy-MM-dd.
    Part order matters.
    """
    parts = [
        F.coalesce(
            (F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_PART)
        )
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
