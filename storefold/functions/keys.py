"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a multi-column key, so (1, NULL) and (NULL, 1)
# hash differently.
NULL_TOKEN = "__null__"


def hash_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the columns' text.

    One column hashes its text alone (NULL gives NULL); several are joined by
    ``-`` with NULL written as a fixed token. Only integers and strings should
    be hashed: a double prints differently across engines.
    """
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws("-", *[F.coalesce(p, F.lit(NULL_TOKEN)) for p in parts]))


def version_id(key: Column | str, stamp: Column | str) -> Column:
    """Identifier of one history version: MD5 of key text, ``|`` and the microsecond timestamp."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    s = F.col(stamp) if isinstance(stamp, str) else stamp
    return F.md5(F.concat(k, F.lit("|"), F.date_format(s, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def with_surrogate_key(df, cols, name: str):
    """Add column ``name``: the hash key of ``cols`` (see ``hash_key``)."""
    return df.withColumn(name, hash_key(*cols))
