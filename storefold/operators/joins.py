"""Joins that keep NULL keys from piling up.

In a left join every row whose key is NULL hashes to the same partition, even
though none of them can match. Landing logs have many such rows (guest
checkouts, charges without an invoice), so they would form one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key`` (both long); NULL keys spread over all tasks.

    A row without a key travels by a hash of its columns instead, and the join
    condition keeps it from matching whatever that hash equals. ``right`` must
    not share column names with ``left``. Output columns are the left's, then
    the right's.
    """
    travels_by = F.coalesce(F.col(left_key), F.xxhash64(*left.columns))
    return left.join(right, (travels_by == F.col(right_key)) & F.col(left_key).isNotNull(), "left")
