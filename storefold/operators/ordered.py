"""Per-key running values in a total order, computed in bounded pieces.

A window partitioned by key alone sends every row of a key to one task; a
key holding a large share of the data then sorts in a single task. These
helpers split each key's rows into chunks by a coarse, order-preserving
column (for example the hour of the load stamp). Rows are ordered inside a
chunk by a window over (key, chunk); only one summary row per chunk crosses
chunk boundaries, through a window over the chunk summaries of a key, which
hold one row per chunk rather than one per data row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, keys: Sequence[str], chunk: str, order: str, col: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``col`` over the key's rows strictly earlier in ``order``.

    ``chunk`` must be non-decreasing in ``order`` within a key.
    """
    keys = list(keys)
    per_chunk = df.groupBy(*keys, chunk).agg(F.max(col).alias("__chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = per_chunk.select(*keys, chunk, F.max("__chunk_max").over(earlier).alias("__before_chunk"))
    in_chunk = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("__in_chunk", F.max(col).over(in_chunk))
            .join(before_chunk, [*keys, chunk], "left")
            .withColumn(out, F.greatest("__before_chunk", "__in_chunk"))
            .drop("__before_chunk", "__in_chunk"))


def neighbour(df: DataFrame, keys: Sequence[str], chunk: str, order: str, cols: Sequence[str], prefix: str,
              following: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each ``c``: the value on the key's previous row in ``order`` (next with ``following``).

    NULL on the key's first (last) row.
    """
    keys = list(keys)
    cols = list(cols)
    packed = F.struct(*cols)
    w = Window.partitionBy(*keys, chunk).orderBy(order)
    inside = F.lead(packed).over(w) if following else F.lag(packed).over(w)
    edge = (F.min_by(packed, F.col(order)) if following else F.max_by(packed, F.col(order))).alias("__edge")
    per_chunk = df.groupBy(*keys, chunk).agg(edge)
    across = Window.partitionBy(*keys).orderBy(chunk)
    carried = per_chunk.select(*keys, chunk, (F.lead("__edge") if following else F.lag("__edge")).over(across)
                               .alias("__carried"))
    joined = df.withColumn("__inside", inside).join(carried, [*keys, chunk], "left")
    picked = F.coalesce(F.col("__inside"), F.col("__carried"))
    return joined.select(*df.columns, *[picked[c].alias(prefix + c) for c in cols])
