"""Type-2 history (slowly changing dimension) from a landing log.

Loads are replayed in load order as successive snapshot runs. For each key a
row opens a new version when its change time is strictly later than every
change time loaded before it; the version it supersedes closes at that time.
Rows with an equal or older change time (stale re-deliveries) are ignored,
even when their attributes differ. Keys absent from later loads stay open.

The rule only needs, per key, the running maximum of the change time in load
order, so the whole replay is one window per key. An incremental run treats
each open version as a row loaded before the batch: the result is the same
as replaying the whole log, and closed versions are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefold.functions.dates import wall_hour
from storefold.functions.keys import version_id
from storefold.operators.ordered import neighbour, running_max_before

_ORDER = "__load_order"
_PREV = "__prev_max"
_CHUNK = "__load_hour"


def _chunk_of(order_col: str) -> Column:
    # hour of the load stamp (the stamp inside the ordering struct of incremental runs);
    # open versions carried into an incremental run have no stamp and come first
    col = F.col(order_col)
    stamp = col["at"] if order_col == _ORDER else col
    return F.coalesce(wall_hour(stamp), F.lit(-1).cast("long"))


def _starts(rows: DataFrame, key: str, changed_at: str, order_col: str) -> DataFrame:
    """Rows that open a version, with the chunk they are in."""
    chunked = rows.withColumn(_CHUNK, _chunk_of(order_col))
    marked = running_max_before(chunked, [key], _CHUNK, order_col, changed_at, _PREV)
    return marked.where(F.col(_PREV).isNull() | (F.col(changed_at) > F.col(_PREV)))


def _versions(rows: DataFrame, key: str, changed_at: str, order_col: str, attrs: Sequence[str]) -> DataFrame:
    """Rows that open a version, with ``valid_to`` from the next opening row of the key.

    The running maximum and the next opening row are computed chunk by chunk
    (hours of load time), so a key with a very long history is spread over
    many tasks instead of one window partition.
    """
    starts = _starts(rows, key, changed_at, order_col)
    with_next = neighbour(starts, [key], _CHUNK, order_col, [changed_at], "__next_", following=True)
    return with_next.select(
        key, *attrs, F.col(changed_at).alias("updated_at"),
        version_id(key, changed_at).alias("scd_id"),
        F.col(changed_at).alias("valid_from"),
        F.col(f"__next_{changed_at}").alias("valid_to"),
    )


def scd2_replay(log: DataFrame, key: str, changed_at: str, loaded_at: str, attrs: Sequence[str]) -> DataFrame:
    """Type-2 history of ``attrs`` per ``key`` from a whole landing log.

    ``log`` carries the key, ``changed_at`` (the source's update time),
    ``loaded_at`` (the load stamp, which orders the runs) and the tracked
    attributes already derived. Exact copies share a load stamp and count once.
    Output: key, attributes, ``updated_at``, ``scd_id``, ``valid_from``, ``valid_to``.
    """
    rows = log.select(key, *attrs, changed_at, loaded_at).dropDuplicates([key, loaded_at])
    return _versions(rows, key, changed_at, loaded_at, attrs)


def version_starts(log: DataFrame, key: str, changed_at: str, loaded_at: str) -> DataFrame:
    """The rows of a landing log that open a version, all that its replay needs.

    Rows added to the log later, even ones loaded earlier, can make further rows
    needless but never need one that is left out here.
    """
    return _starts(log.dropDuplicates([key, loaded_at]), key, changed_at, loaded_at).select(*log.columns)


def scd2_apply(history: DataFrame, batch: DataFrame, key: str, changed_at: str, loaded_at: str,
               attrs: Sequence[str]) -> DataFrame:
    """Apply one more load (``batch``, all loaded after the history was built) to a stored history.

    Closed versions pass through unchanged. Each open version re-enters the
    replay as the earliest row of its key, so a strictly newer row closes it
    and opens the next version; anything older is ignored.
    """
    closed = history.where(F.col("valid_to").isNotNull())
    # open versions sort before every batch row: (0, NULL) < (1, load stamp)
    open_rows = history.where(F.col("valid_to").isNull()).select(
        key, *attrs, F.col("valid_from").alias(changed_at),
        F.struct(F.lit(0).alias("run"), F.lit(None).cast("timestamp_ntz").alias("at")).alias(_ORDER))
    new_rows = (batch.select(key, *attrs, changed_at, loaded_at).dropDuplicates([key, loaded_at])
                .select(key, *attrs, changed_at,
                        F.struct(F.lit(1).alias("run"), F.col(loaded_at).cast("timestamp_ntz").alias("at"))
                        .alias(_ORDER)))
    replayed = _versions(open_rows.unionByName(new_rows), key, changed_at, _ORDER, attrs)
    return closed.unionByName(replayed.select(*history.columns))


def join_valid_version(rows: DataFrame, history: DataFrame, key: str, at: str, spread: int = 1, how: str = "left") -> DataFrame:
    """``rows`` joined to the version of their ``key`` that was valid at their time ``at``.

    Intervals are half-open; a row from before its key's first version takes the first. Versions of a key
    never overlap, so no row is doubled. ``history`` has ``key``, ``valid_from``, ``valid_to`` and the columns
    to add; names that ``rows`` has, too, must not be among these.

    ``spread`` deals the rows of one key to so many tasks, each with a copy of the key's versions: use it for
    keys that hold a large share of all rows, with a history that is small against ``rows``. Rows without a key
    match nothing and spread over all tasks.
    """
    first = F.min("valid_from").over(Window.partitionBy(key))
    added = [c for c in history.columns if c not in (key, "valid_from", "valid_to")]
    versions = history.withColumn("__from", F.when(F.col("valid_from") > first, F.col("valid_from"))).select(
        F.col(key).alias("__key"), "__from", F.col("valid_to").alias("__to"), *added, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("__copy"))
    part = F.when(F.col(key).isNull(), F.hash(*rows.columns)).otherwise(F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    dealt = rows.withColumn("__part", part)
    valid = (F.col("__from").isNull() | (F.col("__from") <= F.col(at))) & (F.col("__to").isNull() | (F.col(at) < F.col("__to")))
    joined = dealt.join(versions, (F.col(key) == F.col("__key")) & (F.col("__part") == F.col("__copy")) & valid, how)
    return joined.select(*rows.columns, *added)
