"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Sequence
from functools import partial, reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from levymill.storage import materialize, estimate_source_bytes

BROADCAST_LIMIT_SETTING = "spark.levymill.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024
SALTS_SETTING = "spark.levymill.joinSalts"
DEFAULT_SALTS = 8

# Columns that distinguish sales of the same device or SKU in the order and vendor feeds.
SALE_KEY_COLUMNS = ("line_id", "txn_date", "sold_at", "order_date")

_SALT = "_salt"
_ROW = "_row"
# Skip the sizing job when a lookup's sources are at least this many times smaller than the limit.
_SAFETY_FACTOR = 256
# Per-row hash table overhead, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _uncompressed_size_expr(row: Column) -> Column:
    row_bytes = F.octet_length(row.cast("string")) + _ROW_OVERHEAD_BYTES
    return F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")


def _measure_uncompressed_bytes(lookup: DataFrame) -> int:
    if lookup not in _size_cache:
        _size_cache[lookup] = lookup.agg(
            _uncompressed_size_expr(F.struct("*"))
        ).first()[0]
    return _size_cache[lookup]


def _get_broadcast_limit(lookup: DataFrame) -> int:
    return int(
        lookup.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup and cache its size in one pass. Tiny lookups are returned unchanged."""
    if estimate_source_bytes(lookup) * _SAFETY_FACTOR <= _get_broadcast_limit(lookup):
        return lookup
    observation = Observation()
    df = lookup.withColumn(_ROW, F.struct("*")).observe(
        observation, _uncompressed_size_expr(F.col(_ROW))
    )
    materialized = materialize(df.drop(_ROW))
    _size_cache[materialized] = observation.get["bytes"]
    return materialized


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a lookup is within the broadcast size limit.

    Spark's size estimate multiplies with each join, which would shuffle the sales data even for a
    lookup of a few kilobytes. Lookups have only a few rows per source row, so the source size on
    disk decides the clear cases, and an unknown size is treated as too large. Borderline lookups
    are measured.
    """
    conf = lookup.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    limit = _get_broadcast_limit(lookup)
    source_bytes = estimate_source_bytes(lookup)
    if source_bytes > limit:
        return False
    is_tiny = lookup not in _size_cache and source_bytes * _SAFETY_FACTOR <= limit
    return is_tiny or _measure_uncompressed_bytes(lookup) <= limit


def _get_salt_count(df: DataFrame, how: str) -> int:
    """Return 1 if adaptive query execution (AQE) can handle skew, else the configured salt count.

    AQE's shuffle statistics do not reflect inner join fan-out and are unavailable for streaming.
    """
    conf = df.sparkSession.conf
    aqe_flags = [
        conf.get(f"spark.sql.adaptive.{name}")
        for name in ("enabled", "skewJoin.enabled")
    ]
    if how != "inner" and not df.isStreaming and aqe_flags == ["true", "true"]:
        return 1
    return int(conf.get(SALTS_SETTING, str(DEFAULT_SALTS)))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    *,
    where: Column | None = None,
    how: str = "left",
    spread_by: Sequence[str] = SALE_KEY_COLUMNS,
) -> DataFrame:
    """Equi-join a large DataFrame to a lookup, with an optional extra join condition.

    A lookup that passes ``fits_broadcast`` is broadcast to avoid shuffling ``df``. Otherwise the
    join key is salted. This forces a dedicated shuffle on both sides, so AQE can split skewed keys
    across tasks without replicating other lookup rows. When AQE cannot handle the skew, all keys
    are distributed over multiple salts using the ``spread_by`` columns present in ``df``. The salt
    is a hash, so partitioning is deterministic across task retries.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        lookup = F.broadcast(lookup)
    elif salt_cols := [name for name in spread_by if name in df.columns]:
        salt_count = _get_salt_count(df, how)
        df = df.withColumn(
            _SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(salt_count)).cast("int")
        )
        lookup = lookup.withColumn(_SALT, F.explode(F.lit(list(range(salt_count)))))
        join_keys.append(_SALT)

    if where is None:
        return df.join(lookup, join_keys, how).drop(_SALT)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, where], how
    )
    return joined.drop(_SALT, *key_aliases.values())


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``, using null-safe equality."""
    other_keys = other.select(*[F.col(key).alias(f"_other_{key}") for key in keys])
    key_conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return df.join(other_keys, key_conditions, "left_anti")


def upserted(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with matching keys and inserting the rest.

    Uses a broadcast or shuffle hash join, so tasks hold only the updated keys (or one partition of
    them) in memory and ``target`` is never sorted.
    """
    updated_keys = updates.select(*keys)
    strategy = "broadcast" if fits_broadcast(updated_keys) else "shuffle_hash"
    return anti_join(target, updated_keys.hint(strategy), keys).unionByName(updates)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result can replace a full outer join, using one shuffle and matching null keys.
    """
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
