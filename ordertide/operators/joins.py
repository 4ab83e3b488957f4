"""Skew-tolerant joins. Join keys are compared with null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.literals import struct_array
from ordertide.operators.inspection import measure_uncompressed_bytes
from ordertide.operators.skew import SkewSample
from ordertide.settings import BROADCAST_BYTES, INLINE_ROWS, get_setting
from ordertide.sources.scratch import materialise

_SALT = "_salt"


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join a dimension table that has one row per key and is cheap to scan.

    The dimension is broadcast if its measured size is within the threshold. Otherwise a shuffle join
    is used, with hot keys salted across several tasks unless ``fact_df`` is streaming. Hot keys are
    sampled from ``fact_df``; pass ``key_source`` to sample that instead if ``fact_df`` is expensive.
    """
    if measure_uncompressed_bytes(dim_df) <= get_setting(
        dim_df.sparkSession, BROADCAST_BYTES
    ):
        return _join(fact_df, F.broadcast(dim_df), keys, "left")
    if fact_df.isStreaming:
        return _join(fact_df, dim_df, keys, "left")
    return _salted_join(
        fact_df, dim_df, keys, fact_df if key_source is None else key_source
    )


def lookup_column(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add one column from a lookup table that is expected to be very small.

    A small table is inlined as a map literal, which avoids a join and keeps the result cheap to scan.
    Larger tables fall back to ``lookup_join``.
    """
    lookup_df, max_rows = lookup_df.select(key, value_col), get_setting(
        lookup_df.sparkSession, INLINE_ROWS
    )
    entries = lookup_df.limit(max_rows + 1).collect()
    if len(entries) > max_rows:
        return lookup_join(fact_df, lookup_df, [key])
    lookup_map = F.map_from_entries(
        struct_array([e for e in entries if e[0] is not None], lookup_df.schema)
    )
    null_key_value = F.when(F.isnull(key), dict(entries).get(None))
    return fact_df.withColumn(
        value_col, null_key_value.otherwise(F.try_element_at(lookup_map, key))
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``."""
    return _join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``. Neither side may have hot keys."""
    return _join(df, other_df.select(*keys), keys, "left_anti")


def anti_join_history(
    batch_df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply ``anti_join`` against a history table that is much larger than the batch.

    The history is first filtered to the batch's keys. This avoids shuffling the history as long as
    Spark considers the batch small enough to broadcast.
    """
    return anti_join(
        batch_df, semi_join(history_df.select(*keys), batch_df, keys), keys
    )


def filter_by_shared_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a 'left_semi' or 'left_anti' join on wide rows that are cheap to scan and have no hot keys.

    The keys common to both sides are computed first. If they are small enough to broadcast, only key
    columns are shuffled, regardless of the size of either side.
    """
    shared_keys_df = materialise(semi_join(df.select(*keys), other_df, keys))
    can_broadcast = measure_uncompressed_bytes(shared_keys_df) <= get_setting(
        df.sparkSession, BROADCAST_BYTES
    )
    return _join(
        df, F.broadcast(shared_keys_df) if can_broadcast else shared_keys_df, keys, how
    )


def _salted_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], key_source: DataFrame
) -> DataFrame:
    key_hash = F.xxhash64(
        *(F.col(key).cast(fact_df.schema[key].dataType) for key in keys)
    )
    hot_keys = SkewSample.of(key_source, [key_hash.alias("hash")]).heavy_keys(["hash"])
    # Round salt counts up to powers of two so that a few set lookups cover all hot keys.
    hashes_by_salt_count: dict[int, list[int]] = {}
    for (hash_value,), num_tasks in hot_keys.items():
        hashes_by_salt_count.setdefault(1 << (num_tasks - 1).bit_length(), []).append(
            hash_value
        )
    salt_cases = [
        F.when(key_hash.isin(hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    ]
    num_salts = F.coalesce(*salt_cases, F.lit(1))
    # Derive the salt from a row hash, not a random number, so it is deterministic across task retries.
    fact_df = fact_df.withColumn(_SALT, F.pmod(F.hash(*fact_df.columns), num_salts))
    dim_df = dim_df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return _join(fact_df, dim_df.hint("merge"), [*keys, _SALT], "left").drop(_SALT)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())
