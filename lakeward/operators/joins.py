"""Joins against lookup tables that are usually small, but grow with the data.

A lookup table is materialised once in shared scratch space, and its size is measured during the
write. It is broadcast only if that size is within ``spark.lakeward.maxBroadcastBytes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    map_keys,
    map_values,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lakeward import storage
from lakeward.sqltext import identifier

BROADCAST_BYTES_KEY = "spark.lakeward.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# A key outside the 10,000 most frequent accounts for under 0.01% of the rows. This limit also
# bounds the size of the key hash broadcast.
_MAX_HOT_KEYS = 10_000
_HOT_KEY_SAMPLE_FRACTION = 0.01
_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in a broadcast, including any nested values."""
    zero = lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        data_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        data_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    else:
        data_bytes = zero
    return coalesce(data_bytes, zero) + _SLOT_BYTES


def _estimate_row_bytes(df: DataFrame) -> Column:
    field_sizes = (
        _estimate_value_bytes(col(identifier(field.name)), field.dataType)
        for field in df.schema
    )
    return sum(field_sizes, lit(_ROW_OVERHEAD_BYTES))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def materialise_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialised DataFrame and whether it is small enough to broadcast."""
    observation = Observation()
    materialised = storage.checkpoint(
        df.observe(observation, F.sum(_estimate_row_bytes(df)).alias("bytes"))
    )
    return materialised, (observation.get["bytes"] or 0) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and add a broadcast hint if its size is within the threshold.

    Deciding before the join avoids the shuffle write of the large side that adaptive query
    execution needs to reach the same decision. Use this only where join keys cannot be skewed.
    """
    materialised, is_small = materialise_and_check_size(df)
    return broadcast(materialised) if is_small else materialised


class Lookup:
    """A lookup table with at most one row per key, for joins on potentially skewed keys.

    If it is too large to broadcast, the other side is sampled to find its hot keys, including null.
    Rows with hot keys use a broadcast join on just those keys, within the same threshold, and the
    rest use a shuffle join. Sampling affects only a row's join strategy, never the result.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self._side, self._is_small = materialise_and_check_size(lookup_df)
        self._keys = list(keys)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, left semi or left anti join."""
        if self._is_small:
            return df.join(broadcast(self._side), self._keys, how)
        key_hash = xxhash64(
            *(col(k).try_cast(df.schema[k].dataType) for k in self._keys)
        )
        hot_keys = broadcast(self._hot_keys(df, key_hash))
        is_hot = key_hash == col("_hot_key")
        hot_lookup = broadcast(self._side.join(hot_keys, is_hot, "left_semi"))
        broadcast_joined = df.join(hot_keys, is_hot, "left_semi").join(
            hot_lookup, self._keys, how
        )
        shuffle_joined = df.join(hot_keys, is_hot, "left_anti").join(
            self._side, self._keys, how
        )
        return broadcast_joined.unionByName(shuffle_joined)

    def _hot_keys(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return hashes of the most frequent keys whose lookup rows fit the broadcast threshold."""
        sample = df.select(key_hash.alias("_hot_key")).sample(
            _HOT_KEY_SAMPLE_FRACTION, 0
        )
        key_counts = sample.groupBy("_hot_key").count().orderBy(desc("count"))
        top_keys = storage.checkpoint(key_counts.limit(_MAX_HOT_KEYS))
        row_sizes = self._side.select(
            key_hash.alias("_hot_key"), _estimate_row_bytes(self._side).alias("bytes")
        )
        row_sizes = row_sizes.join(broadcast(top_keys), "_hot_key", "left_semi")
        cumulative_bytes = F.sum("bytes").over(
            Window.orderBy(desc("count"), "_hot_key")
        )
        ranked = top_keys.join(row_sizes, "_hot_key", "left").withColumn(
            "so_far", cumulative_bytes
        )
        within_threshold = col("bytes").isNull() | (
            col("so_far") <= _get_broadcast_threshold(self._side)
        )
        return storage.checkpoint(ranked.filter(within_threshold).select("_hot_key"))
