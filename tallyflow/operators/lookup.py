"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from tallyflow.operators.frequent import frequent_values
from tallyflow.session import get_broadcast_threshold, get_task_count
from tallyflow.workspace import measure

# A key needs roughly this fraction of the rows to count as hot, which bounds the number of hot keys.
_HOT_KEY_FRACTION = 0.001
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 8
# A shuffled lookup table gets enough partitions to keep each task's hash table near this size.
_BYTES_PER_TASK = 64 * 2**20
_ROW_OVERHEAD_BYTES = 24
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class Lookup:
    """A lookup table with one or a few rows per key, materialised and measured once for joins to large DataFrames.

    The measured size determines the join strategy. Up to the session's broadcast threshold, the table
    is broadcast to avoid a shuffle. Above it, both sides are shuffled and hot keys are salted. Spark's
    own size estimate is too unreliable for this choice: it assumes that aggregations do not shrink
    their input and that explodes do not grow it.

    To use an already materialised table as is, pass the result of its ``size_metrics`` as ``size``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        match_nulls: bool = False,
        size: Mapping[str, int] | None = None,
    ):
        self.keys = list(keys)
        self.match_nulls = match_nulls
        if size is None:
            can_prune = (
                isinstance(table.schema[self.keys[0]].dataType, IntegralType)
                and not match_nulls
            )
            key_bounds = (
                {"low": F.min(self.keys[0]), "high": F.max(self.keys[0])}
                if can_prune
                else {}
            )
            table, size = measure(table, **size_metrics(table), **key_bounds)
        self.table = table
        self.id_range = [size[bound] for bound in ("low", "high") if bound in size]
        self.row_count = size["rows"]
        self.size_in_bytes = size["bytes"]

    def join(
        self, df: DataFrame, how: str = "inner", unique: bool = False
    ) -> DataFrame:
        """Join the lookup table's non-key columns to ``df``. ``how`` is inner, left, left_semi or left_anti.

        Set ``unique`` if the join keys are unique in ``df``, to skip the extra pass that detects hot keys.
        """
        aliases = [f"_lookup_{key}" for key in self.keys]
        lookup_df = self.table.withColumnsRenamed(dict(zip(self.keys, aliases)))
        if self.size_in_bytes > get_broadcast_threshold(df.sparkSession):
            hot_keys = {} if unique else _plan_hot_key_salting(df, self.keys)
            return self._salted_join(df, lookup_df, aliases, how, hot_keys).drop(
                *aliases
            )
        key_pairs = zip(map(col, self.keys), map(col, aliases))
        join_conditions = [
            left.eqNullSafe(right) if self.match_nulls else left == right
            for left, right in key_pairs
        ]
        return df.join(broadcast(lookup_df), join_conditions, how).drop(*aliases)

    def only(self, *columns: str) -> Lookup:
        """Return a copy of this lookup with only the join keys and ``columns``."""
        projected = copy.copy(self)
        projected.table = self.table.select(*self.keys, *columns)
        return projected

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the lookup's range of the first key, if known (integer keys only), to enable file skipping."""
        return (
            df.filter(col(self.keys[0]).between(*self.id_range))
            if self.id_range
            else df
        )

    def _salted_join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        lookup_keys: Sequence[str],
        how: str,
        hot_keys: dict[int, list[int]],
    ) -> DataFrame:
        # Fixed-width columns such as IDs and timestamps vary the salt within a partition, and the partition ID
        # varies it for identical rows. Unlike rand(), both are deterministic across task retries.
        fixed_width_cols = [
            field.name
            for field in df.schema
            if not isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
        ]
        salt = (
            F.hash(*self.keys, *fixed_width_cols).cast("bigint") + spark_partition_id()
        )
        df = _salted(
            df,
            self.keys,
            pmod(salt, _salt_bucket_count(hot_keys, self.keys)).cast("int"),
        )
        all_salts = explode(
            sequence(lit(0), _salt_bucket_count(hot_keys, lookup_keys) - 1)
        )
        lookup_df = _salted(
            lookup_df if self.match_nulls else lookup_df.dropna(subset=lookup_keys),
            lookup_keys,
            all_salts,
        )
        # Set the partition count explicitly: a hot key compresses so well that Spark would coalesce its salt buckets.
        num_partitions = max(
            get_task_count(df.sparkSession), self.size_in_bytes // _BYTES_PER_TASK
        )
        lookup_df = lookup_df.repartition(num_partitions, "_salted").hint(
            "shuffle_hash"
        )
        return (
            df.repartition(num_partitions, "_salted")
            .join(lookup_df, "_salted", how)
            .drop("_salted")
        )


def size_metrics(table: DataFrame) -> dict[str, Column]:
    """Return aggregate expressions for a table's row count (``rows``) and estimated hash table size (``bytes``)."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(table.schema)).cast("bigint")
    for field in table.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return {"rows": count("*"), "bytes": coalesce(F.sum(row_bytes), lit(0))}


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys as strings, so that equal int and bigint values get the same hash."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def _plan_hot_key_salting(df: DataFrame, keys: Sequence[str]) -> dict[int, list[int]]:
    """Return hot key hashes grouped by salt bucket count, a power of two that scales with the key's row count."""
    total_buckets = _SALT_BUCKETS_PER_TASK * get_task_count(df.sparkSession)
    hot_keys = defaultdict(list)
    for key_hash, key_rows, total_rows in frequent_values(
        df, _key_hash(keys), _HOT_KEY_FRACTION
    ).collect():
        hot_keys[2 ** int(total_buckets * key_rows / total_rows).bit_length()].append(
            key_hash
        )
    hot_keys.pop(1, None)
    return hot_keys


def _salt_bucket_count(hot_keys: dict[int, list[int]], keys: Sequence[str]) -> Column:
    return coalesce(
        *(
            when(_key_hash(keys).isin(hashes), num_buckets)
            for num_buckets, hashes in hot_keys.items()
        ),
        lit(1),
    )


def _salted(df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
    """Add the join key ``_salted``, a struct of the keys and the salt. Nulls inside a struct compare as equal."""
    fields = (
        col(name).alias(f"part_{index}") for index, name in enumerate([*keys, "_lane"])
    )
    return (
        df.withColumn("_lane", salt)
        .withColumn("_salted", struct(*fields))
        .drop("_lane")
    )
