"""Bernoulli sampling of a cross join without materializing the full Cartesian product.

Partner (right-side) rows are assigned sequential slots in blocks of 64. For each block, a left-side row
generates a 64-bit mask whose bits are set independently with the target probability. Only the set bits
are exploded into rows, which are matched to their partners by an equi-join on the slot.

All 64 bits are computed at once. ANDing the mask with a random word halves each bit's probability, and
flipping a bit changes its probability from p to 1 - p. Halving once per binary digit of the target, from
least to most significant, and flipping wherever adjacent digits differ, yields exactly that probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tallyflow.functions.draws import validate_probability, keyed_hash
from tallyflow.operators.dedup import deduplicate_with_counts
from tallyflow.operators.fanout import repeat_rows
from tallyflow.operators.lookup import Lookup
from tallyflow.operators.ordering import lookup_by_number

SLOT = "_slot"
# Fixed-point precision of probabilities, in fractional bits.
_DIGITS = 32
# Groups are salted so that each bucket covers roughly this many candidate pairs.
_PAIRS_PER_SHARE = 2**20


class Partners:
    """The right side of a sampled cross join. Duplicate rows count as separate partners.

    If ``within`` is set, a row is paired only with partners that match it on those columns, and its
    sample is independent of the other groups.
    """

    def __init__(self, table: DataFrame, within: Sequence[str] = ()):
        self.within = list(within)
        value_cols = [name for name in table.columns if name not in within]
        slot_lookup = lookup_by_number(table, [*within, *value_cols], SLOT)
        self._slots = slot_lookup.only(*value_cols)
        self.total = slot_lookup.row_count
        self._groups = None
        if within:
            range_aggs = (
                zeroifnull(F.min(SLOT)).alias("_base"),
                count("*").alias("_size"),
            )
            self._groups = Lookup(
                slot_lookup.table.groupBy(*within).agg(*range_aggs),
                within,
                match_nulls=True,
            )

    def sample(
        self, df: DataFrame, keys: Sequence[str], probability: float | str, seed: int
    ) -> DataFrame:
        """Sample each (row, partner) pair independently with ``probability``. ``keys`` identify a row of ``df``.

        If ``within`` is not set, ``probability`` may also name a column of per-partner probabilities.
        """
        return self.attach(self.draw(df, keys, probability, seed))

    def draw(
        self, df: DataFrame, keys: Sequence[str], probability: float | str, seed: int
    ) -> DataFrame:
        """Like ``sample``, but identify partners only by ``SLOT``, so pairs can be counted before the join."""
        id_cols = [*self.within, *keys]
        ranges_df, partition_cols = self._with_slot_range(df, keys)
        blocks_df = repeat_rows(
            ranges_df, expr("(_size + 63) div 64"), "_block", partition_cols
        )
        blocks_df, (sample_mask, *flip_masks) = self._with_flips(blocks_df, probability)
        for step, flip_mask in enumerate(flip_masks):
            sample_mask = f"(({sample_mask}) & xxhash64(_luck, {step})) ^ {flip_mask}".removesuffix(
                " ^ 0L"
            )
        valid_slots_mask = (
            "shiftrightunsigned(-1L, int(greatest(0, 64 * (_block + 1) - _size)))"
        )
        seeded_df = blocks_df.withColumn(
            "_luck", keyed_hash([*id_cols, "_block"], "pair", seed)
        )
        masks_df = seeded_df.select(
            *df.columns,
            "_base",
            "_block",
            expr(f"({sample_mask}) & {valid_slots_mask} AS _word"),
        )
        return _explode_set_bits(masks_df).select(
            *df.columns, expr("_base + 64 * _block + _bit").alias(SLOT)
        )

    def attach(self, sampled_df: DataFrame, unique: bool = False) -> DataFrame:
        """Replace ``SLOT`` with the matching partner's columns. Set ``unique`` only if no slot is duplicated."""
        return self._slots.join(sampled_df, unique=unique).drop(SLOT)

    def _with_slot_range(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, Sequence[str]]:
        """Return ``df`` with each row's partner slot range, and the columns to partition it by.

        Small groups stay in one task so their pairs can be counted before a shuffle. Large groups are salted.
        """
        if self._groups is None:
            return (
                df.withColumns(
                    {"_base": lit(0), "_size": lit(self.total).cast("bigint")}
                ),
                keys,
            )
        group_sizes_df = self._groups.join(
            deduplicate_with_counts(df.select(*self.within), "_rows"), unique=True
        )
        ranges_df = Lookup(group_sizes_df, self.within, match_nulls=True).join(df)
        # Each row generates a full 64-bit mask, even if it has fewer than 64 partners.
        num_buckets = ceil(col("_rows") / _PAIRS_PER_SHARE * greatest("_size", lit(64)))
        return ranges_df.withColumn("_share", pmod(xxhash64(*keys), num_buckets)).drop(
            "_rows"
        ), [*self.within, "_share"]

    def _with_flips(
        self, blocks_df: DataFrame, probability: float | str
    ) -> tuple[DataFrame, list[str]]:
        """Return ``blocks_df`` with any required mask columns, and the SQL for each binary digit's XOR mask."""
        bit_positions = range(_DIGITS + 1)
        if not isinstance(probability, str):
            fixed_point = round(validate_probability(probability) * 2**_DIGITS)
            return blocks_df, [
                "-1L" if (fixed_point ^ 2 * fixed_point) >> pos & 1 else "0L"
                for pos in bit_positions
            ]
        if self.within:
            raise ValueError("Partners in groups cannot have chances of their own")
        # Separate non-null columns keep the generated code small enough for the JVM to compile.
        mask_exprs = {
            f"_flip_{pos}": f"bit_or((changes >> {pos} & 1) << bit)"
            for pos in bit_positions
        }
        flip_masks_df = (
            self._slots.table.withColumn(
                "digits", F.round(col(probability) * 2**_DIGITS).cast("bigint")
            )
            .selectExpr(
                f"{SLOT} div 64 AS _block",
                f"int({SLOT} % 64) AS bit",
                "digits ^ 2 * digits AS changes",
            )
            .groupBy("_block")
            .agg(
                *(
                    expr(f"coalesce({mask_sql}, 0L) AS {name}")
                    for name, mask_sql in mask_exprs.items()
                )
            )
        )
        return Lookup(flip_masks_df, ["_block"]).join(blocks_df), list(mask_exprs)


def _explode_set_bits(masks_df: DataFrame) -> DataFrame:
    """Return one row per set bit of ``_word``, with its position in ``_bit``, found by binary search."""
    bits_df = masks_df.withColumn(
        "_nth", expr("explode(if(_word = 0, NULL, sequence(1, bit_count(_word))))")
    )
    bits_df = bits_df.withColumn("_bit", lit(0))
    for step in (32, 16, 8, 4, 2, 1):
        lower_bit_count = f"bit_count(shiftleft(_word, {64 - step} - _bit))"
        bits_df = bits_df.withColumn(
            "_bit", expr(f"_bit + {step} * int({lower_bit_count} < _nth)")
        )
    return bits_df
