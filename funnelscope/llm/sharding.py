"""Sharding with jump consistent hashing, implemented with native Spark SQL expressions.

Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). Each key
seeds a pseudorandom sequence of jumps over the shard IDs and is assigned to the last one in range.
No hash ring is needed, and adding a shard only moves the keys assigned to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from funnelscope.functions.columns import ColumnOrName
from funnelscope.llm.frames import pack_row, unpack_row, with_cumulative_offset

# Multiplier of the 64-bit linear congruential generator (LCG) used by jump hash.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1

# A key needs about ln(num_shards) jumps. With 2^31 shards, the probability of exceeding this limit
# is below 1e-50.
_MAX_JUMPS = 128

# Rows in a shard are distributed round-robin over this many buckets, which are then concatenated.
_NUM_SPREAD_BUCKETS = 8


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Map a 64-bit seed to a shard ID from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be between 1 and 2^31 - 1")

    def build_state(
        shard: Column, high: Column, low: Column, is_done: Column
    ) -> Column:
        fields = {"shard": shard, "high": high, "low": low, "is_over": is_done}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_random(state["high"], state["low"])
        target = floor((state["shard"] + 1) * (2.0**31 / (shiftright(high, 1) + 1)))
        next_state = when(
            target < num_shards, build_state(target, high, low, lit(False))
        )
        return when(state["is_over"], state).otherwise(
            coalesce(next_state, state.withField("is_over", lit(True)))
        )

    high = shiftrightunsigned(seed, 32)
    low = seed.bitwiseAND(_LOW_32_MASK)
    initial_state = build_state(lit(0).cast("long"), high, low, lit(False))
    iterations = array_repeat(lit(0), min(num_shards, _MAX_JUMPS))
    return aggregate(
        iterations, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def _next_random(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG by computing ``state * _LCG_MULTIPLIER + 1`` modulo 2^64.

    The state is split into 32-bit halves because Spark raises an error on integer overflow.
    """
    # Treat the multiplier's low half as signed to keep every product within 63 bits.
    factor_low = (_LCG_MULTIPLIER + 2**31) % 2**32 - 2**31
    factor_high = (_LCG_MULTIPLIER - factor_low) >> 32
    low_product = low * factor_low + 1
    cross_terms = (high * factor_low).bitwiseAND(_LOW_32_MASK) + (
        low * factor_high
    ).bitwiseAND(_LOW_32_MASK)
    high_with_carry = cross_terms + shiftright(low_product, 32)
    return high_with_carry.bitwiseAND(_LOW_32_MASK), low_product.bitwiseAND(
        _LOW_32_MASK
    )


def shard_for_key(key: ColumnOrName, num_shards: int) -> Column:
    """Return the shard ID for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", salt_cols: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    The shard depends only on the key and the shard count, so texts may be null, empty or of any
    length. Rows with the same key, including null, go to the same shard. Up to eight duplicates of
    a row are spaced an eighth of a shard apart to keep them out of the same training batch. Empty
    input produces empty output, and existing ``shard`` or ``slot`` columns are overwritten. ``df``
    is scanned twice, once for its keys only.

    Args:
        salt_cols: Columns that distinguish rows with the same key, such as the ID when sharding by
            source. They allow the rows of a skewed key to be numbered across multiple tasks.
    """
    sharded = pack_row(
        df, shard=shard_for_key(key, num_shards), order=xxhash64(key, *salt_cols)
    )
    ranked = with_cumulative_offset(sharded, "shard", "order", lit(1), "rank")
    bucket = col("rank") % _NUM_SPREAD_BUCKETS
    remainder = col("group_total") % _NUM_SPREAD_BUCKETS
    offset = bucket * expr(f"group_total div {_NUM_SPREAD_BUCKETS}") + least(
        bucket, remainder
    )
    slot = offset + expr(f"rank div {_NUM_SPREAD_BUCKETS}")
    return unpack_row(ranked.withColumn("slot", slot), "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard.

    A shard can span many files, each sorted by slot. ``output_dir`` must not already exist.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
