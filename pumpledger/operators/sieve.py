"""Bitmap prefilter that finds the rows a batch cannot affect without shuffling the large table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    datediff,
    lit,
    minute,
    pmod,
    shiftright,
    unix_date,
    when,
    xxhash64,
)

from pumpledger.functions.times import day

# Caps the number of (slot, bitmask) pairs regardless of batch size, so the filter can be broadcast.
SLOTS = 1 << 19

_BITS = 64


def day_bitmask(first: Column, last: Column) -> Column:
    """Set one bit per day from ``first`` to ``last``, modulo 64, or all bits if open-ended."""
    all_bits = lit(-1).cast("bigint")
    num_days = datediff(day(last), day(first)) + 1
    offset = pmod(unix_date(day(first)), _BITS)
    mask = bitwise_not(call_function("shiftleft", all_bits, num_days))
    wrapped_bits = call_function("shiftrightunsigned", mask, _BITS - offset)
    rotated_mask = call_function("shiftleft", mask, offset).bitwiseOR(wrapped_bits)
    return when(num_days < _BITS, rotated_mask).otherwise(all_bits)


def minute_bitmask(first: Column, last: Column) -> Column:
    """Set one bit per minute from ``first`` to ``last``, which must be in the same clock hour."""
    all_bits = lit(-1).cast("bigint")
    start_mask = call_function("shiftleft", all_bits, minute(first))
    return start_mask.bitwiseXOR(call_function("shiftleft", all_bits, minute(last) + 1))


class KeyBitmapFilter:
    """Hashes a batch's keys into slots, each holding the bitwise OR of its rows' ``bitmask``.

    A row that shares its key and a set bit with a batch row is always a candidate. False positives
    are possible, so an exact check must follow. The default bitmask is derived from other bits of
    the key's hash. Key columns must have the same types on both sides.
    """

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], bitmask: Column | None = None
    ):
        key_hash = xxhash64(*keys)
        self._slot = pmod(key_hash, SLOTS)
        bit_index = pmod(shiftright(key_hash, _BITS // 2), _BITS).cast("int")
        self._key_mark = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        slot_mask = bit_or(self._key_mark if bitmask is None else bitmask).alias(
            "_marks"
        )
        self._slots = broadcast(batch.groupBy(self._slot.alias("_slot")).agg(slot_mask))

    def candidates(self, df: DataFrame, bitmask: Column | None = None) -> DataFrame:
        """Return the rows that may match the batch."""
        return df.join(self._slots, self._meets(bitmask), "left_semi")

    def others(self, df: DataFrame, bitmask: Column | None = None) -> DataFrame:
        """Return the rows that cannot match the batch."""
        return df.join(self._slots, self._meets(bitmask), "left_anti")

    def _meets(self, bitmask: Column | None) -> Column:
        shared_bits = col("_marks").bitwiseAND(
            self._key_mark if bitmask is None else bitmask
        )
        return (self._slot == col("_slot")) & (shared_bits != 0)
