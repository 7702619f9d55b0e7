"""A blocked Bloom filter using built-in functions, for key sets that are too large to broadcast.

All bits for a key are in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is a table with one page of words per row. It is
built with one aggregation and probed with a broadcast join on page number, inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from funnelscope.session import materialize

# Maximum size of a filter's bit array. Broadcasting it adds about 20% overhead.
MAX_BLOOM_BYTES_SETTING = "spark.funnelscope.maxBloomBytes"
DEFAULT_MAX_BLOOM_BYTES = 256 * 1024**2

# Bits per key for false positive rates of about 0.5% and 40%. Fewer bits are not worth the cost.
_AMPLE_BITS, _FEWEST_BITS = 16, 2

_PAGE_WORDS = 32
_PAGE_BITS = 64 * _PAGE_WORDS


@dataclass(frozen=True)
class _BloomLayout:
    pages: int
    bits_set: int

    def locate(self, keys: Sequence[Column]) -> tuple[Column, Column, Column]:
        """Return a key's page number, word index within the page, and bitmask within the word."""
        key_hash = xxhash64(*keys)

        def extract_six_bits(index: int) -> Column:
            return shiftright(xxhash64(key_hash), 6 * index).bitwiseAND(63).cast("int")

        one = lit(1).cast("long")
        bits = (
            call_function("shiftleft", one, extract_six_bits(1 + n))
            for n in range(self.bits_set)
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        return pmod(key_hash, lit(self.pages)), extract_six_bits(0) % _PAGE_WORDS, mask


@dataclass(frozen=True)
class BloomFilter:
    """A materialized Bloom filter over a set of keys. It has no false negatives."""

    _pages: DataFrame
    _shape: _BloomLayout
    _key_types: StructType

    @classmethod
    def of(cls, keys: DataFrame, num_keys: int) -> BloomFilter | None:
        """Build a filter for ``num_keys`` keys, or return None if the size limit is too low."""
        max_bytes = keys.sparkSession.conf.get(
            MAX_BLOOM_BYTES_SETTING, str(DEFAULT_MAX_BLOOM_BYTES)
        )
        num_pages = min(
            ceil(num_keys * _AMPLE_BITS / _PAGE_BITS), 8 * int(max_bytes) // _PAGE_BITS
        )
        bits_per_key = num_pages * _PAGE_BITS / max(num_keys, 1)
        if bits_per_key < _FEWEST_BITS:
            return None
        layout = _BloomLayout(num_pages, bits_set=min(6, ceil(bits_per_key / 2)))

        positions = keys.select(*layout.locate([keys[name] for name in keys.columns]))
        word_exprs = (
            f"bit_or(if(word = {index}, mask, 0L))" for index in range(_PAGE_WORDS)
        )
        by_page = positions.toDF("_page", "word", "mask").groupBy("_page")
        pages = by_page.agg(array(*map(expr, word_exprs)).alias("_words"))
        return cls(materialize(pages, "bloom"), layout, keys.schema)

    def screen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key may be in the set, without shuffling the input."""
        # Cast to the filter's key types, because equal numbers of different types hash differently.
        cast_keys = [
            col(name).try_cast(field.dataType)
            for name, field in zip(keys, self._key_types)
        ]
        page, word, mask = self._shape.locate(cast_keys)
        might_contain = get("_words", word).bitwiseAND(mask) == mask
        return df.join(
            broadcast(self._pages), (page == col("_page")) & might_contain, "left_semi"
        )
