"""Pre-filter wide rows by a set of keys at scan time, to avoid shuffling them for a join with the keys.

The keys are stored in a split-block Bloom filter, built and probed with built-in functions. Each key hashes to one
block (a row of eight 64-bit words) and to one bit in each word. The number of blocks is capped so that the filter
can always be broadcast; overloading it only raises the false positive rate.
"""

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# The maximum filter size (64 MB), and its capacity in keys at a false positive rate of about 0.1%.
MAX_BLOCKS = 1 << 20
CAPACITY = 32 * MAX_BLOCKS

_WORDS = range(8)
_KEYS_PER_BLOCK = CAPACITY // MAX_BLOCKS
# At this load the false positive rate reaches nearly 90%.
_SATURATED_KEYS_PER_BLOCK = 256


class BloomFilter:
    """A Bloom filter over the single column of ``keys``, sized for about ``n_keys`` values.

    Probed DataFrames need a column of the same name and type. Each use re-reads ``keys``, so it should be cheap.
    """

    def __init__(
        self, keys: DataFrame, n_keys: int, max_blocks: int = MAX_BLOCKS
    ) -> None:
        (key,) = keys.columns
        n_blocks = min(max(math.ceil(n_keys / _KEYS_PER_BLOCK), 1), max_blocks)
        self._is_useless = n_keys >= n_blocks * _SATURATED_KEYS_PER_BLOCK
        block = f"pmod(xxhash64({key}), {n_blocks})"
        masks = [
            f"shiftleft(1L, int(shiftright(xxhash64({key}, 1), {6 * word}) & 63))"
            for word in _WORDS
        ]
        # Use a unique prefix to avoid column name collisions with the probed DataFrame.
        prefix = f"_{uuid.uuid4().hex}"
        words = [expr(f"bit_or({masks[word]}) as {prefix}{word}") for word in _WORDS]
        self._blocks = broadcast(keys.groupBy(expr(f"{block} as {prefix}")).agg(*words))
        self._is_hit = expr(
            " and ".join(
                [
                    f"{prefix} = {block}",
                    *(f"{prefix}{n} & {masks[n]} != 0" for n in _WORDS),
                ]
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return (
            df if self._is_useless else df.join(self._blocks, self._is_hit, "left_semi")
        )

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`candidates`: rows that definitely match no key."""
        return (
            df.limit(0)
            if self._is_useless
            else df.join(self._blocks, self._is_hit, "left_anti")
        )
