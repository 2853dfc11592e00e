"""A bit filter of fixed size over 64-bit keys.

The filter answers "surely absent" or "perhaps present".  It is sent to every
executor, so its size is fixed by ``bits`` however many keys it holds; with
more keys it merely lets more rows through to the exact join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 1 << 25


def build_filter(keys: DataFrame, column: str, bits: int = DEFAULT_BITS) -> np.ndarray:
    """Fold the keys into ``bits`` bits with two probes each; nulls are left out.

    Spark merges the bits by 64-bit word, so the driver receives at most
    ``bits / 64`` rows.
    """
    key = F.col(column).cast("long")
    probes = F.explode(F.array(F.pmod(key, F.lit(bits)), F.pmod(F.shiftrightunsigned(key, 32), F.lit(bits))))
    words = (keys.where(key.isNotNull()).select(probes.alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("mask")).toArrow())
    table = np.zeros(bits // 64, np.uint64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
    return table


def perhaps_present(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Mask of the unsigned 64-bit keys that the filter cannot rule out."""
    size = np.uint64(len(table) * 64 - 1)

    def probe(at: np.ndarray) -> np.ndarray:
        return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0

    found = probe(keys & size)
    left = np.flatnonzero(found)
    found[left] = probe((keys[left] >> np.uint64(32)) & size)
    return found
