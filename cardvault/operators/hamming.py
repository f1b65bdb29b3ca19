"""Pairs of 64-bit hashes within a small Hamming distance, without comparing all pairs.

Multi-index hashing: the 64 bits are cut into 4 bands of 16 bits. If two
hashes differ in at most 6 bits, some band differs in at most 1 bit
(pigeonhole), so each probe hash is expanded into its exact band values and
every one-bit variant of them (4 x 17 keys), and candidates are the rows whose
band value equals a probe key -- an equi-join. Every candidate's exact
distance is then computed and checked, so the result is exact: no qualifying
pair is missed and none is reported wrongly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 4
BAND_BITS = 16
HEX16 = r"^[0-9a-f]{16}\z"


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def hash_bands(h: Column) -> Column:
    """The four 16-bit bands of a 16-hex-digit hash, as ints."""
    return F.array(*[F.conv(F.substring(h, 1 + 4 * i, 4), 16, 10).cast("int") for i in range(BANDS)])


def _probe_keys(bands: str) -> Column:
    """Exact band values and every one-bit variant of them, as (band, value) structs (one SQL expression)."""
    keys = []
    for i in range(BANDS):
        band = f"{bands}[{i}]"
        keys.append(f"named_struct('band', {i}, 'value', {band})")
        keys += [f"named_struct('band', {i}, 'value', {band} ^ {1 << bit})" for bit in range(BAND_BITS)]
    return F.expr(f"array({', '.join(keys)})")


def _exact_keys(bands: str) -> Column:
    return F.expr("array(" + ", ".join(f"named_struct('band', {i}, 'value', {bands}[{i}])" for i in range(BANDS)) + ")")


def distance(a: Column, b: Column) -> Column:
    """Exact Hamming distance of two band arrays."""
    total = None
    for i in range(BANDS):
        d = F.bit_count(_xor(F.get(a, i), F.get(b, i)))
        total = d if total is None else total + d
    return total.cast("int")


def near_pairs(probes: DataFrame, targets: DataFrame, max_distance: int = 6) -> DataFrame:
    """Pairs (probe_id, target_id, distance) with distance <= ``max_distance``.

    Both inputs have ``id`` and ``bands`` (see :func:`hash_bands`). The bound
    must be below 2 x BANDS for the single-flip probes to stay exact.
    """
    if max_distance >= 2 * BANDS:
        raise ValueError(f"single-flip probing is exact only for distances below {2 * BANDS}")
    p = probes.select(F.col("id").alias("probe_id"), F.col("bands").alias("probe_bands"),
                      F.explode(_probe_keys("bands")).alias("k"))
    t = targets.select(F.col("id").alias("target_id"), F.col("bands").alias("target_bands"),
                       F.explode(_exact_keys("bands")).alias("k"))
    # Most candidates are too far apart: they are dropped where they meet, so only pairs to return are shuffled.
    near = p.join(t, (p["k.band"] == t["k.band"]) & (p["k.value"] == t["k.value"])).select(
        "probe_id", "target_id", distance(F.col("probe_bands"), F.col("target_bands")).alias("distance"))
    return near.filter(F.col("distance") <= max_distance).groupBy("probe_id", "target_id").agg(F.min("distance").alias("distance"))
