"""SimHash fingerprints of 64 bits and the search for fingerprints close to given ones.

Every occurrence of a term votes on each bit with the sign of that bit in the
term's hash, weighted by the term's length, so that short function words count
less. A fingerprint has the bits with a positive sum.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
MAX_WEIGHT = 8
TERM_BREAK = r"[^\p{L}\p{N}]+"


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct value of ``keys`` with its ``fingerprint`` (long).

    ``keys`` must name a text; rows that share their keys vote together. Null,
    empty and wordless texts have the fingerprint 0. Texts are only split and
    summed, never moved: what is shuffled is one row of sums per text and task.
    """
    terms = texts.select(*keys, F.explode(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), TERM_BREAK)).alias("term"))
    weighed = terms.select(*keys, F.xxhash64("term").alias("h"),
                           F.least(F.char_length("term"), F.lit(MAX_WEIGHT)).cast("long").alias("w"))
    # Two sums of 32 bits share a long: those of bits i and i + 32.
    both = F.lit((1 << 32) + 1)
    sums = weighed.groupBy(*keys).agg(F.sum("w").alias("all"), *(
        F.sum(F.col("w") * F.shiftrightunsigned("h", i).bitwiseAND(both)).alias(f"v{i}") for i in range(BITS // 2)))
    low, high = (lambda v: v.bitwiseAND(F.lit((1 << 32) - 1))), (lambda v: F.shiftrightunsigned(v, 32))
    bits = [F.when(part(F.col(f"v{i}")) * 2 > F.col("all"), F.shiftleft(F.lit(1).cast("long"), i + at)).otherwise(F.lit(0).cast("long"))
            for part, at in ((low, 0), (high, 32)) for i in range(BITS // 2)]
    value = bits[0]
    for b in bits[1:]:
        value = value.bitwiseOR(b)
    return sums.select(*keys, value.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, all_prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs ``query, fingerprint`` at a Hamming distance of at most ``radius``.

    Both inputs have a column ``fingerprint``; copies collapse first. The bits
    are cut into ``blocks``; two fingerprints within the radius agree on at
    least ``blocks - radius`` of them, so each choice of that many blocks is a
    table permuted to begin with these, and the search is a join on that part.
    A pair is reported by the first table that finds it.
    """
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = F.posexplode(F.array(*(F.lit(m) for m in signed)))

    def permuted(prints: DataFrame, name: str) -> DataFrame:
        one = prints.select(F.col("fingerprint").alias(name)).distinct()
        return one.select(name, tables.alias("table", "mask")).select(
            name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("part"))

    apart = F.col("query").bitwiseXOR(F.col("fingerprint"))
    earlier = F.lit(False)
    for k, m in enumerate(signed[:-1]):
        earlier = earlier | ((F.col("q.table") > k) & (apart.bitwiseAND(F.lit(m)) == 0))
    return (permuted(queries, "query").alias("q").join(
        permuted(all_prints, "fingerprint").alias("a"),
        (F.col("q.table") == F.col("a.table")) & (F.col("q.part") == F.col("a.part"))
        & (F.bit_count(apart) <= radius) & ~earlier).select("query", "fingerprint"))
