"""Exact-size random sampling that is deterministic regardless of input order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, xxhash64

_HASH_BITS = 64
_BITS_PER_PASS = 12


class RandomOrder:
    """A seeded random ordering of a population of unique, non-null keys.

    Keys are ordered by a hash. Instead of sorting them, :meth:`among_first` finds the hash at the
    target rank from histograms of at most 4,096 buckets. Membership is then a predicate on the key
    alone, so it applies to any table with that key without a join, regardless of skew.

    ``namespace`` keeps different samples with the same seed independent of each other.
    """

    def __init__(
        self,
        population: DataFrame,
        key: str,
        namespace: str,
        seed: int,
        sort_limit: int = 100_000,
    ):
        self._key = col(key)
        self._hash = xxhash64(lit(f"{namespace}/{seed}"), key)
        self._keys = population.select(key)
        self._sort_limit = sort_limit
        self._buckets = self._histogram(self._keys, _HASH_BITS - _BITS_PER_PASS)
        self.size = sum(count for _, count in self._buckets)

    def among_first(self, count: int) -> Column:
        """Return a predicate that matches exactly the first ``count`` keys of the population."""
        if not 0 < count < self.size:
            return lit(count > 0)
        last_hash, last_key = self._at_rank(count)
        return (self._hash < last_hash) | (
            (self._hash == last_hash) & (self._key <= last_key)
        )

    def sort_key(self) -> list[Column]:
        """Return the sort columns for this ordering."""
        return [self._hash, self._key]

    def _histogram(self, keys: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(keys.groupBy(shiftright(self._hash, shift)).count().collect())

    def _at_rank(self, rank: int) -> tuple:
        """Return the ``(hash, key)`` at ``rank``, subdividing its bucket until it is small enough to sort."""
        buckets = self._buckets
        shift = _HASH_BITS - _BITS_PER_PASS
        while True:
            for bucket, count in buckets:
                if rank <= count:
                    break
                rank -= count
            keys = self._keys.filter(shiftright(self._hash, shift) == bucket)
            if count <= self._sort_limit or shift == 0:
                hashed_keys = keys.select(self._hash.alias("_hash"), self._key)
                return tuple(
                    hashed_keys.orderBy("_hash", self._key).offset(rank - 1).first()
                )
            shift = max(shift - _BITS_PER_PASS, 0)
            buckets = self._histogram(keys, shift)
