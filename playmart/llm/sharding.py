"""Deterministic shuffling into shards using a keyed permutation of row numbers.

The permutation is a Feistel network with cycle walking (Black and Rogaway, 2002). It is invertible
and needs no lookup table, so mapping a row to its shard and slot, or back, requires only the row
count and the seed. All operations use the DataFrame API and run in the JVM.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_hash
from playmart.llm.prefix_sums import with_prefix_sum
from playmart.sources.scratch import snapshot


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of the integers in ``[0, size)``.

    Each value is split into two digits in the smallest base whose square is at least ``size``.
    Fewer than ``2 * base`` values then fall out of range, so cycle walking is rarely needed.
    """

    size: int
    seed: int = 0
    turns: int = 6

    def apply(self, index: Column) -> Column:
        return self._walk(index, self._encrypt)

    def invert(self, position: Column) -> Column:
        return self._walk(position, self._decrypt)

    @property
    def _base(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _walk(self, start: Column, step: Callable[[Column], Column]) -> Column:
        """Cycle-walk until the value is in range. No out-of-range value is visited twice."""

        def step_if_out_of_range(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(step(value))

        def cycle_walk(value: Column) -> Column:
            iterations = F.array_repeat(value, self._base**2 - self.size)
            return F.when(value < self.size, value).otherwise(
                F.aggregate(iterations, value, step_if_out_of_range)
            )

        return F.transform(F.array(step(start.cast("long"))), cycle_walk)[0]

    def _encrypt(self, value: Column) -> Column:
        def encrypt_round(state: Column, round_index: Column) -> Column:
            high, low = self._digits(state)
            return (
                low * self._base + (high + self._noise(low, round_index)) % self._base
            )

        return F.aggregate(F.lit(list(range(self.turns))), value, encrypt_round)

    def _decrypt(self, value: Column) -> Column:
        def decrypt_round(state: Column, round_index: Column) -> Column:
            high, low = self._digits(state)
            return (
                F.pmod(low - self._noise(high, round_index), F.lit(self._base))
                * self._base
                + high
            )

        return F.aggregate(
            F.lit(list(reversed(range(self.turns)))), value, decrypt_round
        )

    def _digits(self, value: Column) -> tuple[Column, Column]:
        return _integer_divide(value, self._base), value % self._base

    def _noise(self, digit: Column, round_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed), round_index, digit), F.lit(self._base)
        )


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and ``slot`` columns.

    Rows are numbered by ``doc_id`` (nulls first), then by content hash. The permuted row numbers
    are assigned to shards round-robin, so shard sizes differ by at most one and slots are
    contiguous. Every row, including duplicates, gets its own slot regardless of its text. Existing
    columns with any of the three names are overwritten.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sort_key = F.struct(
        F.lit(0).alias("group"), "doc_id", row_hash(docs).alias("content")
    )
    keyed_rows = docs.select(
        F.struct("*").alias("row"), sort_key.alias("key"), F.lit(1).alias("amount")
    )
    keys = snapshot(keyed_rows.drop("row"))
    position = FeistelPermutation(keys.count(), seed).apply(F.col("before"))
    permuted_rows = with_prefix_sum(keyed_rows, keys).withColumn("position", position)
    output_row = (
        F.col("row")
        .withField("row_number", F.col("before"))
        .withField("shard", (F.col("position") % shards).cast("int"))
        .withField("slot", _integer_divide(F.col("position"), shards))
    )
    return permuted_rows.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, where file name order follows slot order.

    Each shard is written by one task per shuffle partition that it spans.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast("long"))
