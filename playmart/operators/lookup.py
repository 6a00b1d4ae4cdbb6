"""Skew-resistant joins from a large DataFrame to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.hashing import row_hash
from playmart.operators.sizing import fits_broadcast
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import snapshot

# A key is hot if it has more than 1 / _SLICES_PER_TASK of the average rows per task.
_SLICES_PER_TASK = 4
# Fraction of rows sampled to detect hot keys. The join itself always processes all rows.
_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-resistant ``df.join(lookup_df, on, how)``: left, inner, left_semi or left_anti.

    The lookup table is broadcast if it passes a size check. Otherwise hot keys, including null, are
    salted across several tasks, and only the lookup rows for those keys are replicated.

    Hot keys are detected in ``traffic``, which defaults to ``df``. If ``df`` is expensive to
    recompute, pass a cheaper DataFrame with a similar key distribution; it affects only load
    balancing, never the result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    # Both sides must see the same hot keys, so materialise them to avoid resampling.
    hot_keys = snapshot(_find_hot_keys(df if traffic is None else traffic, keys))
    if hot_keys.isEmpty():
        return df.join(lookup_df, keys, how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left"
        )
        return joined.select(*side.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_ways", F.lit(1))
    # The partition id spreads duplicate rows, and the salt is deterministic across task retries.
    salted_df = add_salt(
        df, F.pmod(F.hash(F.spark_partition_id(), row_hash(df)), num_salts)
    )
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with over ``1 / num_slices`` of the sampled rows, and a salt count for each.

    There are fewer than ``num_slices`` such keys at any data size, so they are safe to broadcast.
    """
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts = df.select(keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(keys).count()
    rows_per_slice = counts.agg(F.sum("count") / num_slices).scalar()
    num_salts = F.ceil(F.col("count") / rows_per_slice).cast("int")
    salt_counts = counts.select(
        F.struct(*keys).alias("_hot_key"), num_salts.alias("_ways")
    )
    return salt_counts.filter(F.col("_ways") > 1).repartition(1)
