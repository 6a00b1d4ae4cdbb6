"""Expressions for two-phase counting: pre-aggregate at a fine grain, then roll up the groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning 0 instead of null if none match."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def bitmap_word_index(col_name: str) -> Column:
    """Return the index of the 64-bit bitmap word for each value of integer column ``col_name``.

    For an exact distinct count, group by the word index, aggregate ``bitmap_bit_mask`` with
    ``bit_or`` and sum the ``bit_count``. Dense values then shuffle one row per word instead of one
    per value. Unlike with Spark's 4 KB bitmaps, sparse values incur no extra cost.
    """
    return F.shiftright(col_name, 6)


def bitmap_bit_mask(col_name: str) -> Column:
    """Return the bit mask for integer column ``col_name`` in the word at ``bitmap_word_index``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(col_name, 64).cast("int")
    )
