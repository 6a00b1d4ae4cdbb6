"""Row hashing for breaking ties and distributing rows across partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns in ``df``, regardless of their names and types."""
    hash_inputs = []
    for name, dtype in df.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        # Spark cannot hash maps or variants, and skips nulls instead of hashing them.
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return F.xxhash64(*hash_inputs)
