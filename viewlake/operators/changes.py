"""What changed between two editions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = (), previous: Sequence[str] = ()) -> DataFrame:
    """One row per key whose row entered, left or changed.

    Both tables have the same columns and one row per key, a NULL key being a
    value like any other.  ``change`` is ``insert``, ``delete`` or ``update``;
    differences in the ``ignore`` columns alone are none.  The new values follow
    under their own names, and the old ones of the ``previous`` columns as
    ``previous_<column>``.

    Both editions are stacked and grouped by key, so rows without a region need
    no special join.
    """
    values = [c for c in after.columns if c not in keys and c not in ignore]
    row = F.struct(*values)
    nothing = F.lit(None).cast(after.select(row.alias("r")).schema["r"].dataType)
    both = before.select(*keys, row.alias("old"), nothing.alias("new")).unionAll(after.select(*keys, nothing.alias("old"), row.alias("new")))
    pairs = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, change.alias("change"), *[F.col(f"old.{c}").alias(f"previous_{c}") for c in previous], *[F.col(f"new.{c}") for c in values]
    )
