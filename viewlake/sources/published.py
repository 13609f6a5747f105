"""Published tables: found by name under a storage root, replaced as a whole, kept beyond the session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlake.session import configure, list_dirs, path_exists, stored

# Pages per stored folder: what opening one page reads at most.
SHELF = 1000


def publish(rows: DataFrame, root: str, name: str, by: Sequence[str] = ()) -> None:
    """Make ``rows`` the table ``name``, split into folders by the ``by`` columns.

    They go to a new folder, which readers turn to once it is complete; whoever
    is reading the table before keeps its old rows.
    """
    folder = f"{root}/{name}"
    editions = list_dirs(rows.sparkSession, folder)
    number = int(editions[-1].removeprefix("edition=")) + 1 if editions else 0
    rows.write.partitionBy(*by).parquet(f"{folder}/edition={number:010d}")


def published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` as it was last published."""
    configure(spark)
    for edition in reversed(list_dirs(spark, f"{root}/{name}")):
        if path_exists(spark, f"{root}/{name}/{edition}/_SUCCESS"):
            return spark.read.parquet(f"{root}/{name}/{edition}")
    raise LookupError(f"no table {name!r} is published under {root}")


def ranked(rows: DataFrame, order: Sequence[Column], label: str = "ranked") -> DataFrame:
    """``rows`` with their ``rank`` from 1 in a total order, however many there are.

    One distributed sort deals the rows into ranges.  Each row's place within
    its range is known to the task that sorts it, and the sizes of the ranges,
    one row each, give the ranks where they begin.
    """
    place = F.monotonically_increasing_id()
    dealt = stored(rows.orderBy(*order).withColumn("_range", F.shiftright(place, 33)).withColumn("_row", place.bitwiseAND((1 << 33) - 1)), label)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begins = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).select("_range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_begin"))
    # One row per range of the sort, so at most as many as there are shuffle partitions.
    return dealt.join(F.broadcast(begins), "_range").select((F.col("_begin") + F.col("_row") + 1).alias("rank"), *rows.columns)


def publish_pages(rows: DataFrame, order: Sequence[Column], root: str, name: str, size: int = 50) -> None:
    """Publish ``rows`` in a total order, cut into pages of ``size`` rows that open without a sort.

    Adds ``rank`` from 1 and ``page`` from 0.
    """
    paged = ranked(rows, order).withColumn("page", F.floor((F.col("rank") - 1) / size))
    shelved = paged.withColumn("shelf", F.floor(F.col("page") / SHELF))
    publish(shelved.sortWithinPartitions("shelf", "rank"), root, name, ["shelf"])


def published_page(spark: SparkSession, root: str, name: str, page: int) -> DataFrame:
    """One page in order; only the folder that holds it is read."""
    rows = published(spark, root, name)
    return rows.filter((F.col("shelf") == page // SHELF) & (F.col("page") == page)).drop("shelf").orderBy("rank")
