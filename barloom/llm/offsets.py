"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright, struct

from barloom.session import compute_partitions
from barloom.storage import materialize

_RANGES_PER_PARTITION = 4


def with_cumulative_offset(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount_sql: str,
    order_bits: int = 64,
) -> DataFrame:
    """Add ``position``: the sum of ``amount_sql`` over the group's preceding rows, ordered by ``order_cols``.

    The first order column must be uniformly distributed over ``order_bits``-bit integers, like a hash. Its leading
    bits split each group into ranges, which are summed independently and combined using per-range totals, so no
    task processes a whole group. The input is read twice. Null is treated as a regular group key.
    """
    range_bits = (
        _RANGES_PER_PARTITION * compute_partitions(df.sparkSession)
    ).bit_length()
    range_id = shiftright(order_cols[0], max(order_bits - range_bits, 0))
    df = df.withColumn(
        "stretch", struct(struct(*group_cols).alias("group"), range_id.alias("number"))
    )

    def sum_preceding(value_sql: str, window):
        return coalesce(
            F.sum(expr(value_sql)).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    range_totals = df.groupBy("stretch").agg(F.sum(expr(amount_sql)).alias("total"))
    range_offset = sum_preceding(
        "total", Window.partitionBy("stretch.group").orderBy("stretch.number")
    )
    range_starts = materialize(
        range_totals.select("stretch", range_offset.alias("stretch_start"))
    )
    local_offset = sum_preceding(
        amount_sql, Window.partitionBy("stretch").orderBy(*order_cols)
    )
    result = df.join(range_starts, "stretch").withColumn(
        "position", col("stretch_start") + local_offset
    )
    return result.drop("stretch", "stretch_start")
