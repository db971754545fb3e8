"""Small relational helpers that take SQL expressions and handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, from_json, lit, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.values import array, number, struct
from barloom.functions.windows import window
from barloom.session import compute_partitions, get_max_task_rows
from barloom.storage import materialize

MAX_BROADCAST_KEYS = 100_000
N_SALT_BUCKETS = 256


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def union(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, frames)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small configuration table embedded in the query plan, so Spark knows its size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def attach(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join a lookup table with one row per key. Without keys, add its single row as literal columns."""
    if keys:
        return rows.join(lookup, list(keys))
    json_row = lookup.select(to_json(F.struct("*"))).first()
    constants = from_json(lit(json_row[0] if json_row else "{}"), lookup.schema)
    return rows.where(lit(json_row is not None)).withColumns(
        {name: constants[name] for name in lookup.columns}
    )


def explode_variants(
    name: str, columns_by_value: Mapping[object, Mapping[str, str]]
) -> str:
    """Build a SQL generator that explodes each row into one row per value of ``name``, with that value's columns."""
    return f"inline({array(struct(**{name: repr(value)}, **columns) for value, columns in columns_by_value.items())})"


def get_latest_versions(
    rows: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest version for each key. Rows with equal versions must be exact duplicates.

    Uses an aggregate rather than a window, so any number of duplicates is combined before the shuffle and
    unused columns are pruned from the scan.
    """
    latest_exprs = {
        name: f"max_by({name}, {version_col})"
        for name in rows.columns
        if name not in key
    }
    return aggregate(rows, key, **latest_exprs)


def collect_random_sample(
    rows: DataFrame, sample_size: int, n_rows: int, level: str = "_draw"
) -> list[Row]:
    """Collect the ``sample_size`` rows with the lowest random ``_draw``, in ascending order.

    ``level`` must increase with ``_draw`` and be uniform from 0 to 1. Rows above a conservative cutoff are only
    sorted if too few fall below it, so the row count estimate ``n_rows`` affects the runtime but not the result.
    """
    if (cutoff := (2 * sample_size + 100) / max(n_rows, 1)) < 1:
        sample = (
            rows.where(f"{level} < {number(cutoff)}")
            .orderBy("_draw")
            .limit(sample_size)
            .collect()
        )
        if len(sample) == sample_size:
            return sample
    return rows.orderBy("_draw").limit(sample_size).collect()


def find_missing_keys(
    expected: DataFrame, actual: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the distinct keys that occur in ``expected`` but not in ``actual``."""
    flagged = expected.selectExpr(*keys, "false AS _covered").union(
        actual.selectExpr(*keys, "true")
    )
    return (
        aggregate(flagged, keys, _covered="max(_covered)")
        .where("NOT _covered")
        .drop("_covered")
    )


def repeat_rows(
    rows: DataFrame,
    times: str,
    index_col: str | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Repeat each row ``times`` times, with an optional zero-based index. Large counts are split across tasks."""
    spark = rows.sparkSession
    chunk_size = rows_per_task or get_max_task_rows(spark)
    chunks = rows.where(f"{times} > 0").selectExpr(
        "*", f"explode(sequence(0L, {times} - 1, {chunk_size}L)) AS _from"
    )
    explode_expr = f"explode(sequence(_from, least(_from + {chunk_size}, {times}) - 1)) AS {index_col or '_copy'}"
    return (
        chunks.repartition(compute_partitions(spark))
        .selectExpr("*", explode_expr)
        .drop("_from", "_copy")
    )


def deduplicate_and_split_by_size(
    sent: DataFrame, keys: Sequence[str], order: Sequence[str], version_col: str
) -> list[DataFrame]:
    """Keep the latest version per ``keys`` and ``order``. Return the small groups, then the large groups if any.

    A group is small if it fits in one task, duplicates included. It is deduplicated with a single sort, and later
    steps reuse its partitioning and sort order. The partition count scales with the row count.
    """
    small_groups, large_groups, n_small_rows = _split_and_count(sent, keys, sent)
    window_spec = window(keys, [*order, f"{version_col} DESC"])
    is_duplicate = " AND ".join(
        f"lag({name}) OVER ({window_spec}) <=> {name}" for name in order
    )
    repartitioned = small_groups.repartition(
        compute_partitions(sent.sparkSession, rows=n_small_rows), *keys
    )
    latest = (
        repartitioned.selectExpr("*", f"{is_duplicate} AS _is_old")
        .where("NOT _is_old")
        .drop("_is_old")
    )
    return (
        [latest]
        if large_groups is None
        else [latest, get_latest_versions(large_groups, [*keys, *order], version_col)]
    )


def split_by_size(
    rows: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and groups that do not (None if there are none).

    Group sizes are counted in ``sized_by`` if given: any cheaper DataFrame with at least as many rows per key.
    The keys of the large groups are broadcast if there are few of them; otherwise a salted join is used.
    """
    return _split_and_count(rows, keys, rows if sized_by is None else sized_by)[:2]


def _split_and_count(
    rows: DataFrame, keys: Sequence[str], sized_by: DataFrame
) -> tuple[DataFrame, DataFrame | None, int]:
    """Split rows as in ``split_by_size`` and also return the total row count of the small groups."""
    spark = rows.sparkSession
    sizes = aggregate(sized_by, keys, _size="count(*)")
    is_large = f"_size > {get_max_task_rows(spark)}"
    masked_sizes = with_columns(
        sizes,
        _fits=f"NOT {is_large}",
        **{name: f"if({is_large}, {name}, NULL)" for name in keys},
    )
    totals = aggregate(masked_sizes, [*keys, "_fits"], _size="sum(_size)")
    totals = totals.orderBy(desc("_fits")).limit(MAX_BROADCAST_KEYS + 2).toArrow()
    hot_keys = totals.filter(~pc.field("_fits"))
    n_small_rows = sum(totals["_size"].filter(totals["_fits"]).to_pylist())
    if len(hot_keys) == 0:
        return rows, None, n_small_rows
    if not keys:
        return rows.limit(0), rows, 0
    if len(hot_keys) <= MAX_BROADCAST_KEYS:
        hot_keys_df, join_keys = broadcast(spark.createDataFrame(hot_keys)), list(keys)
    else:
        hot_keys_df = materialize(sizes.where(is_large)).selectExpr(
            *keys, f"explode(sequence(0L, {N_SALT_BUCKETS - 1}L)) AS _salt"
        )
        rows, join_keys = with_columns(
            rows, _salt=f"bigint(spark_partition_id() % {N_SALT_BUCKETS})"
        ), [*keys, "_salt"]
    return (
        *(
            rows.join(hot_keys_df, join_keys, how).drop("_salt")
            for how in ("left_anti", "left_semi")
        ),
        n_small_rows,
    )
