"""Apply NumPy functions to sorted groups of bounded size.

``applyInArrow`` opens an Arrow stream per group, which costs more than the computation itself when groups
are short series. Here Spark shuffles and sorts, and many groups share each Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.session import compute_partitions

Columns = dict[str, np.ndarray]
GroupFunction = Callable[[tuple, Columns], dict[str, Sequence] | None]


def extend_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    inputs: Sequence[str],
    function: GroupFunction,
    result_ddl: str,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Append the columns in ``result_ddl``. ``function(key, columns)`` runs per group and returns one value per row."""
    fields = StructType.fromDDL(result_ddl)
    column_names = list(dict.fromkeys([*keys, *order, *inputs]))
    arrow_schema = to_arrow_schema(fields)

    @arrow_udf(fields)
    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for table, starts in _rebatch_by_group(
            (pa.record_batch(list(arrays), column_names) for arrays in batches), keys
        ):
            _check_sort_order(table, [*keys, *order])
            results = _apply_to_groups(function, table, starts, keys, inputs)
            yield pa.StructArray.from_arrays(
                _to_arrow_columns(results, arrow_schema), fields=list(arrow_schema)
            )

    # Unlike mapInArrow, a UDF sends only its inputs to Python. Its result depends on neighbouring rows, so it is
    # marked nondeterministic to stop Spark from pushing filters past it or removing the preceding sort.
    sorted_rows = _sorted_groups(rows, keys, order, tasks_per_core)
    return sorted_rows.withColumn(
        "_added", process_batches.asNondeterministic()(*column_names)
    ).selectExpr("* EXCEPT (_added)", "_added.*")


def reduce_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    inputs: Sequence[str],
    function: GroupFunction,
    result_ddl: str,
    tasks_per_core: int = 1,
) -> DataFrame:
    """Reduce each group to zero or more rows containing its key and the columns in ``result_ddl``."""
    fields = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _rebatch_by_group(batches, keys):
            results = _apply_to_groups(function, table, starts, keys, inputs)
            row_counts = [
                len(result[arrow_schema[0].name]) if result else 0 for result in results
            ]
            if any(row_counts):
                key_rows = table.select(list(keys)).take(np.repeat(starts, row_counts))
                columns = [
                    *key_rows.columns,
                    *_to_arrow_columns(list(filter(None, results)), arrow_schema),
                ]
                yield from pa.table(columns, [*keys, *arrow_schema.names]).to_batches()

    input_rows = _sorted_groups(rows, keys, order, tasks_per_core).selectExpr(
        *dict.fromkeys([*keys, *inputs])
    )
    return input_rows.mapInArrow(
        process_batches, StructType([*input_rows.schema[: len(keys)], *fields])
    )


def _sorted_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], tasks_per_core: int = 1
) -> DataFrame:
    n_partitions = compute_partitions(rows.sparkSession, tasks_per_core)
    return rows.repartition(n_partitions, *keys).sortWithinPartitions(*keys, *order)


def _check_sort_order(table: pa.Table, columns: Sequence[str]) -> None:
    """Raise if rows are not sorted by ``columns``, guarding against query plan changes that drop the sort."""
    is_tied = np.ones(len(table) - 1, dtype=bool)
    for name in columns:
        previous = table[name][:-1]
        current = table[name][1:]
        if (is_tied & pc.less(current, previous).fill_null(False).to_numpy()).any():
            raise RuntimeError(f"rows reached a task out of order in {name}")
        is_tied &= pc.equal(current, previous).fill_null(False).to_numpy()


def _find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(table) - 1, dtype=bool)
    for key in keys:
        codes = pc.dictionary_encode(
            table[key].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        key_changed |= codes[1:] != codes[:-1]
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted rows on group boundaries, yielding each table with the start offsets of its groups."""
    pending_group = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        scan_offset = 0 if pending_group is None else len(pending_group) - 1
        if pending_group is not None:
            table = pa.concat_tables([pending_group, table])
        starts = np.concatenate(
            [[0], scan_offset + _find_group_starts(table.slice(scan_offset), keys)[1:]]
        )
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        pending_group = table.slice(starts[-1])
    if pending_group is not None:
        yield pending_group, np.array([0])


def _apply_to_groups(
    function: GroupFunction,
    table: pa.Table,
    starts: np.ndarray,
    keys: Sequence[str],
    inputs: Sequence[str],
) -> list:
    columns = {name: table[name].to_numpy() for name in inputs}
    group_keys = zip(*(table[key].take(starts).to_pylist() for key in keys))
    return [
        function(key, {name: values[start:end] for name, values in columns.items()})
        for key, start, end in zip(group_keys, starts, [*starts[1:], len(table)])
    ]


def _to_arrow_columns(results: list[dict], fields: pa.Schema) -> list[pa.Array]:
    """Concatenate per-group results into Arrow columns. NaN in a NumPy array becomes null."""

    def build_column(field: pa.Field) -> pa.Array:
        chunks = [result[field.name] for result in results]
        if isinstance(chunks[0], np.ndarray):
            return pa.array(np.concatenate(chunks), field.type, from_pandas=True)
        return pa.array([value for chunk in chunks for value in chunk], field.type)

    return [build_column(field) for field in fields]
