"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.bars import PRICE_COLUMNS

# Source types that are also accepted for each declared type, because they can be upcast losslessly.
_NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """An input table definition. The first column is the source's sequence number; the highest per key is current."""

    name: str
    key: tuple[str, ...]
    columns: dict[str, str]

    @property
    def serial(self) -> str:
        """The sequence column that orders the versions of a key."""
        return next(iter(self.columns))

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the declared columns, raising ``SchemaError`` if any is missing or incompatible."""
        actual_types = dict(rows.dtypes)
        errors = [
            (
                f"{name} is {actual_types[name]}, not {dtype}"
                if name in actual_types
                else f"{name} is missing"
            )
            for name, dtype in self.columns.items()
            if actual_types.get(name) not in (dtype, *_NARROWER_TYPES.get(dtype, ()))
        ]
        if errors:
            raise SchemaError(f"{self.name}: column {'; column '.join(errors)}")
        if list(actual_types.items()) == list(self.columns.items()):
            return rows
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all raw rows and enforce the declared schema."""
        return self.conform(spark.read.parquet(self.path(data_dir)))


_PRICE_COLUMNS = dict.fromkeys(PRICE_COLUMNS, "double")
_ARRIVAL_COLUMNS = {"received_at": "timestamp_ntz"}

INTRADAY_BARS = Table(
    "intraday_bars",
    ("symbol", "bar_time"),
    {"bar_id": "bigint", "symbol": "string", "bar_time": "timestamp_ntz"}
    | _PRICE_COLUMNS
    | {"volume": "bigint"}
    | _ARRIVAL_COLUMNS,
)
DAILY_BARS = Table(
    "daily_bars",
    ("symbol", "trade_date"),
    {"bar_id": "bigint", "symbol": "string", "trade_date": "date"}
    | _PRICE_COLUMNS
    | {"adj_close": "double", "volume": "bigint"}
    | _ARRIVAL_COLUMNS,
)
QUARTERLY_REVENUE = Table(
    "quarterly_revenue",
    ("symbol", "period_date"),
    {
        "report_id": "bigint",
        "symbol": "string",
        "period_date": "date",
        "revenue": "double",
    }
    | _ARRIVAL_COLUMNS,
)
INTRADAY_SIGNALS = Table(
    "intraday_signals",
    ("strategy", "symbol", "bar_time"),
    {
        "signal_id": "bigint",
        "strategy": "string",
        "symbol": "string",
        "bar_time": "timestamp_ntz",
        "side": "int",
    }
    | _ARRIVAL_COLUMNS,
)
DAILY_SIGNALS = Table(
    "daily_signals",
    ("strategy", "symbol", "trade_date"),
    {
        "signal_id": "bigint",
        "strategy": "string",
        "symbol": "string",
        "trade_date": "date",
        "side": "int",
    }
    | _ARRIVAL_COLUMNS,
)
RAW_FILES = Table(
    "raw_files",
    ("file_id",),
    {
        "file_id": "bigint",
        "file_name": "string",
        "feed": "string",
        "symbol": "string",
        "body": "string",
    }
    | _ARRIVAL_COLUMNS,
)
SEARCH_LOG = Table(
    "search_log",
    ("search_id", "candidate_no", "fold_no"),
    {
        "trial_id": "bigint",
        "search_id": "bigint",
        "candidate_no": "int",
        "fold_no": "int",
    }
    | {"params": "struct<kernel:string,c:double,gamma:double,degree:int>"}
    | dict.fromkeys(
        ("train_score", "test_score", "fit_seconds", "score_seconds"), "double"
    )
    | _ARRIVAL_COLUMNS,
)
THRESHOLD_RULES = Table(
    "threshold_rules",
    ("rule_id",),
    {
        "rule_id": "bigint",
        "rule_name": "string",
        "conditions": "array<struct<feature:string,op:string,threshold:double>>",
    },
)
