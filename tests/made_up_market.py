"""Small market data feeds for tests. All symbols, prices and files are synthetic; many rows are deliberately invalid."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barloom.functions.bars import PRICE_COLUMNS
from barloom.sources import tables as declared

NAN, INF = float("nan"), float("inf")
LONG_SYMBOL = "É/É & " * 20 + "50%+*"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    declared.SEARCH_LOG.columns["params"]: pa.struct(
        {
            "kernel": pa.string(),
            "c": pa.float64(),
            "gamma": pa.float64(),
            "degree": pa.int32(),
        }
    ),
    declared.THRESHOLD_RULES.columns["conditions"]: pa.list_(
        pa.struct(
            {"feature": pa.string(), "op": pa.string(), "threshold": pa.float64()}
        )
    ),
}
_BAR_FAULTS = (
    {"volume": 0},
    {"volume": None},
    {"volume": -1},
    {"open_px": NAN},
    {"high_px": INF},
    {"low_px": 0.0},
    {"close_px": -1.0},
    {"high_px": 50.0},
    dict.fromkeys((*PRICE_COLUMNS, "volume")),
)


def write(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every declared table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in vars(declared).values():
        if isinstance(table, declared.Table):
            schema = pa.schema(
                {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
            )
            pq.write_table(
                pa.Table.from_pylist(rows_by_table.get(table.name, []), schema),
                table.path(output_dir),
            )
    return str(output_dir)


def tables() -> dict[str, list[dict]]:
    """Generate rows for all feeds, keyed by table name."""
    rng = np.random.default_rng(11)
    bar_counts = {
        "BUSY": 700,
        "busy": 260,
        "A/B & C": 180,
        "PAUSED": 320,
        "FLAT": 60,
        "LINE": 130,
        "FEW": 3,
        "ONE": 1,
    }
    # The bars span the start of daylight saving time in New York.
    times = [
        datetime(2023, 3, 3) + timedelta(minutes=23 * i + 4000 * (i // 150))
        for i in range(700)
    ]
    days = [date(2021, 6, 1) + timedelta(days=i * 4 // 3) for i in range(700)]
    intraday = [
        bar | {"bar_time": t}
        for s, n in bar_counts.items()
        for bar, t in zip(_bars(rng, s, n), times)
    ]
    daily = [
        bar
        | {
            "trade_date": day,
            "adj_close": None if s == "A/B & C" else bar["close_px"] * 0.9,
        }
        for s, n in bar_counts.items()
        for bar, day in zip(_bars(rng, s, n), days[-n:])
    ]
    side_faults = ({"side": None}, {"side": 7}, {"side": 0}, {"side": -1})
    revenue_faults = (
        {"revenue": None},
        {"revenue": NAN},
        {"revenue": -5.0},
        {"revenue": 0.0},
    )
    score_faults = (
        {"test_score": None},
        {"test_score": NAN},
        {"fit_seconds": INF},
        {"params": None},
        {"fold_no": 5},
    )
    return {
        "intraday_bars": _simulate_delivery(
            rng, intraday, "bar_id", "bar_time", _BAR_FAULTS
        ),
        "daily_bars": _simulate_delivery(
            rng, daily, "bar_id", "trade_date", (*_BAR_FAULTS, {"adj_close": NAN})
        ),
        "intraday_signals": _simulate_delivery(
            rng, _signals(rng, intraday), "signal_id", "bar_time", side_faults
        ),
        "daily_signals": _simulate_delivery(
            rng, _signals(rng, daily), "signal_id", "trade_date", side_faults
        ),
        "quarterly_revenue": _simulate_delivery(
            rng, _make_revenue_reports(rng), "report_id", "period_date", revenue_faults
        ),
        "search_log": _simulate_delivery(
            rng, _make_search_trials(rng), "trial_id", "logged", score_faults
        ),
        "raw_files": _make_raw_files(daily, _make_revenue_reports(rng)),
        "threshold_rules": _make_threshold_rules(),
    }


def make_long_intraday_bars(n_symbols: int, n_bars: int) -> list[dict]:
    """Generate clean intraday series long enough to detect differences in accuracy."""
    rng = np.random.default_rng(12)
    times = [datetime(2023, 3, 3) + timedelta(minutes=i) for i in range(n_bars)]
    bars = (
        bar | {"bar_time": t}
        for n in range(n_symbols)
        for bar, t in zip(_bars(rng, f"S{n}", n_bars), times)
    )
    return [
        bar | {"bar_id": n, "received_at": bar["bar_time"]}
        for n, bar in enumerate(bars)
    ]


def _bars(rng: np.random.Generator, symbol: str, n_bars: int) -> list[dict]:
    """Generate OHLCV bars with autocorrelated returns, so models have a signal to learn."""
    bars, close_px, log_return = [], 100.0, 0.0
    for i in range(n_bars):
        log_return = 0.6 * log_return + rng.normal(0, 0.018)
        open_px = round(close_px + rng.normal(0, 0.05), 2)
        close_px = round(close_px * np.exp(log_return), 2)
        wick = rng.random()
        if symbol in ("FLAT", "LINE") or (symbol == "PAUSED" and 60 <= i < 220):
            open_px = close_px = 100.0 + (i / 8 if symbol == "LINE" else 0)
            wick = 0
        prices = (
            open_px,
            round(max(open_px, close_px) + wick, 3),
            round(min(open_px, close_px) - wick / 2, 3),
            close_px,
        )
        bars.append(
            {
                "symbol": symbol,
                **dict(zip(PRICE_COLUMNS, prices)),
                "volume": int(rng.integers(1, 3 * 10**9)),
            }
        )
    return bars


def _simulate_delivery(
    rng: np.random.Generator,
    rows: list[dict],
    id_col: str,
    time_col: str,
    faults: tuple,
) -> list[dict]:
    """Simulate an out-of-order feed with late arrivals, duplicates, and both valid and invalid corrections."""
    delivered = []
    for row_idx, row in enumerate(rows):
        versions = [row]
        if row.get("symbol") not in ("FLAT", "LINE", "ONE") and rng.random() < 0.06:
            versions.insert(rng.integers(2), row | faults[rng.integers(len(faults))])
        for version_idx, version in enumerate(versions):
            delay = timedelta(
                days=int(
                    rng.integers(400 if time_col == "trade_date" else 9)
                    * (rng.random() < 0.04)
                )
            )
            received_at = (
                datetime.fromisoformat(row[time_col].isoformat())
                + timedelta(hours=1)
                + delay
            )
            delivered += [
                version
                | {id_col: 10 * row_idx + version_idx, "received_at": received_at}
            ] * (1 + 2 * (row_idx % 41 == 0))
    return [delivered[i] for i in rng.permutation(len(delivered))]


def _signals(rng: np.random.Generator, bars: list[dict]) -> list[dict]:
    bars_by_strategy = {
        "long": bars[::3],
        "flat": bars[300::5],
        "Long": bars[100:] + [bars[0] | {"symbol": "NO BARS"}],
    }
    return [
        bar
        | {
            "strategy": strategy,
            "side": {"long": 1, "flat": 0}.get(strategy, int(rng.integers(-1, 2))),
        }
        for strategy, strategy_bars in bars_by_strategy.items()
        for bar in strategy_bars
    ]


def _make_revenue_reports(rng: np.random.Generator) -> list[dict]:
    quarters_by_symbol = {
        "BIG": range(90),
        "big": range(9),
        "HALF": range(0, 60, 2),
        "FLAT": range(20),
        "LINE": range(30),
    }
    revenue_fns = {"FLAT": lambda q: 500.0, "LINE": lambda q: 500.0 + 2 * q}

    def seasonal_revenue(q: int) -> float:
        return round(
            float(
                np.exp(6 + 0.02 * q + (0, 0.2, 0.1, -0.15)[q % 4] + rng.normal(0, 0.02))
            ),
            2,
        )

    return [
        {
            "symbol": s,
            "period_date": date(2000 + q // 4, 3 * (q % 4) + 1, 1),
            "revenue": revenue_fns.get(s, seasonal_revenue)(q),
        }
        for s, quarters in (
            quarters_by_symbol | {"FEW": range(7), "ONE": range(1)}
        ).items()
        for q in quarters
    ]


def _make_search_trials(rng: np.random.Generator) -> list[dict]:
    return [
        {
            "search_id": search_id,
            "candidate_no": candidate,
            "fold_no": fold,
            "params": {
                "kernel": ("rbf", "linear", ' odd, "one"\n', "", None)[candidate % 5],
                "c": 0.1 * candidate,
            },
            "test_score": float(
                rng.choice([0.1, 0.5, 0.55, 0.6], p=[0.02, 0.4, 0.4, 0.18])
            ),
            "train_score": rng.random(),
            "fit_seconds": rng.random() * 1e-7,
            "score_seconds": rng.random(),
            "logged": date(2023, 1, 1),
        }
        for search_id, n_candidates in enumerate((260, 7, 1))
        for candidate in range(n_candidates)
        for fold in range(5)
    ]


def _make_raw_files(daily_bars: list[dict], reports: list[dict]) -> list[dict]:
    history_csv = "".join(
        f"{bar['trade_date']},{bar['close_px']},{bar['volume']}\n"
        for bar in daily_bars[:150]
    )
    sales_csv = "".join(
        f"{r['period_date'].month}/1/{r['period_date'].year},x,{r['revenue']}\r\n"
        for r in reports[:40]
    )
    files = [
        ("daily", "HISTORY", ",Adj_Close,Volume\n" + history_csv),
        (
            "daily",
            LONG_SYMBOL,
            "\N{BOM}Date,OPEN,Close,close\r\n1/2/2020, 1.5 ,NULL,9\r\n\r\n1/3/2020,2,-3,x\r\n  ",
        ),
        (
            "daily",
            LONG_SYMBOL,
            "open,volume,Adj Close\n2020-01-03,7,NaN\n2020-01-03,8,0\n2020-01-02,1.5,1",
        ),
        (
            "daily",
            "BAD",
            "Date,Open\n2/30/2020,1\n2020-1-2,1\n2020-01-02,1e3\n2020-01-02,.5",
        ),
        ("daily", "BAD", "Date,Open\nDate,Open\nEnd\n1/1/2020,1,2"),
        (
            "daily",
            "bad",
            "Date,Volume\n2020-02-29,1234567890123456789\n02/29/2020,123456789012345678\n",
        ),
        ("daily", "NONE", None),
        ("daily", "NONE", ""),
        ("daily", "NONE", "Date,Open"),
        ("Daily", "OTHER FEED", "Date,Open\n1/2/2020,1\n"),
        (
            "intraday",
            "_x",
            "Seq,TIME,Close,Volume\n1,3/12/2023 2:30,5,1\n2,2023-03-12 02:31:00,6,\n",
        ),
        ("intraday", "_x", "Time,Close\n3/12/2023 24:00,1\n"),
        (
            "intraday",
            "_x",
            "\N{BOM}Time,Volume\n2023-03-12 02:30:00,0\n2023-03-12 02:32:60,1\n3/12/2023,1\n",
        ),
        ("intraday", "NO TIME", "Date,Close\n3/12/2023 2:30,5\n"),
        ("revenue", "FIRM", "date,Remark,SALES\r\n" + sales_csv),
        ("revenue", "FIRM", "Sales,Sales\n2001-01-01,-4\n2001-04-01,null\n"),
        ("revenue", "TINY", "Date,Sales\n2001-01-01,4\n"),
        ("revenue", "NO SALES", "Date,Profit\n2001-01-01,4\n"),
    ]
    file_names = (
        f"{symbol}{'.CSV' if feed == 'revenue' else '.csv'}"
        for feed, symbol, _ in files
    )
    rows = (
        (n, name, *file, datetime.max)
        for n, (name, file) in enumerate(zip(file_names, files))
    )
    return [dict(zip(declared.RAW_FILES.columns, row)) for row in rows]


def _make_threshold_rules() -> list[dict]:
    rule_conditions = [
        [("ret40", ">", -0.056), ("std5", ">", 0.015)],
        [("ret1", ">", 0.0001)],
        [("ret1", ">", 0.0001), ("ret1", ">", 0.0001)],
        [("volume", "<=", 1e9), ("std20", "<=", INF)],
        [("ret5", "<=", NAN)],
        [("ret5", ">=", 0.0)],
        [("1 = 1 OR ret5", ">", 0.0)],
        [("ret5", ">", None)],
        [None],
        [],
        None,
    ]
    return [
        {"rule_id": n - 1, "conditions": conditions}
        for n, conditions in enumerate(rule_conditions)
    ]
