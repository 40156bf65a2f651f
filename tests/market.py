"""A small, deliberately dirty market dataset. All symbols, prices and texts are synthetic."""

import datetime as dt
import json
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.columns import BAR_VALUES, PRICES
from barflow.sources import schemas
from barflow.spec import DEFAULT_SPEC, FeatureSpec

BUSY = "BUSY"
LONG_SERIES_SYMBOLS = (BUSY, "busy", 'a,"b"\r\n', "", " é ")
NULL_OR_NON_FINITE = (None, math.nan, math.inf, -math.inf)
TABLES = (
    schemas.TRADES,
    schemas.PROVIDER_BARS,
    schemas.PROVIDER_FILES,
    schemas.LABELED_BARS,
    schemas.PREDICTIONS,
    schemas.INSTRUMENTS,
    schemas.MODELS,
    schemas.FEATURE_CONFIGS,
)


def weekdays(start: dt.date, count: int) -> list[dt.date]:
    """Return the first ``count`` weekdays on or after ``start``."""
    days = (start + dt.timedelta(offset) for offset in range(2 * count + 2))
    return [day for day in days if day.isoweekday() <= 5][:count]


def after_close(day: dt.date, days_later: int = 0) -> dt.datetime:
    """Return a timestamp after market close (18:00), ``days_later`` days after ``day``."""
    return dt.datetime.combine(day + dt.timedelta(days_later), dt.time(18))


def write_rows(rows: Iterable[dict], table: schemas.Table, path: Path | str) -> None:
    """Write rows to a single Parquet file with the table's declared schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_market(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write all tables to ``data_dir``; any missing from ``tables`` are written empty."""
    for table in TABLES:
        write_rows(tables.get(table.name, []), table, table.path(str(data_dir)))
    return str(data_dir)


def make_dirty_market(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows keyed by table name, with far more data quality issues than the sample data."""
    rng = random.Random(seed)
    calendar = weekdays(dt.date(2023, 9, 1), 355)
    dates_by_symbol = dict.fromkeys(LONG_SERIES_SYMBOLS, calendar)
    dates_by_symbol |= {
        "ONE": calendar[-30:-29],
        "SHORT": calendar[200:222],
        "UNLISTED": calendar[:40],
    }
    history = [
        bar
        for symbol, dates in dates_by_symbol.items()
        for bar in _make_random_walk(rng, symbol, dates)
    ]
    labeled_bars = _make_labeled_bars(rng, history)
    dropped_keys = {("busy", day) for day in (calendar[50], *calendar[214:218])}
    sectors = ["Energy ", "energy", "", None, "TÉLÉCOM", "ALL", " x", "idle"]
    listed_symbols = [*LONG_SERIES_SYMBOLS, "ONE", "SHORT", "NO DATA"]
    return {
        "trades": _make_trades(rng, history),
        "provider_bars": _make_deliveries(rng, history),
        "provider_files": _make_downloads(rng),
        "labeled_bars": [
            bar
            for bar in labeled_bars
            if (bar["symbol"], bar["date"]) not in dropped_keys
        ],
        "predictions": _make_predictions(rng, labeled_bars),
        "instruments": [
            {
                "symbol": symbol,
                "sector": sector,
                "tracked": {"busy": None}.get(symbol, True),
            }
            for symbol, sector in zip(listed_symbols, sectors)
        ],
        "models": _make_models(),
        "feature_configs": [
            {"config_id": config_id, "config": text}
            for config_id, text in enumerate(make_config_texts())
        ],
    }


def make_config_texts() -> list[str | None]:
    """Return serialized feature configs. Only the first four are valid."""
    valid_json = json.dumps(FeatureSpec([3, 0], [4, 1], [2], [3], "low").to_config())
    invalid_edits = [
        ("[3, 0]", invalid_value)
        for invalid_value in (
            "[3, 3]",
            "[-1]",
            "[2.0]",
            '["2"]',
            "[true]",
            "[null]",
            "[2147483648]",
            "3",
        )
    ]
    invalid_edits += [
        ("[2]", "[1]"),
        ("[4, 1]", "[0]"),
        ('"low"', '"Low"'),
        ("true", '"true"'),
    ]
    return [
        valid_json,
        json.dumps(
            FeatureSpec([], [4], [], [], range_features=False).to_config()
            | {"note": "é"}
        ),
        json.dumps(FeatureSpec([], [], [], [], range_features=False).to_config()),
        json.dumps(FeatureSpec([2**31 - 1], [2**31 - 1], [], []).to_config()),
        *(valid_json.replace(old, new) for old, new in invalid_edits),
        *(
            valid_json[:-5],
            valid_json + " junk",
            valid_json.replace("volume_features", "other"),
            "[]",
            "",
            None,
        ),
    ]


def _make_random_walk(
    rng: random.Random, symbol: str, days: Sequence[dt.date]
) -> list[dict]:
    """Generate valid bars in which a close near the high tends to precede a positive return."""
    bars, close, drift = [], rng.uniform(20, 200), 0.0
    for index, day in enumerate(days):
        prev_close = close
        close = close * (1 + rng.gauss(drift, 0.008 + index / 15000))
        high = max(prev_close, close) * rng.uniform(1, 1.02)
        low = min(prev_close, close) * rng.uniform(0.98, 1)
        drift = ((close - low) / (high - low) - 0.5) / 40
        volume = rng.randrange(1, 10**6)
        if symbol == "busy" and 100 <= index < 125:
            high = prev_close
            low = prev_close
            close = prev_close
            volume = 0
        values = dict(
            zip(BAR_VALUES, (prev_close, high, low, close, volume, close * 0.9))
        )
        bars.append({"symbol": symbol, "date": day, **values})
    return bars


def _corrupt_bar(
    rng: random.Random, bar: dict, missing_rate: float, error_rate: float
) -> dict:
    corrupted = dict(bar)
    for name in BAR_VALUES:
        if rng.random() < missing_rate:
            corrupted[name] = (
                None if name == "volume" else rng.choice(NULL_OR_NON_FINITE)
            )
        elif rng.random() < error_rate:
            corrupted[name] = rng.choice([0, -bar[name], 2 * bar[name]])
    return corrupted


def _make_deliveries(rng: random.Random, history: Sequence[dict]) -> list[dict]:
    rows = []
    for bar in history:
        for _ in range(
            4 if bar["symbol"] == BUSY else rng.choice([0, 2, 3, *[1] * 12])
        ):
            row = _corrupt_bar(rng, bar, 0.15, 0.01)
            hour = dt.time(rng.choice([0, 0, 23]))
            row["date"] = (
                dt.datetime.combine(bar["date"], hour) if rng.random() > 0.01 else None
            )
            row["fetched_at"] = after_close(
                bar["date"], rng.choice([0, 0, 0, 0, 1, 9, 60, -2])
            )
            rows.append(row)
    rows.append(
        {
            "symbol": "UNDATED",
            "close": -1.0,
            "fetched_at": after_close(dt.date(2024, 5, 1)),
        }
    )
    # Shuffle so that the arrival order (seq) is independent of date and fetched_at.
    return [
        row | {"seq": 3 * seq - 50}
        for seq, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _make_labeled_bars(rng: random.Random, history: Sequence[dict]) -> list[dict]:
    rows = []
    for bar, next_bar in zip(history, [*history[1:], history[-1]]):
        next_return = next_bar["close"] / bar["close"] - 1
        row = _corrupt_bar(rng, bar, 0.0005, 0.002) | {
            "daily_return": bar["close"] / bar["open"] - 1,
            "next_day_return": next_return,
            "target": int(next_return > 0),
            "stored_at": after_close(bar["date"], rng.choice([1] * 20 + [45])),
        }
        if rng.random() < 0.02:
            row["target"] = rng.choice([None, 2, 1 - row["target"]])
        if rng.random() < 0.004:
            row[rng.choice(["daily_return", "next_day_return"])] = rng.choice(
                NULL_OR_NON_FINITE
            )
        rows.append(row)
    sorted_rows = sorted(rows, key=lambda row: row["stored_at"])
    return [row | {"seq": seq} for seq, row in enumerate(sorted_rows)]


def _make_predictions(rng: random.Random, labeled_bars: Sequence[dict]) -> list[dict]:
    # Model 2 (the champion) degrades from October 2024, model 1 has no predictions in some
    # months, and model 4 only starts in December 2024.
    rows = []
    for bar in labeled_bars:
        month = bar["date"].month if bar["date"].year == 2024 else 0
        skill_by_model = {2: 0.1 if month < 10 else -0.1, 3: 0.12}
        skill_by_model |= {1: 0.1} if month % 4 else {}
        skill_by_model |= {4: 0.4} if month == 12 and bar["symbol"] == BUSY else {}
        for model_id, skill in skill_by_model.items():
            for _ in range(rng.choice([0, 2, *[1] * 10])):
                probability = rng.gauss(
                    0.5 + (skill if bar["target"] == 1 else -skill), 0.2
                )
                edge_case = rng.choice(
                    [*NULL_OR_NON_FINITE, 0.0, 0.5, 1.0, 0.15, 0.3, 0.35, 0.7]
                )
                rows.append(
                    {
                        "model_id": model_id,
                        "symbol": bar["symbol"],
                        "date": bar["date"] + dt.timedelta(rng.random() < 0.02),
                        "probability": (
                            edge_case if rng.random() < 0.15 else probability
                        ),
                        "predicted_at": after_close(
                            bar["date"], rng.choice([0] * 9 + [1, 5])
                        ),
                    }
                )
    rows = [
        row | {"prediction_id": n} for n, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return rows + rng.sample(rows, 100) + [rows[0]] * 500


def _make_trades(rng: random.Random, history: Sequence[dict]) -> list[dict]:
    rows = []
    for bar in history:
        for _ in range(6 if bar["symbol"] == BUSY else rng.choice([0, 1, 2])):
            time_of_day = dt.timedelta(
                seconds=rng.choice([0, 59.999999, rng.uniform(0, 86399)])
            )
            traded_at = dt.datetime.combine(bar["date"], dt.time()) + time_of_day
            values = _corrupt_bar(rng, bar, 0.1, 0.01)
            if bar["symbol"] == BUSY and bar["date"].month == 2:
                values = dict.fromkeys(values)
            rows.append(
                {
                    "symbol": bar["symbol"] if rng.random() > 0.01 else None,
                    "traded_at": traded_at if rng.random() > 0.01 else None,
                    "price": values[rng.choice(PRICES)],
                    "shares": values["volume"],
                    "reported_at": traded_at
                    + dt.timedelta(seconds=rng.uniform(-5, 10**6)),
                }
            )
    # This local time falls in the DST gap in New York, the time zone of the test session.
    dst_gap_time = dt.datetime(2024, 3, 10, 2, 30, 5)
    burst_trade = {
        "symbol": BUSY,
        "traded_at": dst_gap_time,
        "shares": 5,
        "reported_at": dst_gap_time,
    }
    rows += [burst_trade | {"price": rng.uniform(1, 9)} for _ in range(150)]
    rows = [row | {"trade_id": n} for n, row in enumerate(rng.sample(rows, len(rows)))]
    return rows + rng.sample(rows, 200) + [rows[0]] * 500


def _make_downloads(rng: random.Random) -> list[dict]:
    headers = [
        "Date,Open,High,Low,Close,Adj Close,Volume",
        "VOLUME,close,Close,low,high,open,extra,DATE",
        "date,open,high,low,close",
        "open, high,low,close,volume",
    ]
    numbers = [
        "1.5",
        "-2",
        "100.0",
        "1e2",
        "2.5E-1",
        "15e-1",
        "0e9",
        "1e999",
        str(2**63 - 1),
    ]
    invalid_numbers = [
        "",
        "NaN",
        "inf",
        "n/a",
        " 1",
        "1.",
        ".5",
        "+1",
        "1d",
        str(2**63),
        "١",
    ]
    dates = ["2024-01-02", "2024-02-29 23:30:00-05:00", "2024-01-03T01", ""]
    invalid_dates = ["2023-02-29", "2024-1-02", " 2024-01-02", "total"]

    def make_csv_line(header: str) -> str:
        date = rng.choice(invalid_dates if rng.random() < 0.02 else dates)
        names = header.lower().split(",")
        fields = [
            date if name == "date" else rng.choice(numbers + invalid_numbers)
            for name in names
        ]
        return ",".join([*fields, "spare"][: rng.choice([3, *[len(names)] * 6, 99])])

    bodies = [
        None,
        "",
        "\n",
        "Try again later",
        headers[0],
        f"{headers[0]}\r\n,A,A\r\n",
    ]
    for header in rng.choices(headers, [5, 5, 1, 1], k=60):
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [header, *(make_csv_line(header) for _ in range(rng.randrange(12)))]
        bodies.append(line_ending.join(lines) + rng.choice(["", line_ending]))
    fetched_at = after_close(dt.date(2024, 3, 1))
    files = [(rng.choice(LONG_SERIES_SYMBOLS), body) for body in bodies]
    files += [(BUSY, _make_long_download(headers[0], seed)) for seed in range(3)]
    return [
        {"file_id": n, "symbol": symbol, "fetched_at": fetched_at, "body": body}
        for n, (symbol, body) in enumerate(files)
    ]


def _make_long_download(header: str, seed: int) -> str:
    """Generate a CSV body with unordered dates, duplicate dates and a few missing values."""
    rng = random.Random(seed)
    days = rng.choices(weekdays(dt.date(2024, 1, 2), 60), k=60)
    fields = [*map(str, range(1, 30)), "", "n/a"]
    return "\n".join(
        [header, *(",".join([str(day), *rng.choices(fields, k=6)]) for day in days)]
    )


def _make_models() -> list[dict]:
    valid_weights = [{"feature": name, "weight": -1e-7} for name in DEFAULT_SPEC.names]
    duplicate_weights = [{"feature": "close_position_in_range", "weight": 1.5}] * 2
    entries = [
        ("champion", 0.1, valid_weights),
        ("champion", 1.0, [{"feature": "close_position_in_range", "weight": -2.0}]),
        ("challenger", -1.5, duplicate_weights),
        ("challenger", 0.0, []),
        ("challenger", math.nan, valid_weights),
        ("challenger", 0.1, [{"feature": "MA_5", "weight": 1.0}]),
        ("challenger", 0.1, [None]),
        ("challenger", 0.1, None),
        ("Champion", 0.1, valid_weights),
        (None, None, None),
    ]
    common_fields = {"registered_at": after_close(dt.date(2023, 1, 2))}
    return [
        {"model_id": n, "stage": stage, "intercept": intercept, "weights": weights}
        | common_fields
        for n, (stage, intercept, weights) in enumerate(entries, start=1)
    ]
