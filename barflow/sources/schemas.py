"""Schema definitions for the input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from barflow.columns import PRICES
from barflow.spec import FeatureSpec


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Stored files may omit the ``optional`` columns."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The names of the required columns."""
        return [name for name in self.schema.names if name not in self.optional]

    @property
    def types(self) -> dict[str, str]:
        """A mapping from column name to SQL type name."""
        return {field.name: field.dataType.simpleString() for field in self.schema}

    def path(self, data_dir: str) -> str:
        """Return the path of this table's Parquet file or directory under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_OHLCV = {**dict.fromkeys(PRICES, DoubleType()), "volume": LongType()}

TRADES = Table(
    "trades",
    _struct(
        trade_id=LongType(),
        symbol=StringType(),
        traded_at=TimestampNTZType(),
        price=DoubleType(),
        shares=LongType(),
        reported_at=TimestampNTZType(),
    ),
    optional=("reported_at",),
)

PROVIDER_BARS = Table(
    "provider_bars",
    _struct(
        seq=LongType(),
        symbol=StringType(),
        date=TimestampNTZType(),
        **_OHLCV,
        adj_close=DoubleType(),
        fetched_at=TimestampNTZType(),
    ),
    optional=("seq", "adj_close", "fetched_at"),
)

# The provider columns read by the feed monitor, which counts missing values as quality issues.
MONITORED_BARS = Table(
    PROVIDER_BARS.name,
    _struct(date=TimestampNTZType(), **_OHLCV, fetched_at=TimestampNTZType()),
    optional=("date", *_OHLCV),
)

ARCHIVED_BARS = Table(
    "archived_bars",
    _struct(
        seq=LongType(),
        symbol=StringType(),
        date=DateType(),
        **_OHLCV,
        adj_close=DoubleType(),
    ),
    optional=("seq", "symbol", "adj_close"),
)

PROVIDER_FILES = Table(
    "provider_files",
    _struct(
        file_id=LongType(),
        symbol=StringType(),
        fetched_at=TimestampNTZType(),
        body=StringType(),
    ),
)

LABELED_BARS = Table(
    "labeled_bars",
    _struct(
        seq=LongType(),
        symbol=StringType(),
        date=DateType(),
        **_OHLCV,
        daily_return=DoubleType(),
        next_day_return=DoubleType(),
        target=IntegerType(),
        stored_at=TimestampNTZType(),
    ),
    optional=("seq", "stored_at"),
)

PREDICTIONS = Table(
    "predictions",
    _struct(
        prediction_id=LongType(),
        model_id=LongType(),
        symbol=StringType(),
        date=DateType(),
        probability=DoubleType(),
        predicted_at=TimestampNTZType(),
    ),
)

INSTRUMENTS = Table(
    "instruments",
    _struct(
        symbol=StringType(),
        issuer=StringType(),
        sector=StringType(),
        tracked=BooleanType(),
    ),
    optional=("issuer", "sector"),
)

MODELS = Table(
    "models",
    _struct(
        model_id=LongType(),
        model_name=StringType(),
        stage=StringType(),
        registered_at=TimestampNTZType(),
        intercept=DoubleType(),
        weights=ArrayType(_struct(feature=StringType(), weight=DoubleType())),
    ),
)

FEATURE_CONFIGS = Table(
    "feature_configs",
    _struct(config_id=LongType(), config_name=StringType(), config=StringType()),
)

# DDL fragments for the schemas of output tables.
BAR_COLUMNS = (
    "symbol string, date date, open double, high double, low double, close double, "
    "volume bigint, adj_close double"
)
LABEL_COLUMNS = "daily_return double, next_day_return double, target int"
PREDICTION_KEY_COLUMNS = "model_id bigint, symbol string, date date"


def feature_columns(spec: FeatureSpec) -> str:
    """Return the DDL schema of the feature table for ``spec``."""
    return ", ".join(
        ["symbol string, date date", *(f"{name} double" for name in spec.names)]
    )
