"""Feature configuration and the ordered list of model features it defines."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

from barflow.columns import PRICES


class SizedFeatureGroup(NamedTuple):
    """A section of the JSON config that lists lags or window lengths."""

    name: str
    list_key: str
    spec_field: str
    minimum: int
    kinds: tuple[str, ...]
    input_column: str | None


# Config sections in output order. Moving averages use the configured price column.
SIZED_FEATURE_GROUPS = (
    SizedFeatureGroup(
        "lagged_returns", "lags", "lags", 0, ("return_lag",), "daily_return"
    ),
    SizedFeatureGroup(
        "moving_averages", "windows", "price_windows", 1, ("ma", "price_to_ma"), None
    ),
    SizedFeatureGroup(
        "rolling_volatility",
        "windows",
        "volatility_windows",
        2,
        ("volatility",),
        "daily_return",
    ),
    SizedFeatureGroup(
        "volume_features",
        "windows",
        "volume_windows",
        1,
        ("volume_ma", "volume_ratio"),
        "volume",
    ),
)
RANGE_GROUP = "price_features"
RANGE_KINDS = ("high_low_spread", "close_position_in_range")

_MAX_SIZE = 2**31 - 1


@dataclass(frozen=True)
class Feature:
    """A model feature: a formula (``kind``) applied to a column with a lag or window length."""

    kind: str
    parameter: int | None = None
    input_column: str | None = None

    @property
    def name(self) -> str:
        """The feature's column name, such as ``ma_20``."""
        return self.kind if self.parameter is None else f"{self.kind}_{self.parameter}"

    @property
    def group(self) -> str:
        """The config section that defines this feature."""
        return next(
            (group.name for group in SIZED_FEATURE_GROUPS if self.kind in group.kinds),
            RANGE_GROUP,
        )

    @property
    def warmup(self) -> int:
        """The number of leading nulls in a complete series. The first bar has no daily return."""
        if self.parameter is None:
            return 0
        lookback = self.parameter if self.kind == "return_lag" else self.parameter - 1
        return lookback + (self.input_column == "daily_return")


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration of the features to compute. The defaults produce 22 features.

    Settings that would cause look-ahead bias (a negative lag) or duplicate columns are rejected.
    """

    lags: tuple[int, ...] = (1, 2, 3, 5, 10)
    price_windows: tuple[int, ...] = (5, 10, 20)
    volatility_windows: tuple[int, ...] = (5, 10, 20)
    volume_windows: tuple[int, ...] = (5, 10, 20)
    price_column: str = "close"
    range_features: bool = True

    def __post_init__(self) -> None:
        for group in SIZED_FEATURE_GROUPS:
            sizes = _validate_sizes(group, getattr(self, group.spec_field))
            object.__setattr__(self, group.spec_field, sizes)
        if self.price_column not in PRICES:
            raise ValueError(
                f"moving_averages.price_col must be one of {', '.join(PRICES)}"
            )
        if not isinstance(self.range_features, bool):
            raise ValueError(f"{RANGE_GROUP}.enabled must be true or false")

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> FeatureSpec:
        """Build a spec from the five-section JSON config. Other keys are ignored."""

        def get_setting(section: str, key: str) -> Any:
            try:
                return config[section][key]
            except (KeyError, TypeError):
                raise ValueError(f"{section}.{key} is missing") from None

        return cls(
            **{
                group.spec_field: get_setting(group.name, group.list_key)
                for group in SIZED_FEATURE_GROUPS
            },
            price_column=get_setting("moving_averages", "price_col"),
            range_features=get_setting(RANGE_GROUP, "enabled"),
        )

    def to_config(self) -> dict[str, dict[str, Any]]:
        """Serialize the spec to the JSON config format read by :meth:`from_config`."""
        config: dict[str, dict[str, Any]] = {
            group.name: {group.list_key: list(getattr(self, group.spec_field))}
            for group in SIZED_FEATURE_GROUPS
        }
        config["moving_averages"]["price_col"] = self.price_column
        config[RANGE_GROUP] = {"enabled": self.range_features}
        return config

    @property
    def features(self) -> list[Feature]:
        """The features, in model input order."""
        sized_features = [
            Feature(kind, size, group.input_column or self.price_column)
            for group in SIZED_FEATURE_GROUPS
            for size in getattr(self, group.spec_field)
            for kind in group.kinds
        ]
        return sized_features + [
            Feature(kind) for kind in RANGE_KINDS if self.range_features
        ]

    @property
    def names(self) -> list[str]:
        """The feature column names, in model input order."""
        return [feature.name for feature in self.features]

    @property
    def warmup(self) -> int:
        """The number of preceding bars needed to compute all features for a row."""
        return max((feature.warmup for feature in self.features), default=0)

    @property
    def max_window(self) -> int:
        """The longest rolling window length, excluding lags."""
        return max(
            self.price_windows + self.volatility_windows + self.volume_windows,
            default=1,
        )

    def group(self, name: str) -> list[Feature]:
        """Return the features in the given config section."""
        return [feature for feature in self.features if feature.group == name]


def _validate_sizes(group: SizedFeatureGroup, sizes: Any) -> tuple[int, ...]:
    config_key = f"{group.name}.{group.list_key}"
    if not isinstance(sizes, (list, tuple)) or any(
        type(size) is not int or size > _MAX_SIZE for size in sizes
    ):
        raise ValueError(f"{config_key} must be a list of 32-bit integers")
    if any(size < group.minimum for size in sizes):
        raise ValueError(f"{config_key} must not go below {group.minimum}")
    if len(set(sizes)) < len(sizes):
        raise ValueError(f"{config_key} must not repeat a value")
    return tuple(sizes)


DEFAULT_SPEC = FeatureSpec()
# Quarterly, half-year and yearly trading-day windows, plus the 50- and 200-day moving averages.
LONG_HORIZON_SPEC = FeatureSpec(
    (), (50, 200), (63, 126, 252), (252,), range_features=False
)
