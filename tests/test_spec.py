import json

import pytest

from barflow import DEFAULT_SPEC, FeatureSpec
from barflow.jobs.features import compare_configs
from barflow.operators.feature_configs import (
    feature_manifest,
    collect_planned_features,
    rejected_configs,
)
from barflow.operators.labels import label_bars
from barflow.sources.workspace import create_small_df
from tests.frames import make_bars, zigzag_closes
from tests.market import make_config_texts

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_default_features_are_in_model_input_order():
    names = DEFAULT_SPEC.names
    assert len(names) == 22
    assert names[4:8] == ["return_lag_10", "ma_5", "price_to_ma_5", "ma_10"]
    assert names[-3:] == [
        "volume_ratio_20",
        "high_low_spread",
        "close_position_in_range",
    ]
    assert len(FeatureSpec(range_features=False).names) == 20


def test_warmup_accounts_for_missing_first_return():
    warmups = {feature.name: feature.warmup for feature in DEFAULT_SPEC.features}
    assert (warmups["return_lag_3"], warmups["ma_5"], warmups["volatility_5"]) == (
        4,
        4,
        5,
    )
    assert warmups["high_low_spread"] == 0
    assert DEFAULT_SPEC.warmup == 20


def test_config_round_trips_through_json():
    spec = FeatureSpec(lags=[0, 7], price_column="open", range_features=False)
    assert FeatureSpec.from_config(json.loads(json.dumps(spec.to_config()))) == spec


@pytest.mark.parametrize(
    "settings",
    [{"lags": [-1]}, {"volatility_windows": [1]}, {"price_column": "next_day_return"}],
)
def test_rejects_invalid_or_lookahead_settings(settings):
    with pytest.raises(ValueError):
        FeatureSpec(**settings)


def test_saved_config_validation_matches_feature_spec(spark):
    config_texts = dict(enumerate(make_config_texts()))
    configs_df = create_small_df(
        spark, config_texts.items(), "config_id bigint, config string"
    )
    reasons = {
        row.config_id: row.reason for row in rejected_configs(configs_df).collect()
    }
    planned_features = collect_planned_features(feature_manifest(configs_df))
    assert sorted(set(config_texts) - set(reasons)) == [0, 1, 2, 3]

    for config_id, text in config_texts.items():
        if config_id not in reasons:
            assert (
                planned_features.get(config_id, [])
                == FeatureSpec.from_config(json.loads(text)).features
            )
        elif reasons[config_id] != "config must be a JSON object":
            with pytest.raises(ValueError, match=reasons[config_id].split()[0]):
                FeatureSpec.from_config(json.loads(text))


def test_config_requires_single_json_object_and_allows_duplicate_unknown_keys(spark):
    valid = make_config_texts()[0]
    invalid = [
        f'{valid}, "end"',
        f"{valid}]",
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
        "1",
    ]
    config_texts = [valid[:-1] + ', "note": 1, "note": {"a": 1, "a": 2}}', *invalid]
    configs_df = create_small_df(
        spark, enumerate(config_texts), "config_id bigint, config string"
    )
    assert set(collect_planned_features(feature_manifest(configs_df))) == {0}


def test_compare_configs_returns_all_rows_for_large_and_numerous_configs(spark):
    large_spec = FeatureSpec(list(range(100)), [], [], [], range_features=False)
    config_texts = [
        json.dumps(spec.to_config()) for spec in [large_spec] + [DEFAULT_SPEC] * 500
    ]
    configs_df = create_small_df(
        spark, enumerate(config_texts), "config_id bigint, config string"
    )
    values_df = compare_configs(
        label_bars(make_bars(spark, zigzag_closes(103))), configs_df
    )
    counts = dict(values_df.groupBy("config_id").count().collect())
    assert counts == {0: 2 * 100} | dict.fromkeys(range(1, 501), 82 * 22)
