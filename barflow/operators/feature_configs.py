"""Validate and evaluate saved feature configs, stored as JSON strings in the ``config`` column."""

from collections.abc import Mapping, Sequence
from itertools import batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    inline,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)

from barflow.columns import BAR_KEY, LABELED_VALUES, PRICES
from barflow.functions.numeric import all_not_null, nested_literal, null_as_false
from barflow.functions.rolling import date_window
from barflow.operators.features import compute_features, repartition_for_long_windows
from barflow.spec import (
    RANGE_GROUP,
    RANGE_KINDS,
    SIZED_FEATURE_GROUPS,
    Feature,
    SizedFeatureGroup,
)

_FEATURES_PER_CHUNK = 80
_PRICE_COLUMN = "moving_averages.price_col"
_RANGE_ENABLED_KEY = f"{RANGE_GROUP}.enabled"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}


def rejected_configs(configs: DataFrame) -> DataFrame:
    """Return the invalid configs, each with its first validation error in ``reason``."""
    return (
        _review(configs).filter("reason IS NOT NULL").select(*configs.columns, "reason")
    )


def feature_manifest(configs: DataFrame) -> DataFrame:
    """List the features of each valid config, numbered from 1 in model input order."""
    range_entries = [
        _build_manifest_entry(lit(kind), kind, RANGE_GROUP, lit(None), lit(None))
        for kind in RANGE_KINDS
    ]
    entries = concat(
        *map(_windowed_feature_entries, SIZED_FEATURE_GROUPS),
        F.filter(array(*range_entries), lambda _: col("range_features")),
    )
    valid_configs = _review(configs).filter("reason IS NULL")
    exploded = valid_configs.select(
        "config_id", posexplode(entries).alias("index", "entry")
    )
    return exploded.select("config_id", (col("index") + 1).alias("ordinal"), "entry.*")


def collect_planned_features(manifest: DataFrame) -> dict[int, list[Feature]]:
    """Collect each config's features. Identical feature lists are fetched once and shared."""
    entry = struct("ordinal", "kind", "parameter", "input_column")
    entry_lists = manifest.groupBy("config_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    features_by_config: dict[int, list[Feature]] = {}
    for entries, config_ids in (
        entry_lists.groupBy("entries").agg(collect_list("config_id")).collect()
    ):
        features_by_config |= dict.fromkeys(
            config_ids, [Feature(*entry[1:]) for entry in entries]
        )
    return features_by_config


def add_feature_values(
    labeled_bars: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Add ``values``, an array of feature values, in chunks to keep the query plan small."""
    bars = repartition_for_long_windows(labeled_bars, features)
    df = bars.withColumn("values", array().cast("array<double>"))
    for chunk in batched(enumerate(features), _FEATURES_PER_CHUNK):
        columns = {f"_feature_{index}": feature for index, feature in chunk}
        df = compute_features(df, columns, date_window(df))
        df = df.withColumn("values", concat("values", array(*columns))).drop(*columns)
    return df


def compute_features_by_config(
    labeled_bars: DataFrame, features_by_config: Mapping[int, Sequence[Feature]]
) -> DataFrame:
    """Compute each config's features in long format, for the rows complete under that config.

    All configs share one shuffle and one sort of the bars. A feature used by several configs is
    computed once.
    """
    config_ids_by_features: dict[tuple[Feature, ...], list[int]] = {}
    for config_id, features in features_by_config.items():
        config_ids_by_features.setdefault(tuple(features), []).append(config_id)
    slot_by_feature = {
        feature: slot
        for slot, feature in enumerate(dict.fromkeys(chain(*config_ids_by_features)))
    }
    values_df = add_feature_values(labeled_bars, list(slot_by_feature))

    config_slots = nested_literal(
        [
            {"ids": ids, "slots": [slot_by_feature[f] for f in features]}
            for features, ids in config_ids_by_features.items()
        ],
        "array<struct<ids array<bigint>, slots array<int>>>",
    )
    feature_names = nested_literal(
        [feature.name for feature in slot_by_feature], "array<string>"
    )
    values, slot = col("values"), col("slot")
    return (
        values_df.filter(all_not_null(LABELED_VALUES))
        .select(*BAR_KEY, "values", inline(config_slots))
        .filter(forall("slots", lambda slot: values[slot].isNotNull()))
        .withColumn("slot", explode("slots"))
        .select(
            explode("ids").alias("config_id"),
            *BAR_KEY,
            feature_names[slot].alias("feature"),
            values[slot].alias("feature_value"),
        )
    )


def _review(configs: DataFrame) -> DataFrame:
    """Validate configs, adding a typed column per setting and ``reason`` (null when valid)."""
    settings = {
        group.spec_field: _get_typed_setting(
            _path(group), "array<int>", "ARRAY<BIGINT>", "ARRAY<VOID>"
        )
        for group in SIZED_FEATURE_GROUPS
    }
    settings["price_column"] = _get_typed_setting(_PRICE_COLUMN, "string", "STRING")
    settings["range_features"] = _get_typed_setting(
        _RANGE_ENABLED_KEY, "boolean", "BOOLEAN"
    )

    reason = when(isnull("document"), "config must be a JSON object")
    for group in SIZED_FEATURE_GROUPS:
        sizes = col(group.spec_field)
        path = _path(group)
        is_int_array = null_as_false(forall(sizes, isnotnull))
        reason = (
            reason.when(~is_int_array, f"{path} must be a list of 32-bit integers")
            .when(
                array_min(sizes) < group.minimum,
                f"{path} must not go below {group.minimum}",
            )
            .when(array_distinct(sizes) != sizes, f"{path} must not repeat a value")
        )
    is_price_column = null_as_false(col("price_column").isin(*PRICES))
    reason = reason.when(
        ~is_price_column, f"{_PRICE_COLUMN} must be one of {', '.join(PRICES)}"
    )
    reason = reason.when(
        isnull("range_features"), f"{_RANGE_ENABLED_KEY} must be true or false"
    )
    parsed = configs.withColumn("document", _parse_config_json(col("config")))
    return parsed.withColumns(settings).withColumn("reason", reason)


def _parse_config_json(json_text: Column) -> Column:
    """Parse the settings as variants. Return null unless the text is exactly one JSON object."""
    fields_by_section: dict[str, list[str]] = {}
    for path in (*map(_path, SIZED_FEATURE_GROUPS), _PRICE_COLUMN, _RANGE_ENABLED_KEY):
        section, key = path.split(".")
        fields_by_section.setdefault(section, []).append(f"{key} variant")
    schema = ", ".join(
        f"{name} struct<{', '.join(fields)}>"
        for name, fields in fields_by_section.items()
    )
    # Parsers stop after the first value, so detect trailing content via the length of a wrapping array.
    wrapped_arrays = (
        concat(lit("["), json_text, lit(suffix)) for suffix in ("]", ",0]")
    )
    length, length_with_sentinel = map(json_array_length, wrapped_arrays)
    corrupt_record = from_json(json_text, "_fault string", _STRICT_JSON_OPTIONS)[
        "_fault"
    ]
    is_single_object = (
        (length == 1) & (length_with_sentinel == 2) & corrupt_record.isNull()
    )
    return when(is_single_object, from_json(json_text, schema, _STRICT_JSON_OPTIONS))


def _path(group: SizedFeatureGroup) -> str:
    return f"{group.name}.{group.list_key}"


def _get_typed_setting(path: str, data_type: str, *json_types: str) -> Column:
    """Return a setting if its type is in ``json_types``; a plain cast would coerce "5" to 5."""
    raw_value = col(f"document.{path}")
    typed_value = try_variant_get(raw_value, "$", data_type)
    return when(schema_of_variant(raw_value).isin(*json_types), typed_value)


def _windowed_feature_entries(group: SizedFeatureGroup) -> Column:
    input_column = (
        lit(group.input_column) if group.input_column else col("price_column")
    )

    def build_entries(size: Column) -> Column:
        names = {
            kind: concat(lit(f"{kind}_"), size.cast("string")) for kind in group.kinds
        }
        return array(
            *(
                _build_manifest_entry(name, kind, group.name, size, input_column)
                for kind, name in names.items()
            )
        )

    return flatten(transform(group.spec_field, build_entries))


def _build_manifest_entry(
    name: Column, kind: str, group: str, parameter: Column, input_column: Column
) -> Column:
    return struct(
        name.alias("feature"),
        lit(group).alias("feature_group"),
        parameter.cast("int").alias("parameter"),
        input_column.cast("string").alias("input_column"),
        lit(kind).alias("kind"),
    )
