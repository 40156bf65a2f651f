"""Champion/challenger evaluation. Two models are compared only on rows that both predicted."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from barflow.columns import BAR_KEY
from barflow.functions.bars import month_start
from barflow.functions.numeric import named
from barflow.functions.scores import is_correct, share, squared_error
from barflow.operators.registry import CHALLENGER, CHAMPION, get_serving_models
from barflow.sources.workspace import broadcast_if_small

# Promotion thresholds: minimum shared rows, and minimum hit lead as a fraction of those rows.
MIN_SHARED_ROWS = 100
MIN_LEAD = Fraction(1, 100)

# The equivalent thresholds for a single symbol and month, measured in days and in hits.
MIN_SHARED_DAYS = 15
MIN_MONTHLY_HIT_LEAD = 2


def compare_models(scored: DataFrame, models: DataFrame) -> DataFrame:
    """Compare each challenger with each champion and assign a verdict: too_few, promote or keep.

    Models are paired within each bar's group, so the prediction log is scanned only once.
    """
    model_stages = get_serving_models(models).select("model_id", "stage")
    stages = (CHAMPION, CHALLENGER)

    def build_pairs(groups: GroupedData, hit: Column, error: Column) -> DataFrame:
        score = struct("model_id", hit.alias("hit"), error.alias("error"))
        aggs = {
            stage: collect_list(when(col("stage") == stage, score)) for stage in stages
        }
        scores = groups.agg(*named(aggs)).withColumn(CHAMPION, explode(CHAMPION))
        return scores.withColumn(CHALLENGER, explode(CHALLENGER))

    by_bar = scored.join(broadcast_if_small(model_stages), "model_id").groupBy(*BAR_KEY)
    # Add a null placeholder row per pair, so that pairs with no shared bars are still reported.
    placeholders = build_pairs(model_stages.groupBy(), lit(None), lit(None))
    results = (
        build_pairs(by_bar, is_correct(), squared_error())
        .select(*stages)
        .unionAll(placeholders)
        .groupBy(*(col(f"{stage}.model_id").alias(f"{stage}_id") for stage in stages))
        .agg(
            count("champion.hit").alias("shared_rows"),
            expr("count_if(champion.hit AND NOT challenger.hit) AS champion_only_hits"),
            expr(
                "count_if(challenger.hit AND NOT champion.hit) AS challenger_only_hits"
            ),
            *(
                share(col(f"{stage}.hit")).alias(f"{stage}_accuracy")
                for stage in stages
            ),
            *(avg(f"{stage}.error").alias(f"{stage}_brier") for stage in stages),
        )
    )
    shared_rows = col("shared_rows")
    verdict = (
        when(shared_rows < MIN_SHARED_ROWS, "too_few")
        .when(
            _hit_lead() * MIN_LEAD.denominator >= shared_rows * MIN_LEAD.numerator,
            "promote",
        )
        .otherwise("keep")
    )
    return results.withColumn("verdict", verdict)


def evaluate_challengers(
    scored: DataFrame, models: DataFrame, champion_id: int | None
) -> DataFrame:
    """Return each challenger's ``shared_rows``, ``hit_lead`` and ``verdict`` against a champion."""
    candidates = models.filter(
        (col("stage") == CHALLENGER) | (col("model_id") == champion_id)
    )
    return compare_models(scored, candidates).select(
        "challenger_id",
        "champion_id",
        "shared_rows",
        _hit_lead().alias("hit_lead"),
        "verdict",
    )


def select_best_challenger(evaluations: DataFrame) -> Row | None:
    """Return the qualifying promotion with the largest hit lead per shared row, if any."""
    lead_per_row = col("hit_lead").cast("decimal(18)") / col("shared_rows").cast(
        "decimal(18)"
    )
    ranked = evaluations.filter("verdict = 'promote'").orderBy(
        lead_per_row.desc(), "challenger_id"
    )
    promotions = ranked.drop("verdict").toDF(
        "promoted_id", "retired_id", "shared_rows", "hit_lead"
    )
    return promotions.first()


def update_model_stage(models: DataFrame, condition: Column, stage: str) -> DataFrame:
    """Set ``stage`` on the models that match ``condition``, leaving the others unchanged."""
    return models.withColumn("stage", when(condition, stage).otherwise(col("stage")))


def replay_champion_history(scored: DataFrame) -> DataFrame:
    """Replay monthly champion selection per symbol; each month's winner is the next incumbent.

    Each model's month is encoded as two bitmasks, days scored and days predicted correctly, so any
    two models can be compared without a join. A symbol then has one entry per month and model.
    """
    day_bit = expr("shiftleft(1L, dayofmonth(date))")
    monthly_masks = scored.groupBy("symbol", month_start(), "model_id").agg(
        bit_or(day_bit).alias("days"),
        bit_or(when(is_correct(), day_bit).otherwise(0)).alias("hits"),
    )
    symbol_months = (
        monthly_masks.repartition("symbol")
        .groupBy("symbol", "month_start")
        .agg(collect_list(struct("model_id", "days", "hits")).alias("models"))
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct("month_start", "models"))).alias("months"))
    )

    def append_outcome(history: Column, month: Column) -> Column:
        previous_winner = try_element_at(history, lit(-1))["winner_id"]
        incumbent = coalesce(previous_winner, array_min(month["models"]["model_id"]))
        outcome = struct(
            month["month_start"].alias("month_start"),
            incumbent.alias("incumbent_id"),
            _monthly_winner(month["models"], incumbent).alias("winner_id"),
        )
        return array_append(history, outcome)

    empty_history = array().cast(
        "array<struct<month_start date, incumbent_id bigint, winner_id bigint>>"
    )
    outcomes = symbol_months.select(
        "symbol", inline(aggregate("months", empty_history, append_outcome))
    )
    return outcomes.withColumn("replaced", col("incumbent_id") != col("winner_id"))


def _hit_lead() -> Column:
    return col("challenger_only_hits") - col("champion_only_hits")


def _monthly_winner(models: Column, incumbent_id: Column) -> Column:
    incumbent = get(
        F.filter(models, lambda model: model["model_id"] == incumbent_id), 0
    )

    def build_sort_key(model: Column) -> Column:
        """Return a sort key that puts the best model first, or null if it does not qualify."""
        shared_days = model["days"].bitwiseAND(incumbent["days"])
        hits, incumbent_hits = (
            bit_count(m["hits"].bitwiseAND(shared_days)) for m in (model, incumbent)
        )
        qualifies = (bit_count(shared_days) >= MIN_SHARED_DAYS) & (
            hits - incumbent_hits >= MIN_MONTHLY_HIT_LEAD
        )
        margin = when(incumbent.isNull(), bit_count(model["hits"])).otherwise(
            hits - incumbent_hits
        )
        sort_key = struct(
            (-margin).alias("weakness"), model["model_id"].alias("model_id")
        )
        return when(incumbent.isNull() | qualifies, sort_key)

    return coalesce(
        array_min(transform(models, build_sort_key))["model_id"], incumbent_id
    )
