"""The end-to-end model lifecycle: ingest, predict, settle, monitor, retrain and promote.

Each day, the serving models score that day's bars using point-in-time data, and labels are joined
as they arrive. On review days, the gates determine retraining and promotion.

Models do not change between reviews, so a backfill processes the days between two reviews as one
batch and stores the same results as daily runs would have.

Every upsert uses the ordinal of the step's last day as its version, and the run log is written
last. This makes steps idempotent: on retry, completed writes are skipped and the remaining writes
read the same state as in the failed attempt.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, to_date, when

from barflow.columns import BAR_KEY, PREDICTION_KEY
from barflow.functions.numeric import all_not_null
from barflow.functions.scores import is_correct, share
from barflow.jobs.governance import promotions_table, registry_table
from barflow.jobs.ingest import MergedBars
from barflow.jobs.serving import REPLAY_COLUMNS, get_servable_models
from barflow.models.linear import fit_logistic
from barflow.operators.conform import HISTORY_DAYS, Symbols, filter_symbols
from barflow.operators.contests import (
    MIN_SHARED_ROWS,
    select_best_challenger,
    evaluate_challengers,
    update_model_stage,
)
from barflow.operators.drift import PSI_THRESHOLD, compute_decile_edges, compute_psi
from barflow.operators.features import add_features
from barflow.operators.point_in_time import (
    add_known_date,
    add_label_settlement_date,
    build_daily_versions,
    build_serving_inputs,
    stored_bars_to_versions,
)
from barflow.operators.registry import (
    CHALLENGER,
    CHAMPION,
    RETIRED,
    get_champion_id,
    score_with_models,
    get_serving_models,
)
from barflow.sources.keyed_table import KeyedTable
from barflow.sources.lookup import KeyLookup, DateSpan
from barflow.sources.schemas import MODELS, feature_columns
from barflow.sources.workspace import (
    broadcast_if_small,
    cached,
    materialize,
    create_small_df,
)
from barflow.spec import DEFAULT_SPEC, FeatureSpec

_LOG_COLUMNS = (
    "run_day date, new_predictions bigint, settled bigint, pending bigint, champion_id bigint, "
    "reviewed boolean, champion_accuracy double, max_psi double, retrain_reason string, "
    "retrained_id bigint, promoted_id bigint"
)
_DAY = dt.timedelta(1)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LifecyclePolicy:
    """Schedule and thresholds for reviewing, retraining and retiring models.

    Attributes:
        review_days: Days between reviews; 1 for a daily review. Reviews fall on fixed dates,
            which are Sundays if this is a multiple of 7.
        window_days: Length of the trailing window used to evaluate models and feature drift.
        baseline_days: Length of the drift baseline period that precedes the evaluation window.
        training_days: Length of the trailing window used to train a new model.
        min_accuracy: Accuracy at or below which the champion is considered failing.
        max_psi: Population stability index (PSI) above which a feature has drifted.
        trial_days: Days a challenger has to be promoted before it is retired. No other
            challenger is trained during its trial period.
    """

    review_days: int = 28
    window_days: int = 56
    baseline_days: int = 365
    training_days: int = HISTORY_DAYS
    min_accuracy: float = 0.5
    max_psi: float = PSI_THRESHOLD
    trial_days: int = 28


class Lifecycle:
    """Runs the lifecycle steps and manages their state tables under one output directory."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        spec: FeatureSpec = DEFAULT_SPEC,
        policy: LifecyclePolicy = LifecyclePolicy(),
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.policy = policy
        self.bars = MergedBars(spark, output_dir)
        self.inputs = KeyedTable(
            spark,
            f"{output_dir}/inputs",
            f"{feature_columns(spec)}, target int",
            BAR_KEY,
        )
        self.outcomes = KeyedTable(
            spark, f"{output_dir}/outcomes", REPLAY_COLUMNS, PREDICTION_KEY
        )
        self.registry = registry_table(spark, output_dir)
        self.promotions = promotions_table(spark, output_dir)
        self.run_log = KeyedTable(
            spark, f"{output_dir}/run_log", _LOG_COLUMNS, ["run_day"]
        )

    def run(
        self,
        start: dt.date,
        end: dt.date,
        deliveries: DataFrame,
        symbols: Symbols,
        models: DataFrame,
    ) -> DataFrame:
        """Process the unprocessed days in ``[start, end)`` and return the full run log.

        The first run loads the history before ``start`` without scoring it, and seeds the
        registry from ``models``. Later runs resume after the last completed day. In the log,
        ``settled`` and ``pending`` are running totals over all predictions.
        """
        if self.registry.latest_version() is None:
            is_extra_champion = (col("stage") == CHAMPION) & (
                col("model_id") != get_champion_id(models)
            )
            self.registry.upsert(update_model_stage(models, is_extra_champion, RETIRED))
        days = _date_range(start, end - _DAY)
        bars_version = self.bars.table.latest_version()
        resume_days = [dt.date.fromordinal(bars_version)] if bars_version else []
        for last_day in (*resume_days, *filter(self._is_review_day, days), *days[-1:]):
            if last_day.toordinal() >= self.run_log.next_version():
                self._advance(start, last_day, filter_symbols(deliveries, symbols))
        return self.run_log.read()

    def _is_review_day(self, day: dt.date) -> bool:
        return day.toordinal() % self.policy.review_days == 0

    def _advance(
        self, start: dt.date, last_day: dt.date, deliveries: DataFrame
    ) -> None:
        version = last_day.toordinal()
        run_log_df = self.run_log.read()
        first_run_day, previous_entry = run_log_df.agg(
            F.min("run_day"), F.max(struct("*"))
        ).first()
        first_day = previous_entry.run_day + _DAY if previous_entry else start
        registry = self.registry.read(before=version)
        champion_id = get_champion_id(registry)
        serving_models = get_servable_models(registry, self.spec)

        incoming = add_known_date(
            deliveries, first_day if previous_entry else None, last_day + _DAY
        )
        if previous_entry:
            # Each step reads its batch six times, and batches after the initial load are small.
            incoming = materialize(incoming)
        self.bars.merge(incoming, version)
        with cached(self._revised_inputs(incoming, version)) as revised:
            self.inputs.upsert(
                revised, version, remove_if=~all_not_null(self.spec.names)
            )
            self._settle(
                self._predict(incoming, first_day, version, serving_models),
                revised,
                version,
            )

        entries = self._count_outcomes(first_day, last_day, previous_entry)
        if self._is_review_day(last_day):
            entries[-1] |= self._review(
                last_day, first_run_day or start, registry, champion_id, serving_models
            )
        columns = self.run_log.schema.names
        rows = [
            [*map(({"champion_id": champion_id} | entry).get, columns)]
            for entry in entries
        ]
        self.run_log.upsert(create_small_df(self.spark, rows, _LOG_COLUMNS), version)
        log.info("finished %s", entries[-1])

    def _revised_inputs(self, incoming: DataFrame, version: int) -> DataFrame:
        """Recompute the features and labels affected by a merge.

        ``labeled_on`` is the date on which a later bar first arrived.
        """
        known_dates = incoming.groupBy(*BAR_KEY).agg(
            F.min("known_on").alias("known_on")
        )
        series = self.bars.changed_series(
            version, lookback=self.spec.warmup, lookahead=1
        )
        labeled = add_label_settlement_date(
            series.join(known_dates, list(BAR_KEY), "left")
        )
        revised = add_features(labeled, self.spec).filter("stale")
        return revised.withColumnRenamed("settled_on", "labeled_on")

    def _predict(
        self,
        incoming: DataFrame,
        first_day: dt.date,
        version: int,
        models: Sequence[Row],
    ) -> DataFrame:
        """Score only the bars that arrived on their bar date, which rules out label leakage."""
        previous_day = lit(first_day - _DAY)
        stored_bars = self.bars.reached_by(
            incoming, self.spec.warmup + 1, before=version
        )
        versions = build_daily_versions(incoming, greatest("known_on", previous_day))
        versions = materialize(
            versions.unionByName(stored_bars_to_versions(stored_bars, previous_day))
        )
        inputs = build_serving_inputs(versions, self.spec)
        start_dates = [
            (m.model_id, max(first_day, m.registered_at.date())) for m in models
        ]
        start_dates_df = create_small_df(
            self.spark, start_dates, "model_id bigint, since date"
        )
        scored = score_with_models(inputs, models).join(
            broadcast_if_small(start_dates_df), "model_id"
        )
        return scored.filter("date >= since").drop("since")

    def _settle(
        self, new_predictions: DataFrame, revised: DataFrame, version: int
    ) -> None:
        """Join new and corrected labels to predictions of any age. Predicted values never change."""
        existing = self.outcomes.matching(KeyLookup(revised, *BAR_KEY), before=version)
        predictions = existing.drop("target").unionByName(
            new_predictions, allowMissingColumns=True
        )
        settled = predictions.join(
            revised.select(*BAR_KEY, "labeled_on", "target"), list(BAR_KEY)
        )
        settled = settled.withColumn("settled_on", coalesce("settled_on", "labeled_on"))
        self.outcomes.upsert(settled, version)

    def _count_outcomes(
        self, first_day: dt.date, last_day: dt.date, previous_entry: Row | None
    ) -> list[dict]:
        upserted = self.outcomes.written_by(last_day.toordinal())
        events = upserted.unpivot([], ["date", "settled_on"], "event", "day")
        count_rows = (
            events.filter(col("day") >= first_day)
            .groupBy("event", "day")
            .count()
            .collect()
        )
        counts = {(event, day): count for event, day, count in count_rows}
        settled, pending = (
            (previous_entry.settled, previous_entry.pending)
            if previous_entry
            else (0, 0)
        )
        entries = []
        for day in _date_range(first_day, last_day):
            new_predictions = counts.get(("date", day), 0)
            newly_settled = counts.get(("settled_on", day), 0)
            settled = settled + newly_settled
            pending = pending + new_predictions - newly_settled
            totals = {
                "new_predictions": new_predictions,
                "settled": settled,
                "pending": pending,
            }
            entries.append(
                {"run_day": day, "reviewed": self._is_review_day(day)} | totals
            )
        return entries

    def _review(
        self,
        day: dt.date,
        first_run_day: dt.date,
        registry: DataFrame,
        champion_id: int | None,
        serving_models: Sequence[Row],
    ) -> dict:
        """Promote, retire and retrain models in one registry upsert; return the run log fields."""
        serving_models = [
            model for model in serving_models if model.registered_at.date() <= day
        ]
        recent_outcomes = self.outcomes.read(
            span=_trailing_date_span(day, self.policy.window_days)
        )
        recent_outcomes = recent_outcomes.filter("target IS NOT NULL")
        champion_outcomes = recent_outcomes.filter(col("model_id") == champion_id)
        outcome_count, accuracy = champion_outcomes.agg(
            F.count("*"), share(is_correct())
        ).first()
        max_psi = self._input_drift(day)
        promotion = select_best_challenger(
            evaluate_challengers(recent_outcomes, registry, champion_id)
        )

        cutoff = day - dt.timedelta(self.policy.trial_days - 1)
        is_trial_over = greatest(to_date("registered_at"), lit(first_run_day)) <= cutoff
        has_active_trial = any(
            m.stage == CHALLENGER
            and max(m.registered_at.date(), first_run_day) > cutoff
            for m in serving_models
        )
        reason = None
        if not promotion and all(
            model.model_id != champion_id for model in serving_models
        ):
            reason = "no_champion"
        elif not promotion and not has_active_trial:
            is_failing = (
                outcome_count >= MIN_SHARED_ROWS
                and accuracy <= self.policy.min_accuracy
            )
            has_drift = max_psi is not None and max_psi > self.policy.max_psi
            reason = "accuracy" if is_failing else "drift" if has_drift else None
        retrained = self._retrain(day, registry) if reason else None
        if retrained and reason == "no_champion":
            promotion = Row(
                promoted_id=retrained.model_id, retired_id=champion_id, shared=0, lead=0
            )

        should_retire = (col("stage") == CHALLENGER) & is_trial_over
        retrained_df = create_small_df(
            self.spark, [retrained] if retrained else [], MODELS.schema
        )
        updated_models = update_model_stage(
            get_serving_models(registry), should_retire, RETIRED
        ).unionByName(retrained_df)
        if promotion:
            updated_models = update_model_stage(
                updated_models, col("stage") == CHAMPION, RETIRED
            )
            updated_models = update_model_stage(
                updated_models, col("model_id") == promotion.promoted_id, CHAMPION
            )
            promotion_df = create_small_df(
                self.spark, [promotion], self.promotions.schema
            )
            self.promotions.upsert(promotion_df, day.toordinal())
        self.registry.upsert(updated_models, day.toordinal())
        return {
            "champion_accuracy": accuracy,
            "max_psi": max_psi,
            "retrain_reason": reason,
            "retrained_id": retrained and retrained.model_id,
            "promoted_id": promotion and promotion.promoted_id,
        }

    def _input_drift(self, day: dt.date) -> float | None:
        """Return the highest PSI of any feature, comparing the recent window with the baseline."""
        total_days = self.policy.window_days + self.policy.baseline_days
        feature_names = self.spec.names
        is_recent = col("date") > day - dt.timedelta(self.policy.window_days)
        with cached(
            self.inputs.read(span=_trailing_date_span(day, total_days))
        ) as inputs:
            edges = compute_decile_edges(inputs.filter(~is_recent), feature_names)
            psi_df = compute_psi(
                inputs, feature_names, edges, when(is_recent, "recent")
            )
            return psi_df.agg(F.max("psi")).first()[0]

    def _retrain(self, day: dt.date, registry: DataFrame) -> Row | None:
        """Train a challenger that starts serving the next day; return ``None`` if none is fitted."""
        inputs = self.inputs.read(
            span=_trailing_date_span(day, self.policy.training_days)
        )
        labeled = materialize(
            inputs.filter("target IS NOT NULL").select(*self.spec.names, "target")
        )
        model = fit_logistic(labeled, self.spec.names, col("target"))
        if model is None:
            return None
        intercept, coefficients = model.unscaled()
        return Row(
            model_id=(registry.agg(F.max("model_id")).first()[0] or 0) + 1,
            model_name=f"retrained-{day}",
            stage=CHALLENGER,
            registered_at=dt.datetime.combine(day + _DAY, dt.time()),
            intercept=intercept,
            weights=list(zip(model.features, coefficients)),
        )


def _date_range(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    return [
        first_day + dt.timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def _trailing_date_span(last_day: dt.date, num_days: int) -> DateSpan:
    return last_day - dt.timedelta(num_days - 1), last_day
