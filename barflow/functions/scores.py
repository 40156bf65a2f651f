"""Expressions for evaluating a predicted ``probability`` against the actual ``target``."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, exp, floor, greatest, least, lit, log, when

DECISION_THRESHOLD = 0.5
MIN_LIKELIHOOD = 1e-15
PROBABILITY_BINS = 10


def is_predicted_up() -> Column:
    """Return whether the model predicts a price increase."""
    return col("probability") >= DECISION_THRESHOLD


def is_actual_up() -> Column:
    """Return whether the next close actually increased."""
    return col("target") == 1


def is_correct() -> Column:
    """Return whether the predicted direction matches the actual direction."""
    return is_predicted_up() == is_actual_up()


def log_loss(probability: Column) -> Column:
    """Return the negative log-likelihood of the true class, clipped to keep the loss finite."""
    likelihood = when(is_actual_up(), probability).otherwise(1 - probability)
    return -log(greatest(likelihood, lit(MIN_LIKELIHOOD)))


def squared_error() -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    error = col("probability") - col("target")
    return error * error


def probability_bin() -> Column:
    """Return the index (0 to 9) of the probability's equal-width bin over [0, 1]."""
    bin_index = floor(col("probability") * PROBABILITY_BINS)
    return least(bin_index, lit(PROBABILITY_BINS - 1)).cast("int")


def sigmoid(score: Column) -> Column:
    """Convert a log-odds score to a probability."""
    return 1 / (1 + exp(-score))


def share(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows that satisfy ``condition``."""
    return avg(condition.cast("double"))
