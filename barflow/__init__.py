"""Market bars on Spark: cleaning, labels, quality checks, features and model monitoring."""

from barflow.spec import DEFAULT_SPEC, Feature, FeatureSpec

__all__ = ["DEFAULT_SPEC", "Feature", "FeatureSpec"]
