"""Pipeline that turns raw documents into a shuffled training mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory described in
:mod:`barflow.llm.queries`. All stages but the last preserve their input columns. Empty input gives
empty output, extra columns pass through, and nulls outside ``text`` never cause a document to be
dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when

from barflow.llm.decontamination import drop_contaminated
from barflow.llm.frames import temp_column_name, materialize
from barflow.llm.language import fit_language_model, filter_by_language
from barflow.llm.mixing import mix_sources, compute_source_rates
from barflow.llm.near_duplicates import drop_near_duplicates
from barflow.llm.queries import read_table
from barflow.llm.secrets import redact_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly one labeled language."""
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy or paraphrase an item of the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the length changes. No documents are dropped."""
    original_length_col = temp_column_name()
    redacted_df = redact_secrets(docs.withColumn(original_length_col, length("text")))
    new_length = when(length("text") != col(original_length_col), length("text"))
    return redacted_df.withColumn("n_chars", coalesce(new_length, "n_chars")).drop(
        original_length_col
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its remaining size."""
    return mix_sources(docs, compute_source_rates(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
