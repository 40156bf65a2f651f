"""Mix sources to target weights using Poisson resampling, entirely in Spark SQL."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barflow.llm.frames import get_shuffle_partitions, temp_column_name, materialize
from barflow.operators.joins import salted_join
from barflow.sources.workspace import create_small_df

_COPIES_PER_CHUNK = 1024
_BROADCAST_BYTES = 16 << 20


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the ``size``, ``target_share`` and sampling ``rate`` of each ``source``.

    ``size`` is the per-document size, by default in characters; null or negative values count as
    zero. The target mix is ``epochs`` times the corpus size. Shares are proportional to
    ``weights``, where unlisted sources get zero, or to ``size ** (1 / temperature)`` if no weights
    are given. A null source is treated as a regular source. Missing or zero-size sources get no
    share, and their weight is redistributed among the others.
    """
    if not temperature > 0 or not 0 <= epochs < math.inf:
        raise ValueError(
            "temperature must be positive, and epochs finite and not negative"
        )
    doc_size = greatest(length("text") if size is None else size, lit(0)).cast("double")
    sources = docs.groupBy("source").agg(F.sum(doc_size).alias("size"))
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_small_df(
            docs.sparkSession, rows, "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
    weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    sources = materialize(sources.select("source", "size", weight.alias("weight")))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(try_divide(share * epochs * (total_size or 0.0), "size"), lit(0.0))
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the copies.

    ``rates`` gives the mean for each source, as returned by :func:`compute_source_rates`;
    documents from other sources are dropped. The result has the columns of ``docs`` plus
    ``copy_index`` (zero-based) and ``shuffle_key`` (in [0, 1)), and is globally sorted by that key.

    Each document's random draw is a hash of ``seed`` and its ``doc_id``, or its text if the ID is
    null. The mix is therefore independent of partitioning and retries, and duplicate rows get the
    same draw.
    """
    table_col = temp_column_name()
    chunk_col = temp_column_name()
    count_col = temp_column_name()
    cdf_tables = materialize(_poisson_tables(rates))
    row_bytes = 8 * F.size("cdf") + coalesce(octet_length("source"), lit(0)) + 64
    total_bytes, max_copies = cdf_tables.agg(
        F.sum(row_bytes), F.max(col("low") + F.size("cdf"))
    ).first()
    cdf_tables = cdf_tables.select(struct("*").alias(table_col))
    if (total_bytes or 0) <= _BROADCAST_BYTES:
        joined = docs.join(
            broadcast(cdf_tables), col("source").eqNullSafe(col(table_col)["source"])
        )
    else:
        joined = _salted_join_by_source(docs, cdf_tables, table_col)

    hash_inputs = [lit(seed), col("doc_id"), when(isnull("doc_id"), col("text"))]
    draw = _hash_to_uniform(lit("count"), *hash_inputs)
    n_copies = col(table_col)["low"] + F.size(
        F.filter(col(table_col)["cdf"], lambda p: p <= draw)
    )
    sampled = (
        joined.withColumn(count_col, n_copies)
        .drop(table_col)
        .filter(col(count_col) > 0)
    )
    last_index = col(count_col) - 1
    chunks = sampled.withColumn(
        chunk_col, explode(sequence(lit(0), last_index, lit(_COPIES_PER_CHUNK)))
    )
    if (max_copies or 0) > _COPIES_PER_CHUNK:
        # Repartition so that a small, heavily weighted source is not exploded in a single task.
        is_skewed = col(count_col) > _COPIES_PER_CHUNK
        repartitioned = chunks.filter(is_skewed).repartition(
            get_shuffle_partitions(docs), "doc_id", chunk_col
        )
        chunks = chunks.filter(~is_skewed).unionAll(repartitioned)
    copy_indexes = sequence(
        chunk_col, least(last_index, col(chunk_col) + _COPIES_PER_CHUNK - 1)
    )
    copies = chunks.withColumn("copy_index", explode(copy_indexes)).drop(
        chunk_col, count_col
    )
    shuffle_key = _hash_to_uniform(lit("order"), *hash_inputs, col("copy_index"))
    return _sort_by_uniform_key(copies.withColumn("shuffle_key", shuffle_key))


def _salted_join_by_source(
    docs: DataFrame, cdf_tables: DataFrame, table_col: str
) -> DataFrame:
    """Join each source's CDF table when there are too many to broadcast, e.g. one per host."""
    # An array makes the join key null-safe, and a struct prevents column name collisions.
    packed_docs = docs.select(
        array("source").alias("key"),
        xxhash64("doc_id", "text").alias("identity"),
        struct("*").alias("doc"),
    )
    keyed_tables = cdf_tables.withColumn("key", array(col(table_col)["source"]))
    return salted_join(packed_docs, keyed_tables, "key", spread_by=["identity"]).select(
        "doc.*", table_col
    )


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson ``cdf`` at the counts ``low``, ``low + 1`` and so on.

    The truncated tails have a probability below the resolution of the uniform draw. Probabilities
    are accumulated from ratios of consecutive terms because exp(-rate) underflows for large rates.
    """
    rate, count = col("rate"), col("count")
    half_width = 10 * sqrt(rate) + 10
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = rates.filter(rate > 0).select(
        "source",
        "rate",
        explode(sequence(min_count, ceil(rate + half_width))).alias("count"),
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    log_ratio = when(count > min_count, log(rate / count)).otherwise(0.0)
    masses = counts.withColumn("mass", exp(F.sum(log_ratio).over(cumulative_window)))
    cdf_values = masses.withColumn(
        "p", F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window)
    )
    return cdf_values.groupBy("source").agg(
        F.min("count").alias("low"), sort_array(collect_list("p")).alias("cdf")
    )


def _hash_to_uniform(*inputs: Column) -> Column:
    return shiftrightunsigned(xxhash64(*inputs), 11) / float(1 << 53)


def _sort_by_uniform_key(copies: DataFrame) -> DataFrame:
    """Sort by ``shuffle_key`` without a sampling pass; uniform keys keep equal ranges balanced."""
    n_partitions = get_shuffle_partitions(copies)
    partitioned = copies.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key", "doc_id", "copy_index")
