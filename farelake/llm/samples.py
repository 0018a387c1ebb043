"""Bounded, deterministic stratified sampling of labelled documents for classifier training."""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from farelake.functions.columns import deterministic_uniform
from farelake.sources.inline import create_inline_table


def sample_labels(labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Sample up to ``per_label`` rows per label as ``doc_id``, ``label``, ``weight`` and ``place``.

    ``weight`` is the number of labelled documents each sampled row represents, and ``place`` is its
    zero-based sampling rank within the label. Rows with a null id or label are ignored, and
    duplicate ids count once, with their maximum label.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = valid_labels.groupBy("label").count()
    counts = broadcast(
        create_inline_table(labels.sparkSession, counts.collect(), counts.schema)
    )
    # Oversample by ten standard deviations on the executors, then apply the exact limit on the driver.
    threshold = per_label + 10 * math.sqrt(per_label) + 50
    with_draws = valid_labels.join(counts, "label").withColumn(
        "draw", deterministic_uniform("doc_id") * col("count")
    )
    candidates = (
        with_draws.where(col("draw") < threshold).toArrow().sort_by("draw").to_pandas()
    )
    candidates["weight"] = (candidates["count"] / per_label).clip(lower=1.0)
    candidates["place"] = candidates.groupby("label").cumcount()
    return candidates.loc[
        candidates["place"] < per_label, ["doc_id", "label", "weight", "place"]
    ]


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Run ``sample_labels`` on the ids in ``docs`` and join their ``text``, treating null as empty.

    Sampling uses only the ids, so only the sampled texts are shuffled.
    """
    sample = sample_labels(
        labels.join(docs.select("doc_id"), "doc_id", "semi"), per_label
    )
    label_type = labels.schema["label"].dataType.simpleString()
    schema = f"doc_id long, label {label_type}, weight double, place long"
    sample_df = create_inline_table(
        docs.sparkSession, sample.itertuples(index=False), schema
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .groupBy(*sample_df.columns)
        .agg(make_valid_utf8(coalesce(F.max("text"), lit(""))).alias("text"))
    )
