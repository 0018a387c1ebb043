"""Pipeline that turns raw documents into a shuffled, tokenized training set.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents`` and ``labels`` tables. Each stage's output is materialized as Parquet and read back
by the next, so losing an executor never recomputes an earlier stage.

Null or empty text passes all filters and produces no tokens. Rows with a null id are never treated
as duplicates, and rows that share an id are kept or dropped together. Long texts are not truncated.
Extra columns are passed through until the last stage, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farelake.functions.columns import named
from farelake.llm import pieces
from farelake.llm.mixing import mix_sources, compute_sampling_rates
from farelake.llm.near_duplicates import drop_near_duplicates
from farelake.llm.queries import held_out, load_labels
from farelake.llm.repeats import remove_repeats
from farelake.llm.toxicity import drop_toxic, fit_toxicity_model
from farelake.session import SMALL_ARROW_BATCH_SETTINGS, apply_defaults, create_session
from farelake.sources.formats import write_table
from farelake.sources.tables import load_raw_table
from farelake.sources.workspace import materialize, run_folder, scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to cap the Arrow batch size, unless the session already sets a limit.

    A stage's result is evaluated lazily, so the setting must stay in effect after the call returns.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        apply_defaults(spark, SMALL_ARROW_BATCH_SETTINGS)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    train_labels = load_labels(spark, sf_dir, "toxic").filter(~held_out())
    return drop_toxic(
        docs,
        fit_toxicity_model(load_raw_table(spark, sf_dir, "documents"), train_labels),
    )


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, similarity=0.8, width=5)


@in_small_batches
def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that already appear in an earlier document."""
    deduplicated_df = remove_repeats(docs, depth=50)
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, compute_sampling_rates(docs, temperature=2.0)).select(
        *map(named, docs.columns)
    )


@in_small_batches
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original."""
    metadata_columns = ("doc_id", "lang", "source")
    encoded_df = docs.select(
        *metadata_columns, pieces.encode_and_verify("text").alias("encoded")
    )
    return encoded_df.select(*metadata_columns, "encoded.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; return the materialized result."""
    docs = load_raw_table(spark, sf_dir, "documents")
    with scratch(spark, "corpus-stages") as checkpoint:
        for _, stage in STAGES[:-1]:
            docs = checkpoint(stage(spark, docs, sf_dir))
        name, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir), name)


def main() -> None:
    """Run the pipeline as a Spark application."""
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training set."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with create_session("corpus pipeline") as spark, run_folder(spark):
        write_table(run(spark, args.data), args.output, mode="errorifexists")


if __name__ == "__main__":
    main()
