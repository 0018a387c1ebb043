"""Source mixing to target weights by Poisson sampling, using only built-in Spark functions.

Each source gets a sampling *rate*: the mean number of copies per document needed to reach its
target share. Each document's copy count is drawn from a Poisson distribution with that mean, by
evaluating the inverse CDF at a hash of the document. Task retries are therefore deterministic.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from farelake.functions.columns import (
    prevent_recomputation,
    named,
    row_hash,
    deterministic_uniform,
)
from farelake.llm.expressions import to_group_key
from farelake.operators.joins import broadcast_if_small
from farelake.session import get_shuffle_parallelism
from farelake.sources.inline import create_inline_table
from farelake.sources.workspace import materialize

SHARD_BYTES = 128 * 1024 * 1024
ROW_OVERHEAD_BYTES = 100

# A document's copies are generated in chunks of this size, which can be spread across tasks.
COPIES_PER_CHUNK = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    by: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return the current ``size`` and ``bytes``, target ``share`` and ``rate`` per ``source``.

    ``weights`` need not sum to 1. Unlisted sources are excluded, and the weight of a source with
    no documents is redistributed to the others. By default, a source's weight is its size to the
    power of ``1 / temperature``. Size is the document count, or the sum of ``size``, such as a
    token count. The mix is ``epochs`` times the size of the corpus. A null source is treated as
    an empty string.
    """
    weight_values = (weights or {}).values()
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in (epochs, *weight_values))
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights finite and not negative"
        )
    sources = docs.groupBy(to_group_key(docs[by]).alias("source")).agg(
        zeroifnull(F.sum(lit(1) if size is None else size))
        .cast("double")
        .alias("size"),
        F.sum(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES).alias("bytes"),
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(name or "", float(weight)) for name, weight in weights.items()]
        weight_lookup = create_inline_table(
            docs.sparkSession, dict(rows).items(), "source string, weight double"
        )
        sources = sources.join(broadcast(weight_lookup), "source", "left")
    sources = materialize(sources.filter("size > 0"), "source-sizes")
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / lit(total_weight)
    rate = share * epochs * lit(total_size) / col("size")
    included_sources = sources.filter("weight > 0")
    return included_sources.select(
        "source", "size", "bytes", share.alias("share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF reaches ``probability``, for a positive mean.

    Only counts within nine standard deviations plus a margin are summed, since the remaining mass
    is below double precision. Terms are scaled relative to the first to avoid underflow for a
    large mean.
    """
    min_count = greatest(floor(mean - 9 * sqrt(mean)), lit(0))
    counts = sequence(min_count, ceil(mean + 9 * sqrt(mean)) + 12)

    def accumulate_until(limit: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            cumulative_mass = acc.mass + acc.term
            next_state = _poisson_state(
                cumulative_mass, acc.term * mean / (count + 1), count + 1, acc.limit
            )
            return when(cumulative_mass < acc.limit, next_state).otherwise(acc)

        return aggregate(
            counts, _poisson_state(lit(0.0), lit(1.0), min_count, limit), add_term
        )

    return accumulate_until(probability * accumulate_until(lit(math.inf)).mass)["count"]


def _poisson_state(*values: Column) -> Column:
    return struct(
        *(v.alias(n) for v, n in zip(values, ("mass", "term", "count", "limit")))
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, *, by: str = "source", seed: int = 0
) -> DataFrame:
    """Resample documents at the rates from ``compute_sampling_rates`` and shuffle them globally.

    Each copy has the document's columns, a zero-based ``copy_no`` and the ``shuffle_key`` by which
    the output is sorted; input columns with those two names are replaced. The result depends only
    on the rows and the seed, not on input partitioning.

    Null and empty ids and texts are sampled normally, and long texts are not truncated. Rows with
    the same id and text get the same random draws, so they are adjacent in the output. Empty input
    produces empty output.
    """
    spark = docs.sparkSession
    expected_bytes, max_rate = (
        rates.selectExpr("sum(bytes * rate)", "max(rate)").fillna(0).first()
    )
    num_shards = max(
        get_shuffle_parallelism(spark), math.ceil(expected_bytes / SHARD_BYTES)
    )
    added_cols = ("copy_no", "shuffle_key")
    # Temporarily rename the input columns by position to avoid name collisions.
    input_cols = [name for name in docs.columns if name.lower() not in added_cols]
    positional_cols = [f"_{i}" for i in range(len(input_cols))]
    hashed = docs.select(
        *map(named, input_cols),
        to_group_key(named(by)),
        row_hash(["doc_id", "text"], seed),
    )
    with_copy_counts = (
        hashed.toDF(*positional_cols, "source", "hash")
        .join(broadcast_if_small(rates.select("source", "rate")), "source")
        .withColumn(
            "copies",
            prevent_recomputation(
                poisson_quantile(deterministic_uniform("hash"), col("rate"))
            ),
        )
    )
    num_copies = col("copies")
    chunk_start = col("lot")
    chunk_starts = when(
        num_copies > 0, sequence(lit(0), num_copies - 1, lit(COPIES_PER_CHUNK))
    )
    chunks = with_copy_counts.withColumn("lot", explode(chunk_starts))
    if max_rate > COPIES_PER_CHUNK:
        chunks = chunks.repartition(num_shards, "hash", "lot")
    copy_numbers = sequence(
        chunk_start, least(chunk_start + COPIES_PER_CHUNK, num_copies) - 1
    )
    replicated = chunks.withColumn("copy_no", explode(copy_numbers)).select(
        *positional_cols,
        "copy_no",
        deterministic_uniform("hash", "copy_no").alias("shuffle_key"),
    )
    # The keys are uniform, so equal ranges give balanced shards without a sampling pass.
    shard_id = floor(col("shuffle_key") * num_shards).cast("int")
    shuffled = replicated.repartitionById(num_shards, shard_id).sortWithinPartitions(
        "shuffle_key"
    )
    return shuffled.toDF(*input_cols, *added_cols)
