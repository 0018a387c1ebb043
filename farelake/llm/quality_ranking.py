"""Document quality ranking with a Bradley-Terry model.

A document's *strength* is a weighted sum of its text features. The probability that it is
preferred to another is the logistic function of their strength difference. Weights are learned
only from pairwise preferences, which define no intercept, so the cutoff is a corpus quantile.
"""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp

from farelake.functions.columns import deterministic_uniform
from farelake.llm import texts as tx
from farelake.llm.samples import sample_labels
from farelake.operators.joins import broadcast_if_small
from farelake.sources.inline import create_inline_table
from farelake.sources.workspace import materialize

# Quantize strengths to this step size to keep the histogram small and the quantiles exact.
STRENGTH_STEP = 1 / 256
STRENGTH_LIMIT = 256

RIDGE = 1e-5
NEWTON_STEPS = 25

# Each class contributes a feature based on its fraction of the text's bytes.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#*$%&<>{}[]=+_~^@\\/",
    b"|\t",
    b"\n",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of byte-class, word-length, repetition and word-count features per text."""
    buffer = tx.TextBuffer(texts)
    words = buffer.words()
    lines = buffer.runs(buffer.data != ord("\n"))
    lengths = words.ends - words.starts
    hashes = buffer.hashes(words)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0

    def fraction(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), bounds))
        return counts / np.maximum(np.diff(bounds), 1)

    def duplicate_fraction(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(bounds - tx.distinct(values, bounds)[1]) / np.maximum(
            np.diff(bounds), 1
        )

    n_words = np.diff(words.bounds)
    return np.column_stack(
        [
            *(
                np.sqrt(fraction(buffer.among(chars), buffer.offsets))
                for chars in BYTE_CLASSES
            ),
            *(
                fraction((a < lengths) & (lengths <= b), words.bounds)
                for a, b in pairwise((0, 1, 3))
            ),
            fraction(lengths > 20, words.bounds),
            fraction(hashes == prev_hashes, words.bounds),
            duplicate_fraction(tx.mix64(prev_hashes) + hashes, words.bounds),
            duplicate_fraction(buffer.hashes(lines), lines.bounds),
            np.log1p(n_words) / 10,
        ]
    )


def preferences_from_labels(
    labels: DataFrame, *, per_label: int = 20_000, opponents: int = 4
) -> DataFrame:
    """Build preference pairs in which the ``winner`` has ``label`` 1 and the ``loser`` label 0.

    Samples up to ``per_label`` documents per label and pairs each with ``opponents`` documents
    drawn from the other label.
    """
    sample = sample_labels(labels.filter(col("label").isin(0, 1)), per_label)
    pos_ids, neg_ids = (
        sample.loc[sample["label"] == label, "doc_id"].tolist() for label in (1, 0)
    )
    rng, pairs = random.Random(0), []
    if pos_ids and neg_ids:
        pairs += [
            (pos, neg) for pos in pos_ids for neg in rng.choices(neg_ids, k=opponents)
        ]
        pairs += [
            (pos, neg) for neg in neg_ids for pos in rng.choices(pos_ids, k=opponents)
        ]
    return create_inline_table(labels.sparkSession, pairs, "winner long, loser long")


def fit_ranking(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 200_000
) -> np.ndarray:
    """Fit feature weights by minimizing logistic loss on at most ``max_pairs`` preferences.

    Pairs with a null or unknown id are ignored. If there are no pairs, all weights are 0.
    """
    spark = docs.sparkSession
    pairs = preferences.select("winner", "loser").dropna()
    sample_key = deterministic_uniform("winner", "loser") * pairs.count()
    pairs = (
        pairs.filter(sample_key < 2 * max_pairs + 50)
        .orderBy(sample_key)
        .limit(max_pairs)
        .toArrow()
    )
    pair_ids = np.array([pairs["winner"], pairs["loser"]], np.int64)
    sampled_ids = create_inline_table(
        spark, np.unique(pair_ids)[:, None].tolist(), "doc_id long"
    )
    features_udf = tx.text_udf(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    examples = (
        docs.join(broadcast(sampled_ids), "doc_id", "semi")
        .select("doc_id", features_udf("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    weights = np.zeros(extract_text_features(pa.array([""])).shape[1])
    doc_ids = examples["doc_id"].to_numpy()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(weights))
    )
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[:, np.isin(pair_ids, doc_ids).all(axis=0)]
    )
    differences = features[winners] - features[losers]
    penalty = RIDGE * max(len(differences), 1)
    for _ in range(NEWTON_STEPS):
        misrank_prob = _sigmoid(-differences @ weights)
        gradient = penalty * weights - misrank_prob @ differences
        hessian = (differences.T * misrank_prob * (1 - misrank_prob)) @ differences
        weights -= np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
    return weights


def rank_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return a materialized table with each row's ``doc_id`` and full-text ``strength``.

    Null text is treated as empty, so its features and strength are 0. Null ids and duplicate
    rows are ranked like any other row. Extra columns are ignored, and empty input gives an
    empty result.
    """

    def compute_strengths(texts: pa.Array) -> pa.Array:
        clipped = np.clip(
            extract_text_features(texts) @ weights, -STRENGTH_LIMIT, STRENGTH_LIMIT
        )
        return pa.array(np.round(clipped / STRENGTH_STEP) * STRENGTH_STEP)

    strength = tx.text_udf(compute_strengths, "double")("text").alias("strength")
    return materialize(docs.select("doc_id", strength), "quality-strengths")


def estimate_low_quality_fraction(ranked: DataFrame, labels: DataFrame) -> float:
    """Estimate the fraction of documents that would get ``label`` 0; return 0 if none has it.

    Bisection finds the decision threshold at which the expected number of low-quality labelled
    documents matches the observed count. The low-quality probability is then averaged over the
    corpus, which has much lower variance than the raw fraction in a small labelled sample.
    """
    labelled = ranked.join(
        broadcast_if_small(labels.select("doc_id", "label").dropna()), "doc_id"
    )
    n_neg = labelled.filter(col("label") == 0).count()
    if not n_neg:
        return 0.0
    strengths, counts = _histogram(labelled)
    low = -2.0 * STRENGTH_LIMIT
    high = 2.0 * STRENGTH_LIMIT
    while high - low > STRENGTH_STEP:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _sigmoid(mid - strengths) @ counts < n_neg else (low, mid)
        )
    strengths, counts = _histogram(ranked)
    return float(_sigmoid(mid - strengths) @ counts / counts.sum())


def apply_quantile_cutoff(
    ranked: DataFrame, share: float, pass_mark: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``kept`` flag, false for the bottom ``share`` of rows.

    The score increases with strength and equals ``pass_mark`` at the cutoff. Ties are never
    split: the cutoff is placed where the fraction of rows below it is closest to ``share``.
    """
    if not (0 <= share <= 1 and 0 < pass_mark < 1):
        raise ValueError("share must lie in [0, 1] and pass_mark in (0, 1)")
    strengths, counts = _histogram(ranked)
    cutoff_index = int(
        np.abs(tx.counts_to_bounds(counts) - share * counts.sum()).argmin()
    )
    edges = [strengths.min(initial=0) - 1, *strengths, strengths.max(initial=0) + 1]
    cutoff = float(edges[cutoff_index] + edges[cutoff_index + 1]) / 2
    score = 1 / (
        1 + exp(cutoff - col("strength") - math.log(pass_mark / (1 - pass_mark)))
    )
    return ranked.withColumns({"score": score, "kept": col("strength") > cutoff})


def _histogram(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    bins = ranked.groupBy("strength").count().toArrow().sort_by("strength")
    return bins["strength"].to_numpy(), bins["count"].to_numpy()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
