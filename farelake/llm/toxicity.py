"""Document- and sentence-level toxicity detection, trained on document labels only.

Uses multiple-instance learning. A sentence's toxicity probability is a logistic function of its
feature weights, and a document is toxic if any of its sentences is (noisy-OR). Sentences with no
features score 0, so length alone never makes a document toxic.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, log, zeroifnull

from farelake.llm import texts as tx
from farelake.llm.expressions import temp_column_name
from farelake.llm.samples import sample_labelled_texts
from farelake.llm.terms import distinct_terms, term_hashes
from farelake.sources.workspace import scratch

SENTENCE_ENDS = b".!?\n"

# Each term's prefix is a separate feature, shared by inflected forms of the same word.
STEM_BYTES = 5

# Baseline log-odds of a sentence, before feature weights are added.
BIAS = -8.0

# Feature selection thresholds: the minimum odds ratio for document toxicity, and the minimum
# log-likelihood ratio (LLR) against the base rate.
MIN_ODDS_RATIO = 4.0
MIN_EVIDENCE = 4.0

# Very few terms in a vocabulary reach this LLR by chance.
STRONG_EVIDENCE = 8.0

# L1 coefficient, scaled by the log of the number of candidate features.
L1_PENALTY = 0.03

DROPOUT_RATE = 0.5
LEARNING_RATE = 0.1
TRAINING_STEPS = 400

_PREDICTION_SCHEMA = "score double, offending array<struct<start:long, end:long, score:double, text:string>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed term features (``cues``) and their weights."""

    cues: np.ndarray
    weights: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.cues)

    def find_cues(self, sentences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices of each sentence's distinct terms, and per-sentence offsets."""
        hashes, offsets = term_hashes(sentences, STEM_BYTES)
        indices = self._index.get_indexer(hashes)
        matched = np.flatnonzero(indices >= 0)
        terms = np.repeat(hashes[::2], 2)[matched]
        sentence_idx, _, feature_idx = np.unique(
            [tx.group_indices(offsets)[matched], terms, indices[matched]], axis=1
        )
        return feature_idx, np.searchsorted(sentence_idx, np.arange(len(offsets)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    per_label: int = 20_000,
    max_features: int = 5_000,
) -> ToxicityModel:
    """Fit a model on up to ``per_label`` documents for each ``label``, 1 (toxic) and 0.

    The candidate features are the ``max_features`` terms most associated with toxic documents.
    Training prunes the redundant ones. The model has no features unless both labels are present.
    """
    sample_df = sample_labelled_texts(
        docs, labels.where(col("label").isin(0, 1)), per_label
    )
    # Deduplicate, or every rare word in a repeated toxic text would look predictive.
    deduplicated_df = sample_df.groupBy("text", "label", "weight").agg(
        F.min("doc_id").alias("doc_id")
    )
    with scratch(docs.sparkSession, "toxicity") as materialize:
        training_df = materialize(deduplicated_df)
        features, llr = _select_candidate_terms(training_df, max_features)
        initial_model = ToxicityModel(features, np.zeros(len(features)))

        def extract_sentence_features(texts: pa.Array) -> pa.Array:
            sentences, _, doc_offsets = _split_sentences(texts)
            feature_idx, offsets = initial_model.find_cues(sentences)
            matched_idx = np.flatnonzero(np.diff(offsets))
            feature_lists = tx.as_lists(feature_idx, offsets).take(matched_idx)
            return tx.as_lists(feature_lists, np.searchsorted(matched_idx, doc_offsets))

        bag = tx.text_udf(extract_sentence_features, "array<array<long>>")(
            "text"
        ).alias("bag")
        bags = (
            training_df.select("doc_id", "label", "weight", bag)
            .toArrow()
            .sort_by("doc_id")
        )
    weights = (
        _fit_weights(bags, llr >= STRONG_EVIDENCE)
        if len(features)
        else initial_model.weights
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0])


def _select_candidate_terms(
    training_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top term hashes and their log-likelihood ratios against the base toxicity rate."""
    base_rate = training_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64), np.empty(0)
    terms_df = training_df.select(
        "label", distinct_terms("text", STEM_BYTES).alias("terms")
    )
    by_term = terms_df.select("label", explode("terms").alias("term")).groupBy("term")
    toxic_rate = col("share")
    kl_divergence = toxic_rate * log(toxic_rate / base_rate) + zeroifnull(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate))
    )
    candidates_df = (
        by_term.agg(count("*").alias("holders"), avg("label").alias("share"))
        .withColumn("evidence", col("holders") * kl_divergence)
        .where(
            toxic_rate * (1 - base_rate)
            >= MIN_ODDS_RATIO * base_rate * (1 - toxic_rate)
        )
        .where(col("evidence") >= MIN_EVIDENCE)
    )
    top_terms = candidates_df.orderBy(desc("evidence"), "term").limit(limit).toArrow()
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _fit_weights(bags: pa.Table, is_strong: np.ndarray) -> np.ndarray:
    """Maximize the L1-regularized noisy-OR log-likelihood with Adam, keeping weights non-negative.

    A single feature can explain a document, so co-occurring features would never be learned.
    Features with a high LLR are therefore trained with sentence dropout on toxic documents.
    The rest gain weight only from documents that no other feature explains.
    The last parameter is the log of the leak term: toxicity not attributed to any sentence.
    """
    sentences = bags["bag"].combine_chunks()
    doc_idx = pc.list_parent_indices(sentences).to_numpy()
    sentence_idx = pc.list_parent_indices(sentences.flatten()).to_numpy()
    feature_idx = sentences.flatten().flatten().to_numpy()
    is_toxic, sample_weights = bags["label"].to_numpy() == 1, bags["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.min()
    num_features = len(is_strong)
    rng = np.random.default_rng(0)

    def compute_gradient(
        parameters: np.ndarray, mask: np.ndarray | float
    ) -> np.ndarray:
        logits = BIAS + np.bincount(sentence_idx, parameters[feature_idx], len(doc_idx))
        # The hazard is -log P(non-toxic), which is additive across sentences.
        hazards = np.logaddexp(0, logits)
        leak = np.exp(parameters[-1])
        doc_hazards = leak + np.bincount(doc_idx, mask * hazards, len(bags))
        doc_grad = sample_weights * np.where(
            is_toxic, np.exp(-doc_hazards) / -np.expm1(-doc_hazards), -1
        )
        sentence_grad = doc_grad[doc_idx] * mask * -np.expm1(-hazards)
        feature_grad = np.bincount(
            feature_idx, sentence_grad[sentence_idx], num_features
        ) - L1_PENALTY * np.log(num_features)
        return np.append(feature_grad, leak * doc_grad.sum())

    parameters = np.append(np.full(num_features, -BIAS / 2), -4.0)
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, TRAINING_STEPS + 1):
        # Inverted dropout: scale up the retained sentences to compensate for the dropped ones.
        dropout_mask = (rng.random(len(doc_idx)) >= DROPOUT_RATE) / (1 - DROPOUT_RATE)
        dropout_grad = compute_gradient(
            parameters, np.where(is_toxic[doc_idx], dropout_mask, 1)
        )
        gradient = np.where(
            np.append(is_strong, False), dropout_grad, compute_gradient(parameters, 1)
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters += LEARNING_RATE * min(1, 2 * (1 - step / TRAINING_STEPS)) * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1]


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sentences (with terminators), their start bytes and per-text list offsets."""
    buffer = tx.TextBuffer(texts)
    boundaries = np.union1d(
        buffer.runs(buffer.among(SENTENCE_ENDS)).ends, buffer.offsets
    )
    doc_offsets = np.searchsorted(boundaries, buffer.offsets)
    starts = boundaries[:-1] - buffer.offsets[tx.group_indices(doc_offsets)]
    return (
        tx.as_binaries(buffer.data, boundaries).view(pa.string()),
        starts,
        doc_offsets,
    )


def _predict_toxicity(model: ToxicityModel, threshold: float) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        sentences, starts, doc_offsets = _split_sentences(texts)
        feature_idx, offsets = model.find_cues(sentences)
        logits = BIAS + np.bincount(
            tx.group_indices(offsets), model.weights[feature_idx], len(sentences)
        )
        hazards = np.logaddexp(0, logits) * (np.diff(offsets) > 0)
        doc_idx = tx.group_indices(doc_offsets)
        doc_hazards, max_hazards = np.zeros((2, len(texts)))
        np.add.at(doc_hazards, doc_idx, hazards)
        np.maximum.at(max_hazards, doc_idx, hazards)
        doc_scores = 1 - np.exp(-doc_hazards)
        sentence_scores = 1 - np.exp(-hazards)
        is_top_in_toxic_doc = (hazards == max_hazards[doc_idx]) & (
            doc_scores[doc_idx] >= threshold
        )
        flagged_idx = np.flatnonzero(
            ((sentence_scores >= threshold) | is_top_in_toxic_doc)
            & (sentence_scores > 0)
        )
        flagged = sentences.take(flagged_idx)
        ends = starts[flagged_idx] + pc.binary_length(flagged).to_numpy()
        spans = tx.as_struct(
            start=starts[flagged_idx],
            end=ends,
            score=sentence_scores[flagged_idx],
            text=flagged,
        )
        spans_by_doc = tx.as_lists(spans, np.searchsorted(flagged_idx, doc_offsets))
        return tx.as_struct(score=doc_scores, offending=spans_by_doc)

    return tx.text_udf(predict_batch, _PREDICTION_SCHEMA)("text")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, document-level ``score`` and ``offending`` sentences.

    A sentence is flagged if it reaches ``threshold``, or has the top score (including ties) in a
    document that does. Each has ``start`` and ``end`` byte offsets, a ``score`` and its ``text``.

    Null and empty texts score 0. Null IDs and duplicate rows are scored normally, other
    columns are ignored, and empty input produces empty output.
    """
    scored_df = docs.select(
        "doc_id", _predict_toxicity(model, threshold).alias("verdict")
    )
    return scored_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    score_col = temp_column_name("score")
    scored_df = docs.withColumn(score_col, _predict_toxicity(model, threshold).score)
    return scored_df.where(col(score_col) < threshold).drop(score_col)
