"""Two-stage language identification: first the family, then the language within it.

Both stages are one-vs-one classifiers built from linear support vector machines (SVMs) over byte
trigram frequencies. An SVM for two closely related languages is trained on only those two, so its
weights focus on the features that distinguish them. Each SVM is trained in a separate task.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farelake.llm import texts as tx
from farelake.llm.samples import sample_labelled_texts
from farelake.sources.inline import create_inline_table
from farelake.sources.workspace import scratch

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-iranian": "bn fa gu hi mr ne pa ps ur",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms su tl",
}

FEATURE_HASH_BITS = 12
NUM_FEATURES = 1 << FEATURE_HASH_BITS
SVM_PENALTY = 10.0
EPOCHS = 30

# How fast confidence grows with distance from the decision boundary; it is 0.95 at the margin.
CONFIDENCE_SLOPE = 3.0

# Key of the family-level classifier; language-level classifiers are keyed by family name.
_FAMILY_CLASSIFIER_KEY = ""
_SVM_SCHEMA = "contest string, one string, other string, weights array<float>"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Sorted classes and one weight column per class pair; a positive margin favours the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and a confidence based on its minimum margin.

        Ties are broken by the larger minimum margin, then by class order.
        """
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full_like(votes, np.inf)
        pairs = combinations(range(len(self.classes)), 2)
        for (positive, negative), margins in zip(pairs, (features @ self.weights).T):
            for class_index, margin in ((positive, margins), (negative, -margins)):
                votes[class_index] += margin > 0
                min_margins[class_index] = np.minimum(min_margins[class_index], margin)
        confidence = (1 + np.tanh(CONFIDENCE_SLOPE * min_margins / 2)) / 2
        predictions = (votes + confidence / 2).argmax(axis=0)
        return (
            np.array(self.classes, object)[predictions],
            confidence[predictions, range(len(predictions))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family-level classifier and one language-level classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte trigram frequencies.

    Case is ignored, and non-letter characters are treated as spaces.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), "   ", ""
    )
    buffer = tx.TextBuffer(padded)
    masked_bytes = buffer.data * (buffer.between("a", "z") | (buffer.data >= 0x80))
    counts = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for start in range(0, len(masked_bytes), tx.CHUNK_BYTES):
        letters = masked_bytes[start : start + tx.CHUNK_BYTES + 2].astype(np.uint32)
        trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        feature_indices = (trigrams * np.uint32(tx.GOLDEN_RATIO >> 32)) >> (
            32 - FEATURE_HASH_BITS
        )
        rows = tx.group_indices(
            buffer.offsets.clip(start, start + len(feature_indices))
        )
        flat_indices = (rows * NUM_FEATURES + feature_indices)[letters[1:-1] > 0]
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    per_label: int = 2_000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on the languages in ``label``, with at most ``per_label`` documents per SVM class.

    ``families`` maps each family to its space-separated language codes.
    """
    spark = docs.sparkSession
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    with scratch(spark, "languages") as checkpoint:
        examples = checkpoint(sample_labelled_texts(docs, labels, per_label))
        languages_by_family: dict[str, list[str]] = {}
        for (language,) in sorted(examples.select("label").distinct().collect()):
            languages_by_family.setdefault(
                family_by_language.get(language, f"only {language}"), []
            ).append(language)
        classes = {
            _FAMILY_CLASSIFIER_KEY: sorted(languages_by_family)
        } | languages_by_family
        # Split each family's sample quota evenly among its languages.
        quotas = [
            (
                classifier_key,
                *pair,
                class_name == pair[0],
                language,
                max(per_label // len(class_languages), 1),
            )
            for classifier_key, class_names in classes.items()
            for pair in combinations(class_names, 2)
            for class_name in pair
            for class_languages in [
                (
                    languages_by_family[class_name]
                    if classifier_key == _FAMILY_CLASSIFIER_KEY
                    else [class_name]
                )
            ]
            for language in class_languages
        ]
        schema = "contest string, one string, other string, is_one boolean, label string, quota int"
        svms = (
            examples.join(
                broadcast(create_inline_table(spark, quotas, schema)), "label"
            )
            .filter("place < quota")
            .groupBy("contest", "one", "other")
            .applyInArrow(_train_svm, _SVM_SCHEMA)
            .toArrow()
        )
    keys = zip(*(svms[name].to_pylist() for name in ("contest", "one", "other")))
    weights = {key: row.values.to_numpy() for key, row in zip(keys, svms["weights"])}

    def build_classifier(classifier_key: str) -> OneVsOneClassifier:
        columns = [
            weights[classifier_key, *pair]
            for pair in combinations(classes[classifier_key], 2)
        ]
        return OneVsOneClassifier(
            tuple(classes[classifier_key]),
            np.float32(columns).reshape(-1, NUM_FEATURES).T,
        )

    return LanguageModel(
        build_classifier(_FAMILY_CLASSIFIER_KEY),
        {name: build_classifier(name) for name in languages_by_family},
    )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("place", "ascending"), ("label", "ascending")])
    texts = examples["text"].combine_chunks()
    signed_features = np.concatenate(
        [trigram_features(chunk) for chunk in tx.parts(texts)]
    )
    signed_features[~examples["is_one"].to_numpy()] *= -1
    weights = np.zeros(NUM_FEATURES, np.float32)
    duals = np.zeros(len(signed_features), np.float32)
    for _ in range(EPOCHS):
        for i, row in enumerate(signed_features):
            dual = min(max(duals[i] + 1 - row @ weights, 0), SVM_PENALTY)
            if dual != duals[i]:
                weights += (dual - duals[i]) * row
                duals[i] = dual
    return examples.select(["contest", "one", "other"])[:1].append_column(
        "weights", [[weights]]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``family``, ``language`` and ``score``.

    The score, from 0 to 1, is the product of the confidences of both stages. A text that is null
    or has no letters is labelled ``und`` with score 0, as is every text if the model has no
    languages. Null ids and duplicate rows are processed normally, other columns are ignored, and
    empty input produces empty output.
    """

    def classify_batch(texts: pa.Array) -> pa.Array:
        family, language = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        if model.languages and len(rows):
            features = trigram_features(texts.take(rows))
            family[rows], score[rows] = model.families.decide(features)
            for name, classifier in model.languages.items():
                in_family = family[rows] == name
                language[rows[in_family]], confidence = classifier.decide(
                    features[in_family]
                )
                score[rows[in_family]] *= confidence
        return tx.as_struct(
            family=pa.array(family), language=pa.array(language), score=score
        )

    prediction = tx.text_udf(
        classify_batch, "family string, language string, score double"
    )("text")
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
