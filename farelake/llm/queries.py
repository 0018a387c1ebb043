"""Queries that run corpus operators on a data directory's ``documents`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from farelake.llm import pieces, quality_ranking
from farelake.llm.languages import fit_language_model, identify_languages
from farelake.llm.mixing import mix_sources, compute_sampling_rates
from farelake.llm.near_duplicates import near_duplicate_groups
from farelake.llm.quality_rules import apply_rules
from farelake.llm.repeats import find_repeats
from farelake.llm.token_counts import count_tokens
from farelake.llm.toxicity import fit_toxicity_model, score_toxicity
from farelake.sources.tables import load_raw_table

QUALITY_PASS_MARK = 0.3
TOXICITY_THRESHOLD = 0.5


def held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Load ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return load_raw_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% five-word shingle similarity."""
    return near_duplicate_groups(
        load_raw_table(spark, data_dir, "documents"), similarity=0.85
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the round trip is lossless."""
    docs = load_raw_table(spark, data_dir, "documents")
    encoded = pieces.encode_and_verify("text").alias("encoded")
    return docs.select("doc_id", encoded).select("doc_id", "encoded.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using the estimated low-quality fraction as the cutoff quantile."""
    docs = load_raw_table(spark, data_dir, "documents")
    labels = load_labels(spark, data_dir, "quality").filter(~held_out())
    weights = quality_ranking.fit_ranking(
        docs, quality_ranking.preferences_from_labels(labels)
    )
    ranked = quality_ranking.rank_documents(docs, weights)
    low_quality_fraction = quality_ranking.estimate_low_quality_fraction(ranked, labels)
    return quality_ranking.apply_quantile_cutoff(
        ranked, low_quality_fraction, QUALITY_PASS_MARK
    ).select(
        "doc_id",
        held_out(),
        "score",
        col("kept").cast("int").alias("predicted"),
        "strength",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules calibrated to a false rejection rate of at most 5% per language."""
    docs = load_raw_table(spark, data_dir, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(docs, load_labels(spark, data_dir, "quality"), "lang").select(
        "doc_id", *count_cols, "base_failed", "kept", "stratum", "level", "failed_rules"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences."""
    docs = load_raw_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, load_labels(spark, data_dir, "toxic").filter(~held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model, TOXICITY_THRESHOLD)
    return scored.select("doc_id", held_out(), "score", predicted, "offending")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its document count."""
    docs = load_raw_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and subword tokens in each document."""
    return count_tokens(load_raw_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spans of 50+ bytes duplicated from earlier documents, and hash the remaining text."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeats(load_raw_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the ``lang`` labels of 75% of the corpus."""
    docs = load_raw_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    labels = docs.filter(~is_held_out).select("doc_id", col("lang").alias("label"))
    return identify_languages(docs, fit_language_model(docs, labels)).select(
        "doc_id", is_held_out, col("language").alias("lang_pred"), "score", "family"
    )
