"""I-Match fingerprints with randomised lexicons (Kolcz, Chowdhury and Alspector, 2004).

The *lexicon* contains the terms with mid-range inverse document frequency, excluding common words
that all texts share and rare ones that are mostly noise. A fingerprint is a sequence of digests,
each computed from the text's sorted, distinct terms in one random subset of the lexicon. An edit
changes only the digests whose subsets contain a term that it adds or removes.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    log,
    overlay,
    regexp_extract_all,
    sha2,
    size,
    try_divide,
    unhex,
    when,
    zip_with,
)

from farelake.functions.columns import named
from farelake.llm import texts as tx
from farelake.llm.expressions import let, temp_column_name
from farelake.llm.terms import distinct_terms, term_hashes
from farelake.sources.workspace import materialize

# Fraction of the lexicon in each subset. The first digest is the classic I-Match signature.
# Small subsets tolerate larger edits, and the range of sizes suits texts of any length.
SUBSET_FRACTIONS = (
    1.0,
    *[1 / 2] * 3,
    *[1 / 8] * 6,
    *[1 / 32] * 14,
    *[1 / 128] * 24,
    *[1 / 512] * 16,
)

# Hexadecimal digits per digest. A digest is all zeros if the text has no term in its subset.
DIGEST_DIGITS = 12

MAX_BROADCAST_TERMS = 2_000_000


def build_lexicon(
    docs: DataFrame, idf_range: tuple[float, float] = (0.2, 0.8)
) -> DataFrame:
    """Materialize each ``term`` of the corpus whose normalised ``idf`` is within ``idf_range``.

    For ``n`` rows, the IDF is ``log(n / document_frequency) / log(n)``: 0 for a term that occurs
    in every text, and 1 for a term that occurs in only one.
    """
    n = max(docs.count(), 2)
    terms = docs.select(distinct_terms("text").alias("terms"))
    doc_frequencies = (
        terms.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf_scores = doc_frequencies.select(
        "term", log(float(n), n / col("count")).alias("idf")
    )
    return materialize(idf_scores.where(col("idf").between(*idf_range)), "lexicon")


def add_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: Mapping[str, str] | None = None,
    *,
    subset_fractions: tuple[float, ...] = SUBSET_FRACTIONS,
    seed: int = 0,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint column for each text column.

    ``columns`` maps input to output column names, by default ``text`` to ``fingerprint``.
    A lexicon of up to ``broadcast_terms`` terms is broadcast, and a larger one is joined with the
    texts' terms. The fingerprints are the same either way.

    Identical texts have identical fingerprints, and null is treated as an empty string. A text
    with no lexicon terms falls back to a hash of all its bytes. Long texts are not truncated. Ids
    are ignored and duplicate rows are kept. Other columns are preserved unless they share a name
    with an output column. Empty input produces empty output.
    """
    columns_by_temp_name = {
        temp_column_name("digests"): pair
        for pair in (columns or {"text": "fingerprint"}).items()
    }
    texts = {
        name: coalesce(named(source), lit(""))
        for name, (source, _) in columns_by_temp_name.items()
    }
    if lexicon.count() <= broadcast_terms:
        terms = lexicon.select("term").toArrow()["term"].to_numpy()
        digester = _Digester(
            subset_fractions, seed, docs.sparkSession.sparkContext.broadcast(terms)
        )
        digest_udf = tx.text_udf(digester.of_texts, "string")
        docs = docs.withColumns(
            {name: digest_udf(text) for name, text in texts.items()}
        )
    else:
        for name, text in texts.items():
            docs = _join_digests(
                docs, text, lexicon, _Digester(subset_fractions, seed, None), name
            )

    def build_fingerprint(name: str) -> Column:
        fallback = overlay(name, sha2(texts[name], 256).substr(1, DIGEST_DIGITS), 1)
        return when(col(name).startswith("0" * DIGEST_DIGITS), fallback).otherwise(
            col(name)
        )

    fingerprints = {
        target: build_fingerprint(name)
        for name, (_, target) in columns_by_temp_name.items()
    }
    return docs.withColumns(fingerprints).drop(*columns_by_temp_name)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching digests, ignoring subsets where neither text has a term."""

    def compare_digests(a: Column, b: Column) -> Column:
        return when(greatest(a, b) != "0" * DIGEST_DIGITS, a == b)

    digests = [
        regexp_extract_all(fingerprint, lit("." * DIGEST_DIGITS), 0)
        for fingerprint in (left, right)
    ]
    matches = array_compact(zip_with(*digests, compare_digests))
    return let(
        matches, lambda flags: try_divide(size(array_remove(flags, False)), size(flags))
    )


@dataclass(frozen=True)
class _Digester:
    shares: tuple[float, ...]
    seed: int
    lexicon: Broadcast | None

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.lexicon.value)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the digests of each text using the broadcast lexicon."""
        terms, offsets = term_hashes(texts)
        matched_indices = np.flatnonzero(self._index.get_indexer(terms) >= 0)
        return self.of_terms(
            tx.as_lists(
                terms[matched_indices], np.searchsorted(matched_indices, offsets)
            )
        )

    def of_terms(self, term_lists: pa.Array) -> pa.Array:
        """Compute the digests of each list of lexicon terms."""
        offsets = tx.counts_to_bounds(
            term_lists.value_lengths().fill_null(0).to_numpy()
        )
        terms, offsets = tx.distinct(
            term_lists.flatten().to_numpy().view(np.uint64), offsets
        )
        digests = np.empty((len(term_lists), len(self.shares)), ">u8")
        for subset, multiplier in enumerate(
            tx.hash_multipliers(len(self.shares), self.seed)
        ):
            term_indices = np.flatnonzero(
                terms * multiplier <= int(self.shares[subset] * 2**64) - 1
            )
            subset_offsets = np.searchsorted(term_indices, offsets)
            positions = tx.concat_ranges(1, np.diff(subset_offsets)).astype(np.uint64)
            digests[:, subset] = tx.group_sums(
                tx.mix64(terms[term_indices] + positions * multiplier), subset_offsets
            )
        truncated = digests[..., None].view(np.uint8)[..., : DIGEST_DIGITS // 2]
        return pa.array([row.tobytes().hex() for row in truncated], pa.string())


def _join_digests(
    docs: DataFrame,
    text: Column,
    lexicon: DataFrame,
    digester: _Digester,
    output_col: str,
) -> DataFrame:
    def compute_digests(term_lists: pa.Array) -> pa.Array:
        return digester.of_terms(term_lists)

    join_key = temp_column_name("key")
    text_hash = unhex(sha2(text, 256))
    terms = docs.select(text_hash.alias(join_key), distinct_terms(text).alias("terms"))
    terms = terms.select(join_key, explode("terms").alias("term"))
    matched_terms = terms.join(lexicon.select("term").hint("merge"), "term", "semi")
    term_lists = matched_terms.groupBy(join_key).agg(
        collect_set("term").alias(output_col)
    )
    joined = docs.join(
        materialize(term_lists, "lexicon-terms"), text_hash == col(join_key), "left"
    )
    return joined.withColumn(
        output_col, arrow_udf(compute_digests, "string")(output_col)
    ).drop(join_key)
