"""Tokenization of text into lowercase alphanumeric terms, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from farelake.llm import texts as tx


def term_hashes(texts: pa.Array, stem_bytes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes of all texts in order, with per-text bounds.

    If ``stem_bytes`` is set, each term's hash is followed by the hash of its prefix of that length.
    """
    buffer = tx.TextBuffer(pc.utf8_lower(texts))
    terms = buffer.terms()
    variants = [terms]
    if stem_bytes:
        variants.append(
            terms._replace(ends=np.minimum(terms.ends, terms.starts + stem_bytes))
        )
    hashes = np.column_stack([buffer.hashes(variant) for variant in variants])
    return hashes.ravel().view(np.int64), len(variants) * terms.bounds


def distinct_terms(text: Column | str, stem_bytes: int = 0) -> Column:
    """Return a text's distinct ``term_hashes`` as a sorted array, which is empty for null text."""

    def hash_distinct_terms(texts: pa.Array) -> pa.Array:
        return tx.as_lists(*tx.distinct(*term_hashes(texts, stem_bytes)))

    return tx.text_udf(hash_distinct_terms, "array<long>")(text)
