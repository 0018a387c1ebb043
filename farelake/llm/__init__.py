"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
"""

from farelake.session import pickle_module_by_value

pickle_module_by_value(__name__)
