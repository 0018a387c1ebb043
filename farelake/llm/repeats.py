"""Exact substring deduplication across documents, using a depth-limited suffix array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farelake.llm.expressions import let, temp_column_name
from farelake.llm.repeat_search import BLOCK_BYTES, find_repeated_ranges
from farelake.operators.joins import broadcast_if_small
from farelake.sources.workspace import materialize, scratch


def find_repeats(
    docs: DataFrame, *, depth: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept_bytes`` for each row.

    A UTF-8 byte is removed if it lies in a window of ``depth`` bytes that also occurs in a
    document with a smaller id. Windows are matched on the original input and never cross document
    boundaries. Spans are maximal removed ranges, with a zero-based ``start`` and exclusive ``end``.

    Null text is treated as empty. Rows with the same id are not matched against each other, and
    rows with a null id are excluded from matching. Long texts are searched in overlapping chunks,
    which does not affect the result. Other columns are ignored, and empty input gives empty output.
    """
    data = coalesce("text", lit("")).cast("binary")
    return _with_spans(
        docs.select("doc_id", "text"), "spans", depth, block_bytes
    ).select(
        "doc_id",
        octet_length(data).cast("long").alias("n_bytes"),
        "spans",
        let(data, lambda data: _remove_spans(data, col("spans")))
        .cast("binary")
        .alias("kept_bytes"),
    )


def remove_repeats(
    docs: DataFrame, *, depth: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each text, preserving all other columns.

    A character is removed only if its last byte is, so the text remains valid UTF-8. Documents
    left blank by the removal are dropped; those without repeats are unchanged, even if null or empty.
    """
    spans_col = temp_column_name("spans")
    spans = col(spans_col)
    is_unchanged = size(spans_col) == 0

    def deduplicate_text(data: Column) -> Column:
        def align_to_characters(span: Column) -> Column:
            return _span(
                _character_start(data, span.start), _character_start(data, span.end)
            )

        return let(
            transform(spans, align_to_characters),
            lambda aligned_spans: _remove_spans(data, aligned_spans),
        )

    text = when(is_unchanged, col("text")).otherwise(
        let(col("text").cast("binary"), deduplicate_text)
    )
    deduplicated = _with_spans(docs, spans_col, depth, block_bytes).withColumn(
        "text", text
    )
    return deduplicated.filter(is_unchanged | col("text").rlike(r"\S")).drop(spans_col)


def _with_spans(
    docs: DataFrame, spans_col: str, depth: int, block_bytes: int
) -> DataFrame:
    if depth < 1 or block_bytes < 1:
        raise ValueError("depth and block_bytes must be at least 1")
    # The hash distinguishes different texts that share an id.
    doc_id = docs["doc_id"].cast("long")
    text_key = xxhash64(docs["text"])
    texts = docs.select(doc_id, text_key.alias("text_key"), col("text").cast("binary"))
    with scratch(docs.sparkSession, "repeats") as materialize_temp:
        ranges = find_repeated_ranges(
            texts, depth, materialize_temp, block_bytes
        ).groupBy("doc_id", "text_key")
        sorted_ranges = ranges.agg(
            sort_array(collect_set(struct("start", "end"))).alias(spans_col)
        )
        spans_df = materialize(
            sorted_ranges.withColumn(spans_col, _merge_ranges(col(spans_col))),
            "repeated-spans",
        )
    join_condition = (doc_id == spans_df["doc_id"]) & (text_key == spans_df["text_key"])
    joined = docs.join(broadcast_if_small(spans_df), join_condition, "left")
    return joined.select(docs["*"], coalesce(spans_col, array()).alias(spans_col))


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge adjacent or overlapping sorted ranges by pairing their starts with the sorted ends."""

    def merge(ends: Column) -> Column:
        def is_merged_start(span: Column, index: Column) -> Column:
            return coalesce(span.start > get(ends, index - 1), lit(True))

        def is_merged_end(end: Column, index: Column) -> Column:
            return coalesce(end < get(ranges, index + 1).start, lit(True))

        return zip_with(
            F.filter(ranges, is_merged_start).start,
            F.filter(ends, is_merged_end),
            _span,
        )

    return let(sort_array(ranges.end), merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans into one string."""

    def extract_gap(index: Column) -> Column:
        start = coalesce(get(spans, index - 1).end, lit(0))
        end = coalesce(get(spans, index).start, octet_length(data))
        return substring(data, start + 1, end - start).cast("string")

    return array_join(transform(sequence(lit(0), size(spans)), extract_gap), "")


def _character_start(data: Column, position: Column) -> Column:
    """Find the start of a UTF-8 character by stepping back over up to three continuation bytes."""
    start = position - 3
    for offset in (2, 1, 0):
        byte = substring(data, position - offset + 1, 1)
        start = when(byte.between(b"\x80", b"\xbf"), start).otherwise(position - offset)
    return start
