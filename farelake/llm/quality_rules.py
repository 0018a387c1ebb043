"""Heuristic quality rules whose strictness carries a guarantee, in built-in functions only.

The rules tighten together in numbered *levels*. For each stratum and level, the labelled good
documents test the hypothesis that the level rejects more than a tolerated share of good ones,
by the exact binomial distribution. Only a level whose hypothesis is refuted may be used
(Angelopoulos et al., "Learn then Test", 2021).

Two corrections make the guarantee hold for all tests at once. The permitted error is divided
among the strata (Bonferroni). Within a stratum the levels form a fixed sequence with rising
p-values, so testing stops at the first failure and needs no further division.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    exp,
    explode,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.llm.expressions import to_group_key, let
from farelake.operators.joins import broadcast_if_small
from farelake.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
NUM_LEVELS = 20


class Rule(NamedTuple):
    """Rejects a document whose ``measure``, SQL over ``measure_texts``, exceeds the cutoff."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoffs(self) -> Column:
        """The cutoff of each level from 1, falling by equal factors from lenient to strict."""
        factor = (self.strict / self.lenient) ** (1 / (NUM_LEVELS - 1))
        return lit(
            [round(self.lenient * factor**step, 6) for step in range(NUM_LEVELS)]
        )

    def levels_passed(self) -> Column:
        """The highest level at which a document passes."""
        measure = coalesce(expr(self.measure), lit(0))
        return size(F.filter(self.cutoffs(), lambda cutoff: measure <= cutoff))


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.7, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 10.0),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.5),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.4),
)


def compute_text_metrics(docs: DataFrame, stratum: Column | str) -> DataFrame:
    """For every row: ``doc_id``, ``stratum``, counts over the whole text, and ``base_failed``.

    ``n_dup_lines`` counts the lines with a word that equal an earlier one. ``n_repeat_words``
    counts the words inside any three-word window that occurs more than once. A text fails the
    base rules if it is short, or if more than half of it repeats in that way.
    """
    text = coalesce("text", lit(""))

    def of_words(words: Column) -> Column:
        return array(size(words), length(array_join(words, "")), _repeated_words(words))

    def of_lines(lines: Column) -> Column:
        return array(size(lines), size(lines) - size(array_distinct(lines)))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measured = docs.select(
        "doc_id",
        to_group_key(col(stratum) if isinstance(stratum, str) else stratum).alias(
            "stratum"
        ),
        let(regexp_extract_all(text, lit(WORD_PATTERN), 0), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("capitals"),
    )
    counts = {
        "n_words": "words[0]",
        "word_chars": "words[1]",
        "n_symbols": "symbols",
        "n_dup_lines": "lines[1]",
        "n_repeat_words": "words[2]",
        "n_lines": "lines[0]",
        "n_capitals": "capitals",
    }
    named = [f"bigint({count}) AS {name}" for name, count in counts.items()]
    fails = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return measured.selectExpr("doc_id", "stratum", *named).withColumn(
        "base_failed", expr(fails)
    )


def _repeated_words(words: Column) -> Column:
    """Find windows with equal hashes by sorting numbers, then compare only those as text."""

    def window(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(3)]

    def hash_and_start(_: Column, start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), 32) + start

    def text_and_start(hashed: Column) -> Column:
        start = hashed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    openers = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    suspects = _filter_duplicate_keys(
        transform(openers, hash_and_start), lambda key: shiftright(key, 32)
    )
    repeated = _filter_duplicate_keys(
        transform(suspects, text_and_start), lambda suspect: suspect.text
    )
    covered = transform(
        repeated.start, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key, by which they sort, with another."""

    def beside_an_equal(ordered: Column) -> Column:
        def has_equal(item: Column, place: Column) -> Column:
            before = get(ordered, place - 1)
            after = get(ordered, place + 1)
            return (key(item) == key(before)) | (key(item) == key(after))

        return F.filter(ordered, has_equal)

    return let(sort_array(items), beside_an_equal)


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most so many successes, summed in logarithms."""

    def add_term(so_far: Column, count: Column) -> Column:
        term = so_far.term + log((trials - count + 1) / count * (chance / (1 - chance)))
        total = greatest(so_far.total, term) + log1p(exp(-F.abs(so_far.total - term)))
        return struct(term.alias("term"), total.alias("total"))

    none = trials * math.log1p(-chance)
    counts = array_remove(sequence(lit(0), successes), 0)
    start = struct(none.alias("term"), none.alias("total"))
    return aggregate(counts, start, add_term, lambda sums: exp(sums.total))


def calibrate_levels(
    measured: DataFrame,
    labels: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """The ``level`` of each ``stratum`` in which one can be vouched for, with the evidence.

    With probability ``1 - error``, no stratum loses more than ``false_rejection`` of the good
    documents (``label`` 1) that pass the base rules. All labels count. Of the levels vouched for,
    the one wins whose rejected poor documents most outnumber the good; a tie goes to the stricter.
    """
    if not (0 < false_rejection < 1 and 0 < error < 0.5):
        raise ValueError("false_rejection must lie in (0, 1) and error in (0, 0.5)")
    passed = array_min(array(*(rule.levels_passed() for rule in rules))).alias("passed")
    holdout = (
        measured.filter(~col("base_failed"))
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        # A repeated row is no further evidence.
        .groupBy("stratum", "doc_id")
        .agg(F.min(passed).alias("passed"), (F.max("label") == 1).alias("is_good"))
    )
    is_good = col("is_good")
    is_rejected = col("passed") < col("level")
    evidence = (
        holdout.withColumn("level", explode(sequence(lit(1), lit(NUM_LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            count_if(is_good).alias("good"),
            count_if(is_good & is_rejected).alias("good_rejected"),
            count_if(~is_good & is_rejected).alias("poor_rejected"),
        )
    )
    good, lost = col("good"), col("good_rejected")
    # From the mean upwards the p-value is at least a half, and need not be summed.
    p_value = when(
        lost < good * false_rejection, binomial_cdf(lost, good, false_rejection)
    )
    strata = holdout.agg(count_distinct("stratum")).scalar()
    vouched = evidence.withColumn("p_value", p_value).filter(
        col("p_value") * strata <= error
    )
    merit = struct(col("poor_rejected") - lost, "level")
    best = max_by(struct(*vouched.columns), merit).alias("best")
    return vouched.groupBy("stratum").agg(best).select("best.*")


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: Column | str,
    *,
    rules: Sequence[Rule] = RULES,
    **guarantee: float,
) -> DataFrame:
    """``measure_texts``, then the stratum's ``level``, the ``failed_rules`` at it, and ``kept``.

    ``labels`` has ``doc_id`` and ``label``; see ``choose_levels`` for the guarantee. A stratum
    with too few labels gets level 0, at which only the base rules apply.

    Null and empty texts have no words, and so fail the base rules. A null stratum is the same as
    the empty text. Null labels are ignored. Rows with a null or repeated id are judged like any
    other. Long texts are measured whole, other columns are ignored, and an empty table gives an
    empty one.
    """
    measured = materialize(compute_text_metrics(docs, stratum), "text-measures")
    levels = materialize(
        calibrate_levels(measured, labels, rules=rules, **guarantee), "rule-levels"
    )
    failures = [when(rule.levels_passed() < col("level"), rule.name) for rule in rules]
    return (
        measured.join(
            broadcast_if_small(levels.select("stratum", "level")), "stratum", "left"
        )
        .select(*measured.columns, zeroifnull("level").alias("level"))
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
    )
