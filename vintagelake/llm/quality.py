"""Document quality filters: threshold rules compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import ConfigError
from vintagelake.llm.columns import let, with_struct_fields
from vintagelake.llm.words import WORD_PATTERN

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


class Threshold(NamedTuple):
    """A rule requiring ``count`` (or ``count / per``) to be in ``[least, most]``, inclusive."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


THRESHOLDS = (
    Threshold("length", "n_words", least=50),
    Threshold("word_length", "word_chars", per="n_words", least=3, most=10),
    Threshold("symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("stop_words", "n_stop_words", per="n_words", least=0.04),
    Threshold("line_length", "n_words", per="n_lines", least=3),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.4),
    Threshold("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)

# The most common function words per language. Other languages need their own stop word list.
STOP_WORDS = {
    "de": (
        "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich und von zu"
    ),
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "es": "a al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec ce dans de des du en est et il la le les par pas pour que qui sur un une",
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


def evaluate_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Evaluate each full text and add ``COUNT_COLUMNS``, ``failed_rules`` (names) and ``kept``.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    a trigram that occurs more than once in the text. Requires no shuffle and no Python UDFs.

    Null text is treated as empty: all counts are zero, and a ratio with a zero denominator never
    fails a rule. Thresholds are inclusive. Rows are evaluated independently, in ``O(n log n)`` for
    ``n`` words, and are not deduplicated. Input columns are preserved unless they share a name with
    an output column.
    """
    for rule in thresholds:
        if rule.count not in COUNT_COLUMNS or rule.per not in (*COUNT_COLUMNS, None):
            raise ConfigError(
                f"the rule {rule.name} may only use the counts {', '.join(COUNT_COLUMNS)}"
            )

    def apply_rules(counts: Column) -> Column:
        violations = [
            F.when(_violates_rule(rule, counts), rule.name) for rule in thresholds
        ]
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return with_struct_fields(
        documents, let(_compute_quality_counts(text, stop_words), apply_rules)
    )


def _violates_rule(rule: Threshold, counts: Column) -> Column:
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < F.lit(rule.least)) | (value > F.lit(rule.most))


def _compute_quality_counts(text: Column, stop_words: Mapping[str, str]) -> Column:
    base_forms = " ".join(stop_words.values()).split()
    case_variants = sorted(
        {*base_forms, *map(str.capitalize, base_forms), *map(str.upper, base_forms)}
    )

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(case_variants))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count distinct word positions in repeated n-grams, sorting to make duplicates adjacent."""
    n_ngrams = F.size(words) - (_REPEAT_NGRAM_SIZE - 1)

    def build_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        return F.struct(
            F.concat_ws(" ", *ngram_words).alias("words"), start.alias("at")
        )

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(index: Column) -> Column:
            starts = ngrams[index - 1]["at"], ngrams[index]["at"]
            return F.array(
                *(
                    start + offset
                    for start in starts
                    for offset in range(_REPEAT_NGRAM_SIZE)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_ngrams - 1),
            lambda index: ngrams[index]["words"] == ngrams[index - 1]["words"],
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), n_ngrams - 1), build_ngram))
    return F.when(n_ngrams > 1, let(ngrams, count_covered_words)).otherwise(0)
