"""Language identification by Bayesian fusion of text, markup, address and host evidence.

The posterior P(language | row) is proportional to:

    P(text | language) * P(declared | language) * P(suffix | language)
                       * P(language | the host's other rows)

Host priors are aggregated over all rows and smoothed hierarchically: each host towards its domain,
each domain towards its suffix (TLD), and each suffix towards the global distribution.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.llm import web
from vintagelake.llm.columns import let, named, with_struct_fields
from vintagelake.llm.language_model import UNDETERMINED, LanguageModel, language_code
from vintagelake.operators.cleaning import unused_column_name
from vintagelake.operators.joins import join_lookup, join_group_values
from vintagelake.sources.scratch import checkpoint_dataframe

# Country-code TLDs of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

# Keeps a count positive despite rounding error when a nearly equal vote is subtracted from it.
_ROUNDING_TOLERANCE = 1e-12


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    *,
    text: Column,
    address: Column,
    declared: Column | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.9,
    declared_odds: float = 20.0,
    suffix_odds: float = 5.0,
    smoothing: float = 8.0,
    suffixes: Mapping[str, str] = COUNTRY_SUFFIXES,
) -> DataFrame:
    """Add the most likely ``language``, its posterior as ``confidence``, and a ``kept`` flag.

    ``address`` is a URL or source name, and ``declared`` is a language tag. They multiply the odds
    of the language they indicate by ``suffix_odds`` and ``declared_odds`` respectively.
    ``smoothing`` is the weight of the parent level's prior, in rows. Texts that match none of the
    model's languages are labelled ``und``. ``kept`` is true if the language is in ``accepted`` (by
    default, all of the model's languages) and the confidence is at least ``min_confidence``.

    Null texts and texts without letters are labelled ``und`` with null confidence and are not
    kept. If the model has no languages, no text is kept. Null tags are ignored, and rows with a
    null address are grouped as one host. Each full text is scored twice, once for the priors and
    once for the prediction. Ties go to the language that sorts first. Duplicate rows are counted
    and preserved, other columns pass through unless they share a name with an output column, and
    empty input produces empty output.
    """
    classes = [*model.languages, UNDETERMINED]
    host_col, scores_col, prior_col = (
        unused_column_name(rows, name) for name in ("_host", "_scores", "_prior")
    )
    tag = language_code(F.lit(None) if declared is None else declared)
    suffix = web.extract_tld(F.col(host_col))

    def score_language(hints: Column, index: int, language: str) -> Column:
        matches_tag = hints["tag"] == language
        if language == UNDETERMINED:
            matches_tag = hints["tag"].isNotNull() & ~hints["tag"].isin(
                *model.languages
            )
        matches_suffix = hints["suffix"].isin(suffixes.get(language, "").split())
        return (
            F.coalesce(F.get(scores_col, index), F.lit(0.0))
            + F.when(matches_tag, math.log(declared_odds)).otherwise(0)
            + F.when(matches_suffix, math.log(suffix_odds)).otherwise(0)
        )

    evidence = let(
        F.struct(tag.alias("tag"), suffix.alias("suffix")),
        lambda hints: F.array(
            *(score_language(hints, *entry) for entry in enumerate(classes))
        ),
    )
    has_letters = F.exists(scores_col, lambda score: score != 0)
    scored = rows.withColumns(
        {host_col: web.extract_host(address), scores_col: model.likelihoods(text)}
    )
    vote = F.when(has_letters, _softmax(evidence))
    votes = scored.select(F.col(host_col).alias("host"), vote.alias("votes"))
    priors = _compute_host_priors(votes, len(classes), smoothing).toDF(
        host_col, prior_col
    )
    joined = join_lookup(scored, priors, [host_col], spread_by=[text])

    def compute_posterior(logits: Column) -> Column:
        # Leave-one-out: subtract the row's own vote from the host counts to avoid double counting.
        other_votes = F.zip_with(
            prior_col,
            _softmax(logits),
            lambda count, prob: count - prob + _ROUNDING_TOLERANCE,
        )
        return _softmax(
            F.zip_with(logits, other_votes, lambda logit, count: logit + F.log(count))
        )

    accepted_languages = model.languages if accepted is None else accepted

    def predict(posterior: Column) -> Column:
        confidence = F.array_max(posterior)
        language = F.element_at(
            F.lit(classes), F.array_position(posterior, confidence).cast("int")
        )
        return F.struct(
            F.when(has_letters, language).otherwise(UNDETERMINED).alias("language"),
            F.when(has_letters, confidence).alias("confidence"),
            (
                has_letters
                & language.isin(*accepted_languages)
                & (confidence >= min_confidence)
            ).alias("kept"),
        )

    reordered = joined.select(
        *map(named, rows.columns), host_col, scores_col, prior_col
    )
    return with_struct_fields(
        reordered, let(let(evidence, compute_posterior), predict)
    ).drop(host_col, scores_col, prior_col)


def identify_page_languages(
    pages: DataFrame, model: LanguageModel, **options: object
) -> DataFrame:
    """Run ``identify_languages`` on raw pages, using their ``html`` and ``url`` columns."""
    html = F.col("html").cast("string")
    evidence = {
        "text": web.extract_visible_text(html),
        "declared": web.extract_html_lang(html),
    }
    return identify_languages(pages, model, address=F.col("url"), **evidence, **options)


def _compute_host_priors(votes: DataFrame, width: int, smoothing: float) -> DataFrame:
    """Sum each host's votes per class, adding ``smoothing`` pseudo-counts from its domain prior."""
    vote_totals = F.array(
        *(F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(width))
    )
    hosts = checkpoint_dataframe(votes.groupBy("host").agg(vote_totals.alias("votes")))
    host = F.col("host")
    hosts = hosts.withColumns(
        {"domain": web.extract_domain(host), "suffix": web.extract_tld(host)}
    )
    smoothed_counts = F.zip_with(
        "votes", "parent", lambda count, prob: count + smoothing * prob
    )

    global_counts = F.transform(vote_totals, lambda count: count + 1)
    parent_priors = checkpoint_dataframe(
        hosts.agg(_normalize_weights(global_counts).alias("parent"))
    )
    keys = []
    for level in ("suffix", "domain"):
        level_votes = hosts.groupBy(*keys, level).agg(vote_totals.alias("votes"))
        level_votes = join_group_values(
            level_votes, parent_priors, keys, spread_by=[level]
        )
        keys = [*keys, level]
        parent_priors = checkpoint_dataframe(
            level_votes.select(
                *keys, _normalize_weights(smoothed_counts).alias("parent")
            )
        )
    joined = join_group_values(hosts, parent_priors, keys, spread_by=["host"])
    return checkpoint_dataframe(joined.select("host", smoothed_counts))


def _softmax(logits: Column) -> Column:
    """Compute the numerically stable softmax of an array column."""

    def exponentiate(values: Column) -> Column:
        return let(
            F.array_max(values),
            lambda maximum: F.transform(values, lambda x: F.exp(x - maximum)),
        )

    return _normalize_weights(let(logits, exponentiate))


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, weight: acc + weight)
        return let(
            total, lambda divisor: F.transform(values, lambda weight: weight / divisor)
        )

    return let(weights, divide_by_sum)
