"""Tests for language identification: held-out accuracy and the contribution of each signal."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import LARGE_DATA_CONF, make_df, collect_sorted_rows, settings
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns
from vintagelake.llm import web
from vintagelake.llm.language import identify_languages, identify_page_languages
from vintagelake.llm.language_model import LanguageModel

LANGUAGES = ["de", "en", "fr"]


def run_language_id(df, model, **options):
    return identify_languages(
        df, model, text=F.col("text"), address=F.col("source"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, labels = random.Random(0), LANGUAGES * 10
    texts = [generate_prose(rng, 300, language) for language in labels]
    return LanguageModel.fit(
        documents(spark, [*texts, "x", None], lang=[*labels, None, "it"])
    )


@pytest.fixture(scope="module")
def undecided_model(model):
    """Return a model that uses the English weights for every language, so text scores always tie."""
    return LanguageModel(
        model.languages, np.tile(model.weights[1], (len(LANGUAGES), 1))
    )


def test_held_out_prose_is_classified_correctly_and_retained(spark, data_root):
    corpus_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    high_quality_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").filter(
        "quality = 1"
    )
    fitted_model = LanguageModel.fit(
        corpus_df.filter("doc_id % 2 = 0"), rows_per_language=40
    )
    predictions_df = run_language_id(
        corpus_df.filter("doc_id % 2 = 1"), fitted_model
    ).join(high_quality_df, "doc_id")
    accuracy, retention_rate = predictions_df.selectExpr(
        "avg(int(language = lang))", "avg(int(kept))"
    ).first()
    assert accuracy > 0.97 and retention_rate > 0.99


def test_markup_tld_host_and_domain_each_resolve_ambiguous_text(spark, undecided_model):
    body = (
        f"<script>var und = 'zzz'</script><p>{generate_prose(random.Random(1), 30)}</p>"
    )
    french = [
        (f"https://a.site.example/{n}", '<html lang="FR-ca">', "fr") for n in range(30)
    ]
    english = [
        (f"https://host{n}.example/", "<HTML xml:lang=en>", "en") for n in range(45)
    ]
    german = [(f"https://host{n}.test/", "<html lang='de'>", "de") for n in range(20)]
    untagged = [
        ("https://a.site.example/host", "<html>", "fr"),
        ("https://b.site.example/domain", "<html>", "fr"),
        ("https://other.example/suffix", "<html>", "en"),
        ("https://other.test/suffix", "<html>", "de"),
        ("https://example.at/country", "<html>", "de"),
        (None, "<html>", "en"),
    ]
    cases = [
        (url, head + body, lang)
        for url, head, lang in french + english + german + untagged
    ]
    pages_df = make_df(spark, "url string, html string, lang string", cases)
    with settings(spark, LARGE_DATA_CONF):
        predictions = identify_page_languages(pages_df, undecided_model).collect()
    assert len(predictions) == len(cases)
    assert [
        (row.url, row.language) for row in predictions if row.language != row.lang
    ] == []


def test_long_text_outweighs_all_other_signals(spark, model):
    rng = random.Random(2)
    html = [
        f'<html lang="de"><p>{generate_prose(rng, 80, lang)}</p>'
        for lang in ["de"] * 20 + ["fr"]
    ]
    pages_df = make_df(
        spark, "url string, html string", [("http://example.de", page) for page in html]
    )
    predictions_df = identify_page_languages(pages_df, model, accepted=["de"])
    assert collect_sorted_rows(predictions_df.select("language", "kept")) == [
        ("de", True)
    ] * 20 + [("fr", False)]


def test_handles_edge_cases_mixed_languages_duplicates_and_conflicting_columns(
    spark, model
):
    rng = random.Random(3)
    noise = "".join(rng.choices("bcjkqvwxz ", k=400))
    cases = [
        (text, "und", False)
        for text in (None, "", "12 + 3", noise, "日本語のテキスト" * 9)
    ]
    cases += [(generate_prose(rng, 50_000, "fr"), "fr", True)] * 2
    cases += [
        (
            f"{generate_prose(rng, 150, 'de')} {generate_prose(rng, 60, 'en')}",
            "de",
            True,
        )
    ]
    df = documents(spark, [text for text, _, _ in cases])
    predictions_df = run_language_id(
        with_conflicting_columns(df, "language", "_host", "_prior", "votes"), model
    )
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "language", "kept", "_host")
    ) == [
        (i, language, is_kept, "mine") for i, (_, language, is_kept) in enumerate(cases)
    ]


def test_tie_resolves_to_first_language_and_fails_confidence_threshold(
    spark, undecided_model
):
    prediction = run_language_id(
        documents(spark, [generate_prose(random.Random(4), 50)]), undecided_model
    ).first()
    assert (prediction.language, prediction.confidence, prediction.kept) == (
        "de",
        pytest.approx(1 / 3),
        False,
    )


def test_fit_respects_row_limit_regardless_of_partitioning(spark):
    df = documents(
        spark, [letter for letter in "abcdefgh" for _ in range(5)], lang=["en"] * 40
    )
    partitioned_model, coalesced_model = (
        LanguageModel.fit(train_df, rows_per_language=3)
        for train_df in (df, df.coalesce(1))
    )
    assert (
        np.array_equal(partitioned_model.weights, coalesced_model.weights)
        and (partitioned_model.weights > 0).sum() == 3
    )


@pytest.mark.parametrize("texts", [[], ["nothing is labelled"]])
def test_language_is_undetermined_without_training_labels(spark, texts):
    df = documents(spark, texts)
    predictions_df = run_language_id(df, LanguageModel.fit(df))
    assert collect_sorted_rows(predictions_df.select("language", "kept")) == [
        ("und", False)
    ] * len(texts)


def test_parses_url_components(spark):
    cases = [
        (None, "", "", "", ")/"),
        (
            "HTTP://u@www.A.co.uk:80/X/?b&a#c",
            "www.a.co.uk",
            "a.co.uk",
            "uk",
            "uk,co,a)/x?a&b",
        ),
        (
            "https://m.example.org:81",
            "m.example.org",
            "example.org",
            "org",
            "org,example,m:81)/",
        ),
        ("src1", "src1", "src1", "", "src1)/"),
    ]
    url = F.col("url")
    host = web.extract_host(F.col("url"))
    urls_df = make_df(spark, "url string", [case[:1] for case in cases])
    parsed_df = urls_df.select(
        url, host, web.extract_domain(host), web.extract_tld(host), web.url_key(url)
    )
    assert collect_sorted_rows(parsed_df) == cases
