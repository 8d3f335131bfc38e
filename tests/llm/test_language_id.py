"""Test language identification on generated pages in two synthetic languages."""

from __future__ import annotations

import pytest

from logcells.llm.language_id import (
    UNDETERMINED,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.compare import assert_rows
from tests.llm.samples import SYLLABLES, prose, with_conflicting_columns

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": ("schw", "ö", "pf", "eit", "ck", "zu", "ng", "ar"),
}
DOC_SCHEMA = "lang string, text string"
PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_html_page(
    lang: str | None, declared_lang: str | None = None, num_words: int = 60
) -> str:
    attribute = f' lang="{declared_lang}"' if declared_lang else ""
    body = prose(num_words, num_words, SYLLABLES_BY_LANGUAGE[lang]) if lang else "404"
    script = f"<script>var t='</p>'; {prose(0, 300)}</script><!-- {prose(1, 300)} -->"
    return f"<html{attribute}>{script}<p>{body}&amp;</p></html>"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (lang, prose(seed, 100, syllables))
        for lang, syllables in SYLLABLES_BY_LANGUAGE.items()
        for seed in range(100, 130)
    ]
    edge_case_rows = [
        (None, "no language"),
        ("", "none"),
        (" AA ", None),
        ("cc", "123"),
        rows[0],
    ]
    return fit_language_model(
        with_conflicting_columns(
            spark.createDataFrame(rows + edge_case_rows, DOC_SCHEMA), "bucket count"
        )
    )


def run_language_id(spark, model, rows):
    pages_df = spark.createDataFrame(
        [(page_id, *row) for page_id, row in enumerate(rows)], PAGE_SCHEMA
    )
    return sorted(
        identify_languages(
            with_conflicting_columns(pages_df, "lang host by_text"), model
        ).collect()
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    assert model.languages == ("aa", "bb")
    cases = [
        ("https://big.example.xa/", make_html_page("bb", "aa", 100_000), "bb"),
        (None, make_html_page(None, "BB-Latn"), "bb"),
        ("", '<meta content="bb" http-equiv="Content-Language">', "bb"),
        ("HTTP://user@Niche.example.xa:80/new", make_html_page(None), "bb"),
        ("https://unseen.shop.co.xa/", None, "bb"),
        ("https://unseen.other.co.xa/", "", "aa"),
        ("unseen.xb/path", make_html_page(None, "zz"), "bb"),
        ("http://10.0.0.1/", "<script>never closed", "aa"),
        (None, None, "aa"),
    ]
    crawl_rows = [
        *[("https://big.example.xa/", make_html_page("aa", "aa"))] * 100,
        *[("https://niche.example.xa/", make_html_page("bb", "bb"))] * 12,
        *((f"https://h{i}.shop.co.xa/", make_html_page("bb", "bb")) for i in range(12)),
        *((f"https://site{i}.xb/", make_html_page("bb", "bb")) for i in range(12)),
        *[("https://big.example.xa/", make_html_page("aa"))] * 10,
    ]
    results = run_language_id(spark, model, [case[:2] for case in cases] + crawl_rows)
    assert [row.lang for row in results[: len(cases)]] == [case[2] for case in cases]
    assert all(row.lang == row.text_lang for row in results[len(cases) :])
    assert results[3][3:] == ("niche.example.xa", "xa", None, None, "bb")


def test_posterior_matches_manual_calculation(spark, model):
    rows = [
        ("http://h.d.xa", make_html_page(None, "bb")),
        ("http://h.d.xa", make_html_page("bb", "bb")),
        ("http://other.d.xa", make_html_page("aa", "bb")),
        *[("http://e.xa", make_html_page("aa"))] * 2,
        ("http://far.xb", make_html_page("bb")),
    ]
    global_prior = (2 + 1) / (5 + 2)
    suffix_prior = (0 + 5 * global_prior) / (2 + 5)
    domain_prior = (0 + 5 * suffix_prior) / (1 + 5)
    host_prior = (1 + 5 * domain_prior) / (1 + 5)
    likelihood_bb = (1 + 5 * 0.7) / (2 + 5)
    likelihood_aa = (1 + 5 * 0.15) / (3 + 5)
    joint_bb = host_prior * likelihood_bb
    joint_aa = (1 - host_prior) * likelihood_aa
    assert run_language_id(spark, model, rows)[0][1:3] == (
        "bb",
        pytest.approx(joint_bb / (joint_bb + joint_aa)),
    )


def test_handles_empty_input_and_duplicate_rows(spark, model):
    assert run_language_id(spark, model, []) == []
    untrained_model = fit_language_model(spark.createDataFrame([], DOC_SCHEMA))
    pages_df = spark.createDataFrame(
        [(None, "http://a.xa", make_html_page("aa"))] * 2, PAGE_SCHEMA
    )
    assert_rows(
        identify_languages(pages_df, untrained_model).select("page_id", "lang"),
        [(None, UNDETERMINED)] * 2,
    )
