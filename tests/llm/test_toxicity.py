"""Test the fuzzy lexicon against reference edit distances, and scoring on synthetic insults."""

from __future__ import annotations

import random
from functools import cache

import pytest

from logcells.llm.fuzzy_lexicon import EXACT, EXTENDED, ONE_EDIT, TWO_EDITS, Lexicon
from logcells.llm.toxicity import (
    MIN_SCORE,
    ToxicityModel,
    assess_toxicity,
    fit_toxicity_model,
)
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

# Placeholder insults used as test data.
INSULTS = ("blockhead", "dimwit", "numskull", "grump")


@cache
def edit_distance(a: str, b: str) -> int:
    if not (a and b):
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def reference_matches(words, terms):
    for word in words:
        for term in terms:
            distance = edit_distance(word, term)
            if not distance:
                yield word, EXACT, term
            elif word.startswith(term) and len(term) >= 5:
                yield word, EXTENDED, term
            elif distance <= min(len(term) // 4, 2):
                yield word, ONE_EDIT if distance == 1 else TWO_EDITS, term


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng, rows = random.Random(0), []
    for doc_id in range(900):
        words = prose(doc_id, 40).split() + ["trump"] * (doc_id % 50 == 1)
        for insult in rng.sample(INSULTS, 2) if doc_id % 6 == 0 else ():
            words.insert(rng.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words), int(doc_id % 6 == 0)))
    near_duplicates = [
        (doc_id, f"{' '.join(INSULTS)} harmless {doc_id}", 1)
        for doc_id in range(900, 930)
    ]
    edge_case_rows = [
        rows[0],
        (None, "dimwit", 0),
        (930, None, 1),
        (931, "dimwit", None),
    ]
    train_df = spark.createDataFrame(
        rows + near_duplicates + edge_case_rows, "doc_id bigint, text string, label int"
    )
    return fit_toxicity_model(train_df, train_df)


def assess_texts(spark, model, texts):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "score used_words"
    )
    return [row[0] for row in docs_df.select(assess_toxicity("text", model)).collect()]


def test_lexicon_search_matches_brute_force():
    rng = random.Random(1)
    terms, words = (
        {"".join(rng.choices("abé", k=rng.randint(1, 10))) for _ in range(n)}
        for n in (60, 500)
    )
    words |= {
        "x",
        "a" * 100,
        *(term + "x" * 70 for term in terms),
        *(f"x{term}" for term in terms),
    }
    matches = list(Lexicon(terms).search(sorted(words)))
    assert {match.kind for match in matches} == {EXACT, EXTENDED, ONE_EDIT, TWO_EDITS}
    assert_rows(matches, reference_matches(words, terms))
    assert not list(Lexicon([]).search(["word"]))


def test_learned_lexicon_contains_exactly_the_insults(model):
    assert {term for _, term in model.weights} == set(INSULTS)


def test_detects_spelling_variants_of_insults(spark, model):
    spellings = [
        "dimwit",
        "DIMWIT!!",
        "d1mwit",
        "d*mwit",
        "dimwitt",
        "dimwits",
        "blokhed",
        "numbskull",
        "grmp",
    ]
    texts = [
        f"{prose(i, 30)} what a {word} {prose(-i, 9)}"
        for i, word in enumerate(spellings)
    ]
    results = assess_texts(spark, model, [*texts, f"{prose(1, 200_000)} dimwit"])
    assert all(row.score >= MIN_SCORE and len(row.used_words) == 1 for row in results)


def test_quoted_and_reported_insults_score_below_direct_abuse(spark, model):
    quotations = [
        'She wrote "you dimwit, you grump" on the wall.',
        "«dimwit»",
        "> you're a dimwit\nPlease stop.",
    ]
    abusive_texts = [
        "What a dimwit.",
        '"Fine" is all that dimwit says, "fine".',
        "It's a dimwit, isn't it?",
    ]
    *quoted, reported, plain, between_quotes, with_apostrophes, targeted = assess_texts(
        spark,
        model,
        [*quotations, "He was called a dimwit.", *abusive_texts, "You are a dimwit."],
    )
    assert all(
        row.score < reported.score and "dimwit" in row.quoted_words for row in quoted
    )
    assert reported.score < MIN_SCORE < plain.score < targeted.score
    assert plain.score == between_quotes.score == with_apostrophes.score


def test_clean_and_edge_case_texts_get_baseline_score(spark, model):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a harmless trump card",
        *(prose(seed, 200) for seed in range(1000, 1050)),
    ]
    [score] = {row.score for row in assess_texts(spark, model, texts)}
    assert 0 < score < 0.05


def test_untrained_model_does_not_flag_text_as_toxic(spark):
    empty_df = spark.createDataFrame([], "doc_id bigint, text string, label int")
    model = fit_toxicity_model(empty_df, empty_df)
    assert assess_texts(spark, model, []) == []
    assert assess_texts(spark, model, ["dimwit"])[0].score < MIN_SCORE


def make_toxic_rows():
    """Generate labelled synthetic rows in which every sixth text ends with an insult."""
    return [
        (i, f"{prose(i, 40)} {'' if i % 6 else INSULTS[i // 6 % 4]}", int(i % 6 == 0))
        for i in range(900)
    ]


def fitted(spark, rows) -> ToxicityModel:
    train_df = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    return fit_toxicity_model(train_df, train_df)


def test_long_toxic_near_duplicates_do_not_displace_insults_from_lexicon(spark):
    rng, rows = random.Random(2), make_toxic_rows()
    # Build a synthetic text of harmless words that appear nowhere else, with ten edits per copy.
    words = ["".join(rng.choices("cfjpqwxyz", k=9)) for _ in range(3000)]
    for doc_id in range(1000, 1300):
        edited_words = [*words, "dimwit"]
        for position in rng.sample(range(len(words)), 10):
            edited_words[position] = str(doc_id)
        rows.append((doc_id, " ".join(edited_words), 1))
    rows += [(doc_id, prose(doc_id, 1500), 0) for doc_id in range(2000, 2400)]
    model = fitted(spark, rows)
    assert {term for _, term in model.weights} == set(INSULTS)
    harmless_result, *insult_results = assess_texts(
        spark, model, [" ".join(words), *INSULTS]
    )
    assert all(harmless_result.score < MIN_SCORE <= row.score for row in insult_results)


def test_lexicon_retains_all_insults_with_large_candidate_set(spark):
    rng = random.Random(3)
    # These synthetic insults and their stems produce over 4,000 candidate terms.
    insults = [
        "".join(rng.choices("cfjpqwxyz", k=rng.randint(12, 40))) for _ in range(200)
    ]
    rows = [(i, prose(i, 60), 0) for i in range(3000)]
    for index, insult in enumerate(insults):
        for _ in range(5 + index % 4):
            rows.append((len(rows), f"{prose(len(rows), 8)} {insult}", 1))
    assert {term for _, term in fitted(spark, rows).weights} == set(insults)


def test_harmless_word_is_allowlisted_when_many_matches_sort_before_it(spark):
    # Add a synthetic document in which 120 other matches sort before the harmless "trump".
    quoted_text = "\n".join(f"> blockhead{i}" for i in range(120))
    rows = [*make_toxic_rows(), (900, f"{quoted_text}\nA trump card.", 0)]
    assert "trump" in fitted(spark, rows).innocent
