"""Tests for URL rules, name segmentation and the naive Bayes model. All URLs are synthetic."""

import math
from itertools import permutations, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobtide.llm import segmentation, url_filter
from jobtide.llm.jobs import URL_RULES, url_verdicts
from jobtide.llm.url_filter import Rule
from tests.compare import rows
from tests.llm.made_up import table, with_clashing_columns


def apply_url_filter(spark, urls, rules=()):
    html = "<p class='casino'>Garden news, and cheap or free downloads for example</p>"
    pages_df = table(
        spark, [(*url, html) for url in urls], "page_id long, url string, html string"
    )
    pages_df = with_clashing_columns(pages_df)
    return url_filter.classify_urls(
        pages_df, url_filter.build_page_lexicon(pages_df), rules
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", min_size=1, max_size=3), st.floats(1e-6, 0.3)),
)
def test_viterbi_finds_most_likely_segmentation(name, lexicon):
    def compute_probability(words):
        word_prob = segmentation.UNKNOWN_WORD_PROBABILITY
        letter_prob = segmentation.UNKNOWN_LETTER_PROBABILITY
        return math.prod(
            lexicon.get(word, word_prob * letter_prob ** len(word)) for word in words
        )

    separator_choices = product(["", " "], repeat=len(name))
    candidates = [
        "".join(map("".join, zip(name, separators, strict=True))).split()
        for separators in separator_choices
    ]
    actual = segmentation.viterbi(name, lexicon)
    assert "".join(actual) == name
    assert math.isclose(
        compute_probability(actual), max(map(compute_probability, candidates))
    )


def test_segments_names_using_lexicon_table(spark, no_broadcast):
    word_probs = [("free", 0.1), ("bets", 0.01), ("be", 0.2)]
    lexicon_df = table(spark, word_probs, "word string, probability double")
    names_df = table(
        spark, zip(["freebets", "freebets", "xyzzy", "", None]), "name string"
    )
    actual_df = segmentation.segment_names(names_df, lexicon_df)
    assert rows(actual_df) == [("freebets", ("free", "bets")), ("xyzzy", ("xyzzy",))]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "ftp://A.Example.ORG/en/12?/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2#x", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        (
            "https://casino.example.com/fr/",
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("https://example.com/DE/", "example.com", "/DE/", None, "allow"),
        (
            "https://tie.example.net/",
            "tie.example.net",
            "/",
            "tie.example.net",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        Rule("allow", "tie.example.net"),
        Rule("block", "tie.example.net"),
    ]
    actual_df = apply_url_filter(
        spark, enumerate(case[0] for case in cases), rules
    ).drop("log_odds")
    assert rows(actual_df) == [(i, *case[1:]) for i, case in enumerate(cases)]


def test_model_learns_words_that_cooccur_with_seed_words(spark):
    hosts = [f"garden-news{i}" for i in range(60)]
    hosts += [f"lucky-spin-casino{i}" for i in range(20)]
    expected_by_host = {
        "luckyspin": "block",
        "cheapcasino": "block",
        "gardendownloads": "allow",
    }
    urls = [
        (i, f"https://{host}.example.net/")
        for i, host in enumerate([*expected_by_host, *hosts])
    ]
    urls += [urls[0], (None, "https://example.net/" + "long" * 20_000)]
    verdicts = [row[4] for row in rows(apply_url_filter(spark, urls))]
    assert verdicts == [
        "allow",
        "block",
        *expected_by_host.values(),
        *["allow"] * 60,
        *["block"] * 20,
    ]


def test_model_trained_on_labelled_urls_classifies_held_out_hosts(spark):
    words_by_label = {
        True: ["fake", "watch", "outlet", "shop"],
        False: ["city", "museum", "art", "shop"],
    }
    urls = [
        (f"https://{''.join(words)}.example.net/", unwanted)
        for unwanted, vocabulary in words_by_label.items()
        for words in permutations(vocabulary, 3)
    ]
    held_out = urls[::3]
    training = [url for i, url in enumerate(urls) if i % 3]
    edge_cases = [
        training[0],
        (training[0][0], False),
        (None, True),
        (held_out[0][0], None),
    ]
    labelled_df = with_clashing_columns(
        table(spark, training + edge_cases, "url string, unwanted boolean")
    )
    word_probs = [
        (word, 0.1) for word in {*words_by_label[True], *words_by_label[False]}
    ]
    lexicon_df = table(spark, word_probs, "word string, probability double")
    pages_df = table(
        spark, enumerate(url for url, _ in held_out), "page_id long, url string"
    )

    def predict_verdicts(training_df):
        return [
            row[4]
            for row in rows(
                url_filter.classify_urls(pages_df, lexicon_df, labelled=training_df)
            )
        ]

    assert predict_verdicts(labelled_df) == [
        "block" if unwanted else "allow" for _, unwanted in held_out
    ]
    assert set(predict_verdicts(labelled_df.limit(0))) == {"allow"}


def test_seed_words_match_only_whole_host_words_regardless_of_url_length(spark):
    urls = [f"https://downloads.example.net/ads/{i}" for i in range(5)]
    urls.append("https://example.net" + "/garden/news" * 100_000)
    assert (
        rows(apply_url_filter(spark, enumerate(urls)).select("verdict"))
        == [("allow",)] * 6
    )


def test_naive_bayes_matches_hand_computed_odds(spark):
    occurrences = [
        ("a", "spin"),
        ("a", "spin"),
        ("b", "spin"),
        ("b", "news"),
        ("c", "news"),
    ]
    words_df = table(spark, occurrences, "address string, word string")
    labels = [("a", True), ("b", False), ("c", False)]
    labels_df = table(spark, labels, "address string, unwanted boolean")
    spin_ratio = (1 + 1 / 5) / (1 / 3 + 1 / 5)
    news_ratio = (1 / 5) / (2 / 3 + 1 / 5)
    model = url_filter.NaiveBayes.fit(words_df, labels_df)
    odds = [math.exp(row[1]) for row in rows(model.log_odds(words_df))]
    assert odds == pytest.approx(
        [
            2 / 3 * spin_ratio * spin_ratio,
            2 / 3 * spin_ratio * news_ratio,
            2 / 3 * news_ratio,
        ]
    )


def test_sample_pages_without_matching_rule_are_classified_by_host(spark, data_dir):
    unmatched_df = url_verdicts(spark, data_dir).where("rule IS NULL")
    verdicts_df = unmatched_df.selectExpr(
        "host RLIKE 'casino|bets|pills|adult|ads-|spam'", "verdict"
    )
    assert rows(verdicts_df.distinct()) == [(False, "allow"), (True, "block")]


def test_handles_empty_input(spark):
    assert not rows(apply_url_filter(spark, []))
