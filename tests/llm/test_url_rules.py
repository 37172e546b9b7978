import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from freightlens.llm.queries import LISTED_URL_RULES
from freightlens.llm.url_rules import classify_urls, mine_rules
from tests.llm.corpus import sort_rows, table, collect_sorted_tuples


def make_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), unwanted=pa.bool_())


def judged(spark, pages, listed_rules, mined_rules_df):
    listed_rules = table(
        spark, listed_rules, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    return classify_urls(
        table(spark, pages, page_id=pa.int64(), url=pa.string()),
        listed_rules,
        mined_rules_df,
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(make_labelled_urls_df(spark, []))


def test_longest_matching_listed_rule_takes_precedence(spark, no_rules):
    cases = {
        "http://Blog.EXAMPLE.com/en/1?x=/es/": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?to=/en/": ("example.com", "", None, "allow"),
        "https://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://net/fr/http://a.com/": ("net", "/fr/http://a.com/", "net/fr/", "block"),
        "://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
        "http://"
        + "a." * 50_000
        + "com/": ("a." * 50_000 + "com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    verdicts_df = judged(
        spark,
        pages,
        [*LISTED_URL_RULES, ("com", None, "block"), (None, "/", "block")],
        no_rules,
    )
    assert collect_sorted_tuples(
        verdicts_df.drop("mined_rule", "confidence")
    ) == sort_rows((page_id, *cases[url]) for page_id, url in pages)


def test_block_takes_precedence_on_tie_and_empty_input_returns_no_rows(spark, no_rules):
    listed_rules = [("org", "/", "allow"), ("ORG", "/", "block")]
    assert collect_sorted_tuples(
        judged(spark, [(1, "http://a.org/")], listed_rules, no_rules), "verdict"
    ) == [("block",)]
    assert collect_sorted_tuples(judged(spark, [], [], no_rules)) == []


def test_mined_rules_match_brute_force_and_block_unseen_urls(spark):
    rng = random.Random(1)
    words = ["bets", "free", "news", "shop", "win"]
    baskets = [set(rng.sample(words, rng.randint(1, 3))) for _ in range(400)]
    labelled_baskets = [
        (basket, {"free", "bets"} <= basket or rng.random() < 0.05)
        for basket in baskets
    ]
    rows = [
        (f"http://{'-'.join(basket)}/{i}", unwanted)
        for i, (basket, unwanted) in enumerate(labelled_baskets)
    ]
    mined_rules_df = mine_rules(
        make_labelled_urls_df(spark, [*rows, ("http://free-bets/", None), (None, True)])
    )

    expected = []
    for tokens in (
        tokens for size in (1, 2, 3) for tokens in combinations(words, size)
    ):
        labels = [
            unwanted for basket, unwanted in labelled_baskets if set(tokens) <= basket
        ]
        if sum(labels) >= max(5, 0.9 * len(labels)):
            expected.append(
                (
                    [f"host:{token}" for token in tokens],
                    sum(labels),
                    sum(labels) / len(labels),
                )
            )
    assert collect_sorted_tuples(
        mined_rules_df, "tokens", "support", "confidence"
    ) == sort_rows(expected)

    pages = [
        *enumerate(
            ["http://bets.free.org/", "http://free.org/bets", "http://free-bets.com/"]
        )
    ]
    assert collect_sorted_tuples(
        judged(spark, pages, LISTED_URL_RULES, mined_rules_df),
        "page_id",
        "rule",
        "verdict",
        "mined_rule",
    ) == [
        (0, None, "block", "host:bets host:free"),
        (1, None, "allow", None),
        (2, "com/", "allow", "host:bets host:free"),
    ]


def test_repeated_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    url = "http://spam.example/" + "/".join(f"word{i}" for i in range(200))
    tokens = ["host:spam", "host:example", *(f"path:word{i}" for i in range(200))]
    mined_rules_df = mine_rules(
        make_labelled_urls_df(spark, [(url, True)] * 20), basket_size=6
    )
    assert collect_sorted_tuples(
        mined_rules_df, "tokens", "support", "confidence"
    ) == sort_rows(([token], 20, 1.0) for token in tokens)


def test_low_confidence_token_forms_rule_with_long_url_template(spark):
    # These sites are synthetic test data.
    base_url = "http://site/" + "/".join(f"part{i}" for i in range(40))
    rows = (
        [(f"{base_url}/video", True)] * 10
        + [(base_url, True)] * 20
        + [(base_url, False)] * 20
    )
    rows += [(f"http://other/video/part{i}", False) for i in range(40)]
    pages = [
        *enumerate(
            [f"{base_url}/video", "http://site/video", base_url, "http://other/video"]
        )
    ]
    verdicts_df = judged(
        spark, pages, [], mine_rules(make_labelled_urls_df(spark, rows))
    )
    assert collect_sorted_tuples(
        verdicts_df, "page_id", "verdict", "mined_rule", "confidence"
    ) == [
        (0, "block", "host:site path:video", 1.0),
        (1, "block", "host:site path:video", 1.0),
        (2, "allow", None, None),
        (3, "allow", None, None),
    ]


@pytest.mark.parametrize("options", [{}, {"basket_size": 0}])
def test_rule_selection_matches_brute_force_for_long_and_short_urls(spark, options):
    def iter_itemsets(basket):
        tokens = [f"host:{word}" for word in sorted(basket)]
        return (
            itemset
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        )

    rng = random.Random(2)
    baskets = [
        rng.sample("abcdefghijklmno", rng.choice([3, 5, 7, 13, 14])) for _ in range(120)
    ]
    labelled_baskets = [
        (basket, {*"abc"} <= {*basket} and rng.random() < 0.7 or rng.random() < 0.3)
        for basket in baskets
    ]
    rows = [
        (f"http://{'-'.join(basket)}/", unwanted)
        for basket, unwanted in labelled_baskets
    ]
    url_counts = Counter(
        itemset
        for basket, _ in labelled_baskets[:80]
        for itemset in iter_itemsets(basket)
    )
    support = Counter(
        itemset
        for basket, unwanted in labelled_baskets[:80]
        if unwanted
        for itemset in iter_itemsets(basket)
    )
    confidence_by_rule = {
        rule: count / url_counts[rule]
        for rule, count in support.items()
        if count >= 5 and count / url_counts[rule] >= 0.9
    }

    mined_rules_df = mine_rules(make_labelled_urls_df(spark, rows[:80]), **options)
    for tokens, count, confidence in collect_sorted_tuples(
        mined_rules_df, "tokens", "support", "confidence"
    ):
        assert (count, confidence) == (
            support[tuple(tokens)],
            confidence_by_rule[tuple(tokens)],
        )

    expected = []
    for page_id, basket in enumerate(baskets):
        best_rule = min(
            confidence_by_rule.keys() & iter_itemsets(basket),
            key=lambda rule: (-confidence_by_rule[rule], len(rule), rule),
            default=None,
        )
        expected.append(
            (
                page_id,
                best_rule and " ".join(best_rule),
                confidence_by_rule.get(best_rule),
            )
        )
    verdicts_df = judged(
        spark, [*enumerate(url for url, _ in rows)], [], mined_rules_df
    )
    assert collect_sorted_tuples(
        verdicts_df, "page_id", "mined_rule", "confidence"
    ) == sort_rows(expected)
