import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlens.llm.decontamination import (
    RetrievalConfig,
    find_leaks,
    subsequence_overlap,
    drop_leaked_documents,
)
from freightlens.llm.latent_space import (
    Passages,
    fit_latent_space,
    compute_idf,
    terms_of,
    unpack_terms,
)
from tests.llm.corpus import (
    WORDS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
)

BENCHMARK_ITEMS = [
    (item, prose(f"item {item}", 15 + item % 45)) for item in range(200)
] + [(200, prose("long item", 400))]


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def wrap_in_prose(text, seed):
    return f"{prose(seed, 30 + seed % 37)} {text} {prose(-seed, seed % 50)}"


@pytest.mark.parametrize(
    "retrieval", [RetrievalConfig(), RetrievalConfig(block_words=3_000)]
)
def test_finds_all_injected_leaks_without_false_positives(spark, retrieval):
    rewrites = [
        str,
        lambda text: text.upper().replace(" ", "!! — "),
        lambda text: replace_random_words(text, 1, len(text) // 90),
    ]
    injected = [
        (1_000 * index + item_id, item_id, rewrite(text))
        for item_id, text in BENCHMARK_ITEMS
        for index, rewrite in enumerate(rewrites)
    ]
    clean = [prose(f"clean {seed}", 300) for seed in range(300)]
    clean += [
        wrap_in_prose(" ".join(sorted(text.split())), item_id)
        for item_id, text in BENCHMARK_ITEMS[30:45]
    ]
    clean += [
        wrap_in_prose(" ".join(text.split()[:5]), item_id)
        for item_id, text in BENCHMARK_ITEMS[30:45]
    ]
    rows = [
        *((doc_id, wrap_in_prose(text, doc_id)) for doc_id, _, text in injected),
        *enumerate(clean, 5_000),
    ]
    leaks_df = find_leaks(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), retrieval
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == sort_rows(
        row[:2] for row in injected
    )


def test_loose_paraphrase_is_flagged_only_with_its_answer(spark):
    question = random.Random(1).sample(WORDS[2_000:], 20)
    paraphrase = " ".join(
        word if index % 3 else "other" for index, word in enumerate(question)
    )
    benchmark_df = benchmark(spark, [(1, " ".join(question))]).withColumn(
        "answer", F.lit("Forty-two")
    )
    rows = [
        (1, f"{paraphrase}: forty two."),
        (2, f"{paraphrase}: forty one."),
        *((seed, prose(seed)) for seed in range(3, 99)),
    ]
    assert collect_sorted_tuples(
        find_leaks(documents(spark, rows), benchmark_df), "doc_id", "answer_found"
    ) == [(1, True)]


def test_long_verbatim_excerpt_is_flagged_regardless_of_item_length(spark):
    def get_excerpt(item_id, start, num_words):
        return " ".join(BENCHMARK_ITEMS[item_id][1].split()[start : start + num_words])

    copied_spans = [
        (44, 0, 40),
        (200, 0, 270),
        *((200, start, 32) for start in range(0, 369, 4)),
    ]
    copied_spans += [
        (item_id, 3, 32) for item_id, text in BENCHMARK_ITEMS if len(text.split()) >= 50
    ]
    clean = [
        f"before {get_excerpt(200, 100, 31)} after",
        f"{get_excerpt(200, 100, 20)} other {get_excerpt(200, 120, 20)}",
    ]
    clean += [
        " ".join(reversed(get_excerpt(200, 0, 100).split())),
        *(prose(f"clean {seed}") for seed in range(300)),
    ]
    texts = [*(get_excerpt(*span) for span in copied_spans), *clean]
    corpus = documents(
        spark,
        ((doc_id, wrap_in_prose(text, doc_id)) for doc_id, text in enumerate(texts)),
    )
    leaks_df = find_leaks(corpus, benchmark(spark, BENCHMARK_ITEMS))
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == sort_rows(
        enumerate(item_id for item_id, _, _ in copied_spans)
    )


def test_edge_case_rows_are_checked_independently(spark):
    leaked_text = BENCHMARK_ITEMS[0][1]
    clean = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, prose(4)),
        (None, prose(5)),
        (5, prose(6)),
        (5, prose(6)),
    ]
    contaminated = [
        (4, leaked_text),
        (None, leaked_text),
        (6, leaked_text),
        (6, leaked_text),
        (7, f"{prose(7, 100_000)} {leaked_text} {leaked_text}"),
    ]
    corpus = documents(spark, clean + contaminated)
    leaks_df = find_leaks(
        corpus,
        benchmark(
            spark,
            [
                BENCHMARK_ITEMS[0],
                BENCHMARK_ITEMS[0],
                (1, leaked_text),
                (2, None),
                (3, "?"),
                (None, prose(4)),
            ],
        ),
    )
    expected = sort_rows(
        (doc_id, item_id, 1.0) for doc_id in (4, None, 6, 7) for item_id in (0, 1)
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "overlap") == expected
    assert collect_sorted_tuples(
        drop_leaked_documents(corpus, leaks_df)
    ) == collect_sorted_tuples(documents(spark, clean))


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, []), ([(1, None)], BENCHMARK_ITEMS[:1])],
)
def test_empty_tables_have_no_leaks(spark, rows, items):
    assert (
        collect_sorted_tuples(
            find_leaks(documents(spark, rows), benchmark(spark, items))
        )
        == []
    )


def test_overlap_is_minimum_of_unweighted_and_weighted_ratios():
    item = np.array([1, 2, 3, 4])
    text = np.array([4, 1, 9, 2, 3])
    assert subsequence_overlap(item, np.array([1.0, 1, 1, 1]), text) == 0.75
    assert subsequence_overlap(item, np.array([1.0, 1, 1, 7]), text) == 0.7


def test_latent_space_approximates_exact_svd(spark):
    topics = [WORDS[start : start + 6] for start in (100, 200, 300)]
    texts = [
        " ".join(random.Random(seed).choices(topics[seed % 3], k=32))
        for seed in range(90)
    ]
    corpus = documents(spark, enumerate(texts)).select(terms_of("text").alias("terms"))
    (terms, lengths), idf = unpack_terms(
        corpus.toArrow()["terms"].combine_chunks()
    ), compute_idf(corpus)
    vocabulary = np.unique(terms)
    counts_per_doc = [Counter(row) for row in terms.reshape(90, 32)]
    frequencies = np.array(
        [[counts[term] for term in vocabulary] for counts in counts_per_doc]
    )
    assert np.allclose(
        idf[vocabulary], 1 + np.log(91 / (1 + np.count_nonzero(frequencies, axis=0)))
    )

    space = fit_latent_space(
        corpus, Passages(terms, lengths, 32, idf), vocabulary, idf, words=32, rank=8
    )
    tfidf = frequencies * idf[vocabulary]
    exact_components = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    )[2][:3]
    assert (
        np.linalg.svd(exact_components @ (space.axes[1:, :3] / idf[vocabulary, None]))[
            1
        ].min()
        > 0.999
    )
