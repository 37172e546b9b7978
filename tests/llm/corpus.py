"""Helpers for building small test corpora from synthetic words."""

import os
import random
from itertools import accumulate, product

import pyarrow as pa

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vas",
    "ne",
    "dö",
    "shi",
    "pa",
    "qué",
    "ol",
)
WORDS = [
    "".join(parts)
    for length in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(WORDS) + 3)))

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "tag ids score label count digest bucket terms row masked host key rule".split()
)


def prose(seed, words=80):
    return " ".join(
        random.Random(seed).choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def table(spark, rows, partitions=3, **types):
    """Build a DataFrame with the given Arrow types, plus extra columns to expose name collisions in operators."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(types.items())
    }
    extra_columns = {
        name: pa.array(["clutter"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if name not in types
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        partitions
    )


def documents(spark, rows, partitions=3):
    return table(spark, list(rows), partitions, doc_id=pa.int64(), text=pa.string())


def labels(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), label=pa.int32())


def collect_sorted_tuples(df, *columns):
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
