"""Queries that apply the corpus operators to the corpus tables with production settings.

Long outputs are replaced by digests so that two runs can be compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import (
    bpe,
    compression_quality,
    decontamination,
    jaccard_join,
    secret_scan,
    suffix_dedup,
    threshold_search,
    token_counts,
    toxicity,
    url_rules,
)
from freightlens.llm.frames import null_safe_join, read_table, whole_text
from freightlens.llm.labelled import held_out
from freightlens.session import create_literal_df, new_scratch_dir

CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3

# Manually maintained URL rules, as (host, path, verdict).
LISTED_URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# DuckDB reference queries that produce the same results by brute-force pairwise comparison.
LISTED_URL_RULES_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, LISTED_URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 5
"""


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(
        _tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> compression_quality.QualityModel:
    labels = _read_training_labels(spark, data_dir, "quality")
    return compression_quality.train(read_table(spark, data_dir, "documents"), labels)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in earlier documents.

    Returns each document's removal statistics and a digest of its remaining bytes.
    """
    return suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the manual rules, falling back to rules mined from the labels.

    Pages are joined to labels on the document id at the end of their URL path. A page is unwanted if that
    document is low quality or toxic. Unmatched pages are still classified, but are not used for rule mining.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(
        url_rules.extract_path(F.col("url")), r"/(\d+)(?:/|\.\w+)?$", 1
    ).try_cast("long")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS unwanted"
    )
    mined_rules = url_rules.mine_rules(
        pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    )
    manual_rules = create_literal_df(
        spark,
        LISTED_URL_RULES,
        {"host": "string", "path": "string", "verdict": "string"},
    )
    return url_rules.classify_urls(pages, manual_rules, mined_rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum overlap with those items."""
    documents = read_table(spark, data_dir, "documents")
    join_keys = ["doc_id", "text_hash"]
    leaks = decontamination.find_leaks(
        documents, read_table(spark, data_dir, "benchmark")
    ).groupBy(*join_keys)
    leaks = leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("overlap").alias("overlap"),
    )
    return null_safe_join(
        documents.select("doc_id", F.xxhash64(whole_text()).alias("text_hash")),
        leaks,
        join_keys,
        "left",
    ).select(
        "doc_id",
        F.isnotnull("item_ids").alias("contaminated"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        F.concat_ws(",", F.col("item_ids").cast("array<string>")).alias("items"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by inner product, with vectors quantised to 1/256."""
    vector = threshold_search.quantise(F.col("embedding"), 256)
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return threshold_search.top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, a digest of the base-kind spans, and all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    documents = read_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", secret_scan.secret_spans("text").alias("found")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("found")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster at Jaccard similarity >= 0.75."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Held-out labels are excluded from training."""
    score = train_quality_model(spark, data_dir).score("text")
    return _predict_labels(
        read_table(spark, data_dir, "documents"), score, QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. Held-out labels are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.train(documents, _read_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(documents, model.score("text"), TOXICITY_THRESHOLD)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window.

    Runs that share a ``cache_dir`` encode only uncached texts. If it is omitted, a new cache is created.
    """
    tokenizer = token_counts.TokenizerFile.read(
        _tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    cache_dir = cache_dir or new_scratch_dir(spark, "token-counts")
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer, cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return labels.filter(~held_out(F.col("doc_id")))


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
