"""Corpus preprocessing pipeline: quality filtering, near-deduplication, decontamination, secret masking, tokenisation.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.llm import bpe, decontamination, jaccard_join, queries, secret_scan
from freightlens.llm.frames import read_table
from freightlens.session import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on the labelled corpus.

    Duplicate rows are kept or dropped together. Null text is scored as empty, and the threshold is inclusive.
    """
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score("text")
        >= queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster, and deduplicate identical rows.

    Rows with null or empty text, or a null id, are never treated as duplicates.
    """
    return jaccard_join.deduplicate_by_group(
        docs, jaccard_join.cluster_near_duplicates(docs)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a verbatim or paraphrased benchmark item. Rows with null or empty text are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaked_documents(docs, leaks)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where the text changed. No rows are dropped."""
    masked_df = docs.select(
        F.struct("*").alias("row"), secret_scan.mask_secrets("text").alias("masked")
    )
    masked_row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField("n_chars", F.length("masked"))
    output_row = F.when(F.col("masked") != F.col("row.text"), masked_row).otherwise(
        F.col("row")
    )
    return masked_df.select(output_row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, token ``ids``, ``n_tokens`` and a SHA-256 of the decoded bytes.

    Null or empty text produces no tokens.
    """
    vocabulary = queries.load_multilingual_vocabulary()
    derived_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
        .withColumns(derived_cols)
        .drop("decoded")
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
