"""URL filtering with allow/block lists and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among unwanted URLs; long URLs use level-wise mining instead.
Itemsets that meet the support and confidence thresholds over all labelled URLs become rules.
Both kinds of rules are stored as tables and matched with joins.
"""

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.llm.frames import (
    broadcast_if_small,
    null_safe_join,
    get_shuffle_partitions,
)
from freightlens.session import stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def extract_tokens(url: Column) -> Column:
    """Return the sorted, distinct, lowercase tokens of a URL's host, path and query, such as ``host:casino``."""

    def tokenise_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.sort_array(
        F.array_distinct(
            F.concat(
                tokenise_part("host", 1),
                tokenise_part("path", 2),
                tokenise_part("query", 3),
            )
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.9,
    basket_size: int = 12,
) -> DataFrame:
    """Mine blocking rules from rows with a ``url`` and a boolean ``unwanted`` label.

    Each rule has ``tokens``, ``support`` (the number of unwanted URLs containing all of them), ``confidence``
    and ``key`` (its rarest token, used as the join key). Support must reach both ``min_count`` and the
    fraction ``min_support`` of all labelled URLs. Unlabelled rows are ignored, duplicates are counted
    individually, and empty input produces no rules.

    The number of itemsets doubles with each token, so a URL with more than ``basket_size`` frequent tokens
    only generates candidates in which every token excludes some wanted URL. Any other itemset contains a
    shorter rule with at least the same confidence, so ``classify_urls`` returns the same rows as it would
    with the full rule set, regardless of ``basket_size``.
    """
    baskets = labelled_urls.filter(F.col("unwanted").isNotNull()).groupBy(
        extract_tokens(F.col("url")).alias("basket")
    )
    baskets = stage(
        baskets.agg(
            F.count("*").alias("urls"), F.count_if("unwanted").alias("unwanted")
        )
    )
    support_threshold = max(
        min_count, min_support * (baskets.agg(F.sum("urls")).first()[0] or 0), 1
    )

    tokens = _aggregate_support(
        baskets.withColumn("token", F.explode("basket")), "token"
    )
    tokens = broadcast_if_small(
        stage(tokens.filter(F.col("support") >= support_threshold))
    )
    baskets = stage(_prune_infrequent_tokens(baskets, tokens)).withColumn(
        "long", F.size("basket") > basket_size
    )

    itemsets = _with_join_key(
        _mine_frequent_itemsets(baskets.filter("NOT long"), support_threshold), tokens
    )
    levels = (
        level.select("tokens", "key")
        for level in _mine_itemsets_by_level(baskets, tokens, support_threshold)
    )
    candidates = stage(reduce(DataFrame.union, levels, itemsets).distinct())

    rules = _aggregate_support(_match_mined_rules(baskets, candidates), "tokens", "key")
    rules = rules.select(
        "tokens",
        "key",
        "support",
        (F.col("support") / F.col("urls")).alias("confidence"),
    )
    return stage(
        rules.filter(
            (F.col("support") >= support_threshold)
            & (F.col("confidence") >= min_confidence)
        )
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` per page.

    A rule in ``listed_rules`` (``host``, ``path``, ``verdict``) matches its host and all subdomains when its
    path is a prefix of the page's path. The longest match wins, and ties go to the blocking rule. A page with
    no listed match is blocked if it contains all tokens of a rule in ``mined_rules``. The mined rule with the
    highest confidence is reported, with ties going to the shortest.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Listed rules containing a
    null are ignored. Each page produces one row, including duplicates and pages with a null id; other columns
    are ignored.
    """
    url, page_keys = F.col("url"), ["page_id", "url"]
    pages = pages.select(
        *page_keys, extract_host(url).alias("host"), extract_path(url).alias("path")
    )

    longest_rule = F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("listed")
    listed_matches = (
        _match_listed_rules(pages, listed_rules).groupBy(*page_keys).agg(longest_rule)
    )
    most_confident_rule = F.min(
        F.struct(-F.col("confidence"), F.size("tokens"), "tokens", "confidence")
    ).alias("mined")
    mined_matches = (
        _match_mined_rules(pages.withColumn("basket", extract_tokens(url)), mined_rules)
        .groupBy(*page_keys)
        .agg(most_confident_rule)
    )

    mined_verdict = F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return null_safe_join(
        null_safe_join(pages, listed_matches, page_keys, "left"),
        mined_matches,
        page_keys,
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _aggregate_support(baskets: DataFrame, *keys: str) -> DataFrame:
    return baskets.groupBy(*keys).agg(
        F.sum("urls").alias("urls"), F.sum("unwanted").alias("support")
    )


def _prune_infrequent_tokens(baskets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Drop infrequent tokens from each basket and sum the counts of baskets that become identical."""
    items = baskets.withColumn("basket_id", F.sha2(F.array_join("basket", " "), 256))
    items = items.withColumn("token", F.explode("basket")).join(
        tokens.select("token"), "token"
    )
    pruned = items.groupBy("basket_id", "urls", "unwanted").agg(
        F.sort_array(F.collect_list("token")).alias("basket")
    )
    return _aggregate_support(pruned, "basket").withColumnRenamed("support", "unwanted")


def _mine_frequent_itemsets(baskets: DataFrame, support_threshold: float) -> DataFrame:
    """Return the itemsets (``tokens``) found in at least ``support_threshold`` unwanted URLs of these baskets."""
    unwanted_baskets = baskets.filter("unwanted > 0").withColumnRenamed(
        "basket", "items"
    )
    transactions = stage(
        _replicate_rows(unwanted_baskets, F.col("unwanted")).select("items")
    )
    min_support = min(1.0, (support_threshold - 0.5) / max(transactions.count(), 1))
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_shuffle_partitions(baskets)
    )
    return fp_growth.fit(transactions).freqItemsets.select(
        F.sort_array("items").alias("tokens")
    )


def _mine_itemsets_by_level(
    baskets: DataFrame, tokens: DataFrame, support_threshold: float
) -> Iterator[DataFrame]:
    """Yield the itemsets from long unwanted URLs that are frequent over all baskets, in order of size.

    A token is redundant if the itemset matches the same wanted URLs without it. It is then redundant in
    every superset too, so only itemsets with no redundant tokens are kept and extended.
    """
    baskets = baskets.withColumn("proposes", F.expr("long AND unwanted > 0"))
    seeds = (
        baskets.filter("proposes")
        .select(F.explode("basket").alias("token"))
        .distinct()
        .join(tokens, "token")
    )
    level = stage(
        seeds.selectExpr(
            "array(token) AS tokens", "urls - support AS wanted", "token AS key"
        )
    )

    extension_tokens = F.filter(
        "basket", lambda token: token > F.element_at("tokens", -1)
    )
    subsets = F.transform("tokens", lambda token: F.array_remove("tokens", token))
    totals = [
        F.expr("sum(urls - unwanted) AS wanted"),
        F.expr("sum(unwanted) AS support"),
    ]
    while not level.isEmpty():
        yield level
        parents = level.filter("wanted > 0")
        candidates = _match_mined_rules(baskets, parents.drop("wanted")).withColumn(
            "token", F.explode(extension_tokens)
        )
        candidates = candidates.groupBy(
            F.array_append("tokens", F.col("token")).alias("tokens")
        )
        candidates = candidates.agg(*totals, F.bool_or("proposes").alias("proposed"))
        candidates = candidates.filter(
            F.col("proposed") & (F.col("support") >= support_threshold)
        ).withColumn("subset", F.explode(subsets))
        refinements = candidates.join(
            parents.selectExpr("tokens AS subset", "wanted AS wanted_before"), "subset"
        )
        refinements = (
            refinements.filter("wanted < wanted_before")
            .groupBy("tokens", "wanted")
            .count()
        )
        level = stage(
            _with_join_key(
                refinements.filter(F.col("count") == F.size("tokens")).drop("count"),
                tokens,
            )
        )


def _with_join_key(itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add each itemset's rarest token as its join ``key``."""
    items = itemsets.withColumn("token", F.explode("tokens")).join(tokens, "token")
    return items.groupBy(*itemsets.columns).agg(
        F.min(F.struct("urls", "token"))["token"].alias("key")
    )


def _replicate_rows(
    df: DataFrame, num_copies: Column, copies_per_task: int = 2**16
) -> DataFrame:
    """Replicate each row ``num_copies`` times, splitting large counts across tasks to avoid skew."""
    chunks = df.withColumn(
        "made", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(copies_per_task)))
    ).hint("rebalance")
    return chunks.withColumn(
        "copy",
        F.explode(
            F.sequence(
                F.lit(1), F.least(num_copies - F.col("made"), F.lit(copies_per_task))
            )
        ),
    )


def _match_mined_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each row to every rule whose tokens are all in its ``basket``, joining on the rule's key."""
    candidates = df.withColumn("key", F.explode("basket")).join(
        broadcast_if_small(rules), "key"
    )
    return candidates.filter(F.size(F.array_except("tokens", "basket")) == 0)


def _match_listed_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each page to every applicable listed rule, joining on its host and parent domains."""
    domain = F.translate("host", ascii_uppercase, ascii_lowercase)
    rules = rules.select(
        domain.alias("domain"), F.col("path").alias("prefix"), "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth))
    )
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    candidates = pages.withColumn("domain", F.explode(domains)).join(
        broadcast_if_small(rules), "domain"
    )
    return candidates.filter(F.startswith("path", "prefix")).withColumn(
        "rule", F.concat("domain", "prefix")
    )
