"""Exact near-duplicate clustering of documents by the Jaccard similarity of their word shingles.

1. Deduplicate identical texts, and filter out texts with too many exclusive shingles (shingles found in
   no other text) to reach the threshold.
2. Index the remaining texts by the segment signatures from ``pigeonhole``. The frequencies of hot
   signatures provide the costs for its probe allocation.
3. Verify texts that share a hot signature against its leader (its most representative text) to form
   initial clusters, identified by ``family``. A million near-duplicates thus take a million comparisons.
4. Match probes to postings in a single join. Only pairs from different clusters are verified, using their
   full shingle sets, and one edge is enough to merge two clusters.

Candidates are never capped, so the components match those of the full similarity graph.
``count_near_duplicates`` follows the same steps, but verifies every pair within a cluster and between
candidate clusters.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.arrays import (
    slice_batches,
    find_sorted,
    mix64,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    slice_by_weight,
    to_list_array,
)
from freightlens.llm.frames import (
    MAX_HOT_KEYS,
    broadcast_if_small,
    select_most_frequent,
)
from freightlens.llm.own_hashes import count_exclusive_hashes
from freightlens.llm.pigeonhole import Partitioning, TokenSets
from freightlens.llm.sightings import (
    bucket_count,
    tag_with_text_hash,
    find_exact_duplicates,
)
from freightlens.llm.words import split_on_whitespace
from freightlens.operators.components import connected_components
from freightlens.operators.ranking import get_top_n_per_group
from freightlens.operators.skew import with_salted_aggregates
from freightlens.session import releasing_shuffles, stage

_TEXT_BYTES_PER_BUCKET = 2**24
_TOKEN_BATCH_SIZE = 2**17
# A text's first segments vote for their hot signatures' leaders. The text is verified against the top-voted leaders.
_VOTING_SEGMENTS, _LEADERS_TRIED = 32, 2


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(3, 4),
    crowd_size: int = 4,
    cell_shingles: int = 2**17,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Texts are split on ASCII whitespace and A-Z are lowercased. Each text is represented by its distinct
    shingles as 64-bit hashes; a text shorter than ``shingle_words`` forms a single shingle. Two texts match
    if their similarity is at least ``threshold``. A null or empty text has an empty set and matches nothing.

    Each input row produces one output row. Rows with the same id share a component, and a row with a null id
    matches nothing and has a null component. Other columns are ignored. The last two parameters only affect
    performance: ``crowd_size`` is the number of postings at which a signature becomes hot, and
    ``cell_shingles`` is the target size of a cell, the partition of a cluster that is verified at once.
    """
    threshold = _validate_threshold(threshold, shingle_words)
    texts = tag_with_text_hash(documents)
    with releasing_shuffles(documents.sparkSession):
        stats = _compute_text_stats(texts, shingle_words)

        eligible = stats.filter("doc_id = first_id AND n_shingles > 0").filter(
            _has_min_shared_fraction(threshold)
        )
        eligible = stage(
            eligible.select("doc_id", "tag", "n_shingles", "n_own").distinct()
        )
        sets = stage(
            _build_shingle_sets(
                texts.join(broadcast_if_small(eligible), ["doc_id", "tag"]),
                shingle_words,
            )
        )
        edges = _build_similarity_edges(sets, threshold, crowd_size, cell_shingles)

        # An exact duplicate inherits the component of first_id. It only becomes a node if its id maps to multiple texts.
        ambiguous_ids = (
            stats.groupBy("doc_id")
            .agg(F.expr("min(tag) < max(tag) AS ambiguous"))
            .filter("ambiguous")
        )
        duplicate_edges = (
            stats.filter("n_shingles > 0")
            .join(ambiguous_ids, "doc_id", "left_semi")
            .select("doc_id", "first_id")
        )
        components = connected_components(edges.union(duplicate_edges))
    nodes = stats.withColumn(
        "node", F.expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, first_id, doc_id)")
    )
    component_id = F.coalesce("component", "node").alias("component_id")
    return nodes.join(components, "node", "left").select(
        "doc_id", "n_shingles", component_id
    )


def count_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction = Fraction(3, 4),
    crowd_size: int = 4,
    cell_shingles: int = 2**17,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches, including exact duplicates.

    Matching rules and parameters are the same as in ``cluster_near_duplicates``, so a row with no id or no words
    has no matches. Duplicate rows are counted individually. Distinct texts are compared once and weighted by
    their row counts, but the cost is quadratic in the number of distinct texts in a near-duplicate cluster.
    The work is distributed across pairs of cells.
    """
    threshold = _validate_threshold(threshold, shingle_words)
    texts = tag_with_text_hash(documents)
    text_keys = ["first_id", "tag"]
    stats = _compute_text_stats(texts, shingle_words).withColumn(
        "linkable", F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    )
    # An id may map to multiple texts, so assign a surrogate key to each distinct text.
    nodes = (
        stats.filter("linkable")
        .groupBy(*text_keys, "n_shingles", "n_own")
        .agg(F.count("*").alias("copies"))
    )
    nodes = stage(nodes.withColumn("node", F.monotonically_increasing_id()))

    eligible = broadcast_if_small(
        nodes.filter(_has_min_shared_fraction(threshold)).withColumnRenamed(
            "first_id", "doc_id"
        )
    )
    node_texts = texts.join(eligible, ["doc_id", "tag"]).withColumn(
        "doc_id", F.col("node")
    )
    sets = _build_shingle_sets(node_texts.dropDuplicates(["doc_id"]), shingle_words)
    sets = stage(sets.join(eligible.selectExpr("node AS doc_id", "copies"), "doc_id"))
    _, assigned_sets, candidates = _build_clusters_and_candidates(
        sets, threshold, crowd_size, cell_shingles
    )
    intra_cluster = (
        assigned_sets.filter("NOT alone")
        .selectExpr("family", "part", "family AS other")
        .distinct()
    )
    bundles = _bundle_candidates(
        assigned_sets,
        candidates.union(intra_cluster),
        F.struct("doc_id", "copies", "shingles"),
        cell_shingles,
    )
    neighbour_counts = (
        _count_neighbours(bundles, threshold)
        .groupBy("node")
        .agg(F.sum("near").alias("near"))
    )

    match_counts = nodes.join(neighbour_counts, "node", "left").selectExpr(
        *text_keys, "copies - 1 + coalesce(near, 0) AS n_links"
    )
    return stats.join(stage(match_counts), text_keys, "left").selectExpr(
        "doc_id", "IF(linkable, n_links, 0) AS n_links"
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep documents whose id is null or the minimum in their group, preserving all columns.

    If multiple rows share a group's minimum id, keep the one with the smallest row hash.
    """
    id_stats = groups.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_stats = id_stats.agg(
        F.count("*").alias("rows"), F.expr("min(component_id) = doc_id AS leads")
    )
    duplicate_ids = stage(id_stats.filter("rows > 1 OR NOT leads"))
    deduplicated = documents.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_ids = duplicate_ids.filter("leads").select("doc_id")
    if not tied_ids.isEmpty():
        tied_rows = documents.join(
            broadcast_if_small(tied_ids), "doc_id", "left_semi"
        ).select(F.struct("*").alias("row"))
        canonical_rows = tied_rows.groupBy("row.doc_id").agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
        deduplicated = deduplicated.unionByName(canonical_rows.select("row.*"))
    return deduplicated.select(*(f"`{name}`" for name in documents.columns))


def _validate_threshold(threshold: Fraction, shingle_words: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    return Fraction(threshold).limit_denominator(10_000)


def _compute_text_stats(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's canonical id (``first_id``) and shingle counts, without the text column."""
    duplicate_map = find_exact_duplicates(texts)
    duplicates = broadcast_if_small(
        duplicate_map.filter("doc_id > first_id").select("doc_id", "tag")
    )
    canonical_texts = texts.join(duplicates, ["doc_id", "tag"], "left_anti")
    counts = _count_shingles(
        canonical_texts,
        shingle_words,
        bucket_count(duplicate_map, _TEXT_BYTES_PER_BUCKET),
    )
    return stage(duplicate_map.join(stage(counts), "tag"))


def _has_min_shared_fraction(min_fraction: Fraction) -> Column:
    """Check whether at least ``min_fraction`` of a text's shingles may also occur in other texts."""
    return (F.col("n_shingles") - F.col("n_own")) * min_fraction.denominator >= F.col(
        "n_shingles"
    ) * min_fraction.numerator


def _hash_shingles(texts: pa.Array, shingle_words: int) -> TokenSets:
    words = split_on_whitespace(texts)
    # Zero-pad each text so that one shorter than shingle_words still yields a complete shingle.
    offsets = lengths_to_offsets(words.per_text + shingle_words)
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], words.per_text)] = words.hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes = hashes * 0x9E3779B97F4A7C15 + padded[shift : shift + len(hashes)]

    counts = np.maximum(words.per_text - shingle_words + 1, words.per_text > 0)
    tokens = mix64(hashes[concat_ranges(offsets[:-1], counts)]).view(np.int64)
    text_indices = parent_indices(counts)
    for text_tokens in np.split(tokens, lengths_to_offsets(counts)[1:-1]):
        text_tokens.sort()
    distinct_mask = run_start_mask(tokens, text_indices)
    return TokenSets(
        tokens[distinct_mask],
        np.bincount(text_indices[distinct_mask], minlength=len(texts)),
    )


def _count_shingles(texts: DataFrame, shingle_words: int, buckets: int) -> DataFrame:
    """Return ``n_shingles`` and ``n_own``, a lower bound on the number of exclusive shingles, for each ``tag``."""
    counts = count_exclusive_hashes(
        texts, lambda batch: _hash_shingles(batch, shingle_words), buckets
    )
    return counts.groupBy("tag").agg(
        F.max("n_hashes").alias("n_shingles"), F.min("n_own").alias("n_own")
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = _hash_shingles(batch["text"], shingle_words)
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(sets.tokens, sets.sizes)
            )

    schema = "doc_id long, n_shingles long, n_own long, shingles array<long>"
    return texts.select("doc_id", "n_shingles", "n_own", "text").mapInArrow(
        shingle_batches, schema
    )


def _build_similarity_edges(
    sets: DataFrame, threshold: Fraction, crowd_size: int, cell_shingles: int
) -> DataFrame:
    """Return an edge list with the same connected components as the full similarity graph."""
    clusters, assigned_sets, candidates = _build_clusters_and_candidates(
        sets, threshold, crowd_size, cell_shingles
    )
    return clusters.union(
        _verify_candidates(
            _bundle_candidates(assigned_sets, candidates, block_shingles=cell_shingles),
            threshold,
        )
    )


def _build_clusters_and_candidates(
    sets: DataFrame, threshold: Fraction, crowd_size: int, cell_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the initial clusters, the sets with their cell assignments, and the candidate (cell, cluster) pairs."""
    partitioning = Partitioning(threshold)
    # Only the smaller of two similar sets needs to be indexed, and it must share at least this fraction of its shingles.
    sets = sets.withColumn(
        "indexed", _has_min_shared_fraction(2 * threshold / (1 + threshold))
    )
    hot_signatures = stage(
        _find_hot_signatures(sets.filter("indexed"), partitioning).filter(
            F.col("count") >= crowd_size
        )
    )
    clusters = stage(
        connected_components(
            _verify_candidates(
                _pair_with_leaders(sets, partitioning, hot_signatures), threshold
            )
        )
    )
    assigned_sets = _assign_cells(sets, clusters, cell_shingles)
    return (
        clusters,
        assigned_sets,
        _find_candidates(assigned_sets, partitioning, hot_signatures),
    )


def _slice_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenSets]]:
    for batch in batches:
        for row_slice in slice_by_weight(
            batch["shingles"].value_lengths().to_numpy(), _TOKEN_BATCH_SIZE
        ):
            yield batch[row_slice], TokenSets.of(batch["shingles"][row_slice])


def _explode_signatures(
    sets: DataFrame,
    columns: list[str],
    signature_fn: Callable[[TokenSets], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Explode each set into one row per ``signature`` returned by ``signature_fn``, keeping ``columns``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_sets in _slice_sets(batches):
            row_indices, signatures = signature_fn(batch_sets)
            yield batch.select(columns).take(row_indices).append_column(
                "signature", pa.array(signatures)
            )

    schema = sets.select(*columns, F.lit(None).cast("long").alias("signature")).schema
    return sets.select(*columns, "shingles").mapInArrow(explode_batches, schema)


def _find_hot_signatures(
    indexed_sets: DataFrame, partitioning: Partitioning
) -> DataFrame:
    """Return each subset ``signature``, its posting ``count`` and its ``leader``, the text with the lowest outlier score."""

    def get_subset_signatures(sets: TokenSets) -> tuple[np.ndarray, np.ndarray]:
        segments = partitioning.segments(sets)
        return segments.owners[segments.sizes > 0], segments.subsets[segments.sizes > 0]

    # The hash is only a tie-breaker, so that a cluster's hot signatures select the same leader.
    outlier_score = (
        F.col("n_own") / F.col("n_shingles") + F.xxhash64("doc_id") / 2.0**90
    )
    postings = _explode_signatures(
        indexed_sets.withColumn("oddity", outlier_score),
        ["doc_id", "oddity"],
        get_subset_signatures,
    ).groupBy("signature")
    return postings.agg(
        F.count("*").alias("count"), F.min_by("doc_id", "oddity").alias("leader")
    )


def _pair_with_leaders(
    sets: DataFrame, partitioning: Partitioning, hot_signatures: DataFrame
) -> DataFrame:
    """Pair each text ``a`` with its top-voted leaders ``b``. The candidate join finds any matches missed here."""

    def get_voting_signatures(batch_sets: TokenSets) -> tuple[np.ndarray, np.ndarray]:
        set_indices, signatures = [], []
        for row_indices, segments, _ in partitioning.probed_bands(batch_sets):
            voting_mask = (segments.sizes > 0) & (
                local_indices(find_runs(segments.owners)[1]) < _VOTING_SEGMENTS
            )
            set_indices.append(row_indices[segments.owners[voting_mask]])
            signatures.append(segments.subsets[voting_mask])
        return np.concatenate(set_indices), np.concatenate(signatures)

    votes = (
        _explode_signatures(sets, ["doc_id"], get_voting_signatures)
        .join(hot_signatures, "signature")
        .groupBy("doc_id", "leader")
        .count()
    )
    top_leaders = get_top_n_per_group(
        votes, ["doc_id"], _LEADERS_TRIED, [F.desc("count"), "leader"]
    )
    top_leaders = broadcast_if_small(
        stage(
            top_leaders.filter("doc_id <> leader").selectExpr(
                "doc_id AS a", "leader AS b"
            )
        )
    )
    candidates = sets.selectExpr("doc_id AS a", "array(shingles) AS a_sets").join(
        top_leaders, "a"
    )
    candidates = candidates.selectExpr(
        "b", "array(struct(a, a_sets, array(1) AS slots)) AS partners"
    )
    leader_sets = sets.selectExpr("doc_id AS b", "array(shingles) AS b_sets")
    pairs = candidates.join(
        leader_sets.join(top_leaders, "b", "left_semi").hint("merge"), "b"
    )
    return pairs.selectExpr("partners", "array(struct(b, b_sets, 1 AS slot)) AS cells")


def _assign_cells(
    sets: DataFrame, clusters: DataFrame, cell_shingles: int
) -> DataFrame:
    """Assign each set to a cell (``family``, ``part``), hash-partitioning large clusters to bound the cell size."""
    members = sets.select("doc_id", "n_shingles").join(
        clusters.toDF("doc_id", "family"), "doc_id"
    )
    members = with_salted_aggregates(
        members, ["family"], "doc_id", total=(F.sum, F.col("n_shingles"))
    )
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("total") / cell_shingles)).alias(
        "part"
    )
    assigned_sets = sets.join(
        broadcast_if_small(stage(members.select("doc_id", "family", part).distinct())),
        "doc_id",
        "left",
    )
    singleton_defaults = {
        "family": F.coalesce("family", "doc_id"),
        "part": F.coalesce("part", F.lit(0)),
    }
    return assigned_sets.withColumn("alone", F.isnull("family")).withColumns(
        singleton_defaults
    )


def _find_candidates(
    assigned_sets: DataFrame, partitioning: Partitioning, hot_signatures: DataFrame
) -> DataFrame:
    """Pair each cell (``family``, ``part``) with every ``other`` cluster whose postings match one of its probes."""
    top_signatures = select_most_frequent(
        hot_signatures.drop("leader"), F.lit(1), MAX_HOT_KEYS
    ).toArrow()
    broadcast_costs = assigned_sets.sparkSession.sparkContext.broadcast(
        top_signatures.sort_by("signature").combine_chunks()
    )

    def lookup_costs(signatures: np.ndarray) -> np.ndarray:
        indices = find_sorted(broadcast_costs.value["signature"].to_numpy(), signatures)
        return np.append(broadcast_costs.value["count"].to_numpy(), 1)[indices]

    def get_distinct_signatures(
        sets: DataFrame, columns: list[str], signature_fn: Callable
    ) -> DataFrame:
        cluster_signatures = _explode_signatures(
            sets.filter("NOT alone"), columns, signature_fn
        ).distinct()
        return _explode_signatures(sets.filter("alone"), columns, signature_fn).union(
            cluster_signatures
        )

    probes = get_distinct_signatures(
        assigned_sets,
        ["family", "part"],
        lambda sets: partitioning.probes(sets, lookup_costs),
    )
    postings = get_distinct_signatures(
        assigned_sets.filter("indexed"), ["family"], partitioning.postings
    ).toDF("other", "signature")
    return (
        probes.join(postings, "signature")
        .filter("family <> other")
        .select("family", "part", "other")
        .distinct()
    )


def _bundle_candidates(
    assigned_sets: DataFrame,
    candidates: DataFrame,
    member_col: str | Column = "shingles",
    block_shingles: int = 2**17,
) -> DataFrame:
    """Group candidates into blocks of ``cells``, with their smaller ``partners`` in bundles of about the block's size.

    Each partner is shuffled once per block, along with the ``slots`` of its candidate cells there, so densely
    connected texts are not replicated for every pair. A block is replicated once per bundle rather than per partner,
    so a task deserialises about twice its shuffle input.
    """
    cell = F.struct("weight", "family", "part").alias("cell")
    aggregations = [
        F.sum("n_shingles").alias("weight"),
        F.collect_list(member_col).alias("sets"),
    ]
    cells = stage(
        assigned_sets.groupBy("family", "part")
        .agg(*aggregations)
        .select("family", "part", cell, "sets")
    )
    pairs = candidates.join(cells.drop("sets"), ["family", "part"])
    pairs = pairs.join(
        cells.selectExpr("family AS other", "cell AS other_cell"), "other"
    )
    pairs = stage(
        pairs.selectExpr(
            "least(cell, other_cell) AS small", "greatest(cell, other_cell) AS big"
        ).distinct()
    )
    block_assignments = stage(_assign_blocks(pairs, block_shingles))

    block_partners = pairs.join(
        block_assignments.withColumnRenamed("cell", "big"), "big"
    ).withColumnRenamed("small", "cell")
    block_partners = block_partners.groupBy("block", "cell").agg(
        F.collect_list("slot").alias("slots")
    )
    block_partners = with_salted_aggregates(
        block_partners, ["block"], "cell", total=(F.sum, F.col("cell.weight"))
    )
    block_partners = block_partners.withColumn(
        "bundle",
        F.pmod(F.xxhash64("cell"), F.ceil(F.col("total") / F.col("block.weight"))),
    )
    partners_agg = F.collect_list(
        F.struct(F.col("family").alias("a"), F.col("sets").alias("a_sets"), "slots")
    )
    bundles = (
        block_partners.join(cells, "cell")
        .groupBy("block", "bundle")
        .agg(partners_agg.alias("partners"))
    )
    cells_agg = F.collect_list(
        F.struct(F.col("family").alias("b"), F.col("sets").alias("b_sets"), "slot")
    )
    return bundles.join(
        block_assignments.join(cells, "cell")
        .groupBy("block")
        .agg(cells_agg.alias("cells")),
        "block",
    )


def _assign_blocks(pairs: DataFrame, block_shingles: int) -> DataFrame:
    """Assign the larger ``cell`` of each pair to a ``block`` and a ``slot`` within it.

    Small cells with the same largest partner tend to share their other partners too, so they are co-located in blocks.
    """
    pair_sides = pairs.selectExpr(
        "stack(2, small, false, big, true) AS (cell, is_big)", "big"
    )
    cells = (
        pair_sides.groupBy("cell")
        .agg(F.max("big").alias("area"), F.max("is_big").alias("is_big"))
        .filter("is_big")
    )
    group_key = (
        F.when(F.col("cell.weight") * 4 <= block_shingles, F.col("area"))
        .otherwise(F.col("cell"))
        .alias("area")
    )
    cells = with_salted_aggregates(
        cells.select("cell", group_key),
        ["area"],
        "cell",
        total=(F.sum, F.col("cell.weight")),
    )
    cells = cells.withColumn(
        "number",
        F.pmod(F.xxhash64("area", "cell"), F.ceil(F.col("total") / block_shingles)),
    )
    block_window = Window.partitionBy("area", "number")
    window_cols = {
        "weight": F.sum("cell.weight").over(block_window),
        "slot": F.row_number().over(block_window.orderBy("cell")),
    }
    return cells.withColumns(window_cols).select(
        "cell", F.struct("area", "number", "weight").alias("block"), "slot"
    )


def _verify_candidates(bundles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs (``a``, ``b``) where any set in ``a_sets`` is similar to any set in ``b_sets``."""

    def find_edges(
        partners: pa.StructArray, cells: pa.StructArray
    ) -> Iterator[tuple[int, int]]:
        block_sets = TokenSets.of(cells.field("b_sets").flatten())
        cluster_ids = _repeat_per_set(cells, "b")
        slots = _repeat_per_set(cells, "slot")
        for partner in partners:
            indices = _candidate_set_indices(partner, slots)
            matched_ids = _find_similar_clusters(
                TokenSets.of(partner["a_sets"].values),
                block_sets.take(indices),
                cluster_ids[indices],
                threshold,
            )
            yield from (
                (partner["a"].as_py(), cluster_id) for cluster_id in matched_ids
            )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["partners"], batch["cells"], strict=True)
            edges = (
                edge
                for partners, cells in rows
                for edge in find_edges(partners.values, cells.values)
            )
            yield pa.record_batch(list(np.fromiter(edges, (np.int64, 2)).T), ["a", "b"])

    return bundles.select("cells", "partners").mapInArrow(
        verify_batches, "a long, b long"
    )


def _count_neighbours(bundles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return partial neighbour counts (``near``) per ``node``, weighting each similar text by its row count."""

    def unpack_members(
        members: pa.StructArray,
    ) -> tuple[np.ndarray, np.ndarray, TokenSets]:
        nodes, copies, shingles = members.flatten()
        return nodes.to_numpy(), copies.to_numpy(), TokenSets.of(shingles)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partners, cells in zip(batch["partners"], batch["cells"], strict=True):
                b_nodes, b_copies, block_sets = unpack_members(
                    cells.values.field("b_sets").flatten()
                )
                nodes = []
                counts = []
                b_counts = np.zeros(len(b_nodes), np.int64)
                slots = _repeat_per_set(cells.values, "slot")
                for partner in partners.values:
                    (a_nodes, a_copies, query_sets), indices = unpack_members(
                        partner["a_sets"].values
                    ), _candidate_set_indices(partner, slots)
                    # Joining a cell with itself produces each pair twice and pairs each text with itself.
                    in_other_cell = ~np.isin(b_nodes[indices], a_nodes)
                    candidate_sets = block_sets.take(indices)
                    for node, copies, is_similar in zip(
                        a_nodes,
                        a_copies,
                        _iter_similarity_masks(query_sets, candidate_sets, threshold),
                        strict=True,
                    ):
                        matched_indices = indices[
                            is_similar & (in_other_cell | (b_nodes[indices] > node))
                        ]
                        b_counts[matched_indices] += copies
                        nodes.append(node)
                        counts.append(b_copies[matched_indices].sum())
                yield pa.record_batch(
                    {
                        "node": np.append(b_nodes, nodes),
                        "near": np.append(b_counts, counts),
                    }
                )

    return bundles.select("cells", "partners").mapInArrow(
        count_matches, "node long, near long"
    )


def _repeat_per_set(cells: pa.StructArray, field: str) -> np.ndarray:
    return np.repeat(
        cells.field(field).to_numpy(), cells.field("b_sets").value_lengths().to_numpy()
    )


def _candidate_set_indices(partner: pa.StructScalar, slots: np.ndarray) -> np.ndarray:
    slot_mask = np.zeros(slots.max() + 1, bool)
    slot_mask[partner["slots"].values.to_numpy()] = True
    return np.flatnonzero(slot_mask[slots])


def _find_similar_clusters(
    query_sets: TokenSets,
    candidate_sets: TokenSets,
    cluster_ids: np.ndarray,
    threshold: Fraction,
) -> set[int]:
    """Return the cluster ids of the candidate sets that are similar to any query set."""
    matched_ids = set()
    candidate_ids = set(cluster_ids.tolist())
    for is_similar in _iter_similarity_masks(query_sets, candidate_sets, threshold):
        matched_ids.update(cluster_ids[is_similar].tolist())
        if matched_ids == candidate_ids:
            break
    return matched_ids


def _iter_similarity_masks(
    query_sets: TokenSets, candidate_sets: TokenSets, threshold: Fraction
) -> Iterator[np.ndarray]:
    """For each query set, yield a boolean mask of the candidate sets that meet the Jaccard threshold."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    query_tokens = np.sort(query_sets.tokens)
    positions = find_sorted(query_tokens, candidate_sets.tokens)
    set_indices = parent_indices(candidate_sets.sizes)
    has_min_overlap = (
        np.bincount(set_indices, positions >= 0) * denominator
        >= candidate_sets.sizes * numerator
    )
    token_mask = (positions >= 0) & has_min_overlap[set_indices]
    positions = positions[token_mask]
    set_indices = set_indices[token_mask]
    for query_positions in np.split(
        np.searchsorted(query_tokens, query_sets.tokens),
        lengths_to_offsets(query_sets.sizes)[1:-1],
    ):
        in_query = np.zeros(len(query_tokens), bool)
        in_query[query_positions] = True
        overlap = np.bincount(
            set_indices[in_query[positions]], minlength=len(candidate_sets.sizes)
        )
        yield overlap * denominator >= (
            len(query_positions) + candidate_sets.sizes - overlap
        ) * numerator
