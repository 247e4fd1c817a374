"""An exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

Let A be the incidence matrix with one row per shingle set and one column per shingle. A @ A.T holds the overlap of
every pair of sets. At threshold t, sets of sizes a and b match if their overlap is at least t / (1 + t) * (a + b).
Size-based bounds determine which tiles of the product can contain a match, and only those are computed:

1. Deduplicate identical sets into a single row.
2. Count each row's exclusive columns in one pass over the column blocks. Prune rows whose fraction of shared columns
   is below t.
3. Apply prefix and positional filtering (Xiao et al., WWW 2008): with columns in ascending frequency order, the first
   column two matching rows share must be followed by enough columns in both. Boilerplate falls outside the prefix.
4. Cluster rows that share prefix columns and split each cluster into row blocks. A row is assigned to the tile pairing
   its block with another only if the bounds allow a match there.
5. In large near-duplicate clusters, a lower bound on the overlap proves that most rows form a clique. Skip their tiles
   too, which keeps the cost of these clusters linear.
6. Accumulate overlap counts per tile. Each tile returns one match count and one edge per row, never the full pair list.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from shelfgap.llm import incidence
from shelfgap.llm.frames import broadcast_if_small, unique_column_name
from shelfgap.operators.graph import connected_components
from shelfgap.operators.skew import salted_join
from shelfgap.session import materialize

FINGERPRINT_COLUMNS = ["owner", "check"]
_FIELD_TYPES = {
    "doc_id": "long",
    "owner": "long",
    "check": "long",
    "size": "long",
    "shingles": "array<long>",
}
_OWNER_COUNTS_SCHEMA = "owners array<long>, counts array<int>"


@dataclass(frozen=True)
class BlockingConfig:
    """Approximate block sizes per task and the minimum cluster size for clique detection. Does not affect results."""

    column_block_entries: int = 2_000_000
    row_block_entries: int = 500_000
    row_block_rows: int = 1_000
    crowd_rows: int = 100


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs(doc_id, text)`.

    Each document is represented by its distinct n-grams of `width` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Documents match if the
    Jaccard similarity of their sets is at least `threshold`. `component_id` is the minimum id in the connected
    component, and `n_links` is the number of other rows that match directly.

    Long texts are never truncated. A text that is null or has no words has no shingles or matches and forms its own
    component. Duplicate rows are treated like any other copies and are all returned. A row with a null id is matched
    as usual but never supplies a component id. Other columns are ignored, and empty input returns no rows.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1."
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    doc_fingerprints = materialize(
        _build_shingle_matrix(texts, width, ["doc_id", *FINGERPRINT_COLUMNS, "size"])
    )
    non_empty_docs = doc_fingerprints.where(col("size") > 0)
    distinct_sets = materialize(
        non_empty_docs.groupBy(*FINGERPRINT_COLUMNS, "size")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("row", monotonically_increasing_id())
    )
    matrix = _filter_candidate_rows(texts, distinct_sets, width, bound, blocking)
    prefixes = _build_prefixes(matrix, bound)
    clusters = _cluster_by_prefix(prefixes)
    cliques = _find_cliques(matrix, clusters, bound, blocking)
    tile_edges = (
        _tile_members(prefixes, clusters, cliques, blocking)
        .join(matrix, "row")
        .groupBy("left", "right")
        .applyInArrow(
            lambda tile: incidence.compute_tile_edges(tile, bound),
            "row long, links long, root long",
        )
    )
    links = materialize(tile_edges.unionByName(_build_clique_edges(cliques)))
    doc_components = salted_join(
        non_empty_docs,
        _assign_components(distinct_sets, links),
        FINGERPRINT_COLUMNS,
        spread_by=["doc_id"],
    )
    empty_docs = doc_fingerprints.where(col("size") == 0).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    return doc_components.unionByName(empty_docs).select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the minimum id in each `jaccard_join` component.

    If several rows share an id, the one that sorts first as a string is kept. Rows with a null id cannot represent
    a component and are dropped.
    """
    doc_components = jaccard_join(docs, width, threshold).where(
        col("doc_id").isNotNull()
    )
    keep_col = unique_column_name(docs, "stays")
    duplicate_ids = materialize(
        doc_components.groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == col("component_id")).alias(keep_col),
            count("*").alias("rows"),
        )
        .where(~col(keep_col) | (col("rows") > 1))
        .drop("rows")
    )
    unique_docs = docs.where(col("doc_id").isNotNull()).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    repeated_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.where(keep_col)), "doc_id", "left_semi"
    )
    row_structs = repeated_id_docs.select(struct("*").alias("row"))
    deduplicated_docs = (
        row_structs.groupBy("row.doc_id")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
        .select("row.*")
    )
    return docs.limit(0).unionByName(unique_docs).unionByName(deduplicated_docs)


def _build_shingle_matrix(
    texts: DataFrame, width: int, columns: list[str]
) -> DataFrame:
    def build_rows(batches):
        return (
            rows.select(columns)
            for batch in batches
            for rows in incidence.build_matrix_rows(batch, width)
        )

    return texts.mapInArrow(
        build_rows, ", ".join(f"`{name}` {_FIELD_TYPES[name]}" for name in columns)
    )


def _filter_candidate_rows(
    texts: DataFrame,
    distinct_sets: DataFrame,
    width: int,
    bound: Fraction,
    blocking: BlockingConfig,
) -> DataFrame:
    """Return `row`, `size`, `copies` and `shingles` for sets with enough shared shingles to possibly match."""
    entry_count = distinct_sets.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    block_count = entry_count // blocking.column_block_entries + 1

    def transpose(batches):
        matrix_batches = (
            rows
            for batch in batches
            for rows in incidence.build_matrix_rows(batch, width)
        )
        return incidence.build_column_blocks(matrix_batches, block_count)

    exclusive_counts = (
        texts.mapInArrow(
            transpose, f"block long, keys array<int>, {_OWNER_COUNTS_SCHEMA}"
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: incidence.count_exclusive_columns(block, block_count),
            f"block long, {_OWNER_COUNTS_SCHEMA}",
        )
        .groupBy("block")
        .applyInArrow(incidence.totals, "owner long, private long")
    )
    # Sets that collide on the `owner` half of the fingerprint were counted together, so their count is unusable.
    has_collision = count("*").over(Window.partitionBy("owner")) > 1
    shared_count = col("size") - when(has_collision, 0).otherwise(
        coalesce("private", lit(0))
    )
    candidate_sets = materialize(
        distinct_sets.join(exclusive_counts, "owner", "left")
        .withColumn("shared", shared_count)
        .where(col("shared") * bound.denominator >= col("size") * bound.numerator)
        .select(*distinct_sets.columns)
    )
    candidate_ids = broadcast_if_small(candidate_sets.select("first_id"))
    candidate_texts = texts.join(
        candidate_ids, col("doc_id").eqNullSafe(col("first_id")), "left_semi"
    )
    shingles = _build_shingle_matrix(
        candidate_texts, width, [*FINGERPRINT_COLUMNS, "shingles"]
    ).dropDuplicates(FINGERPRINT_COLUMNS)
    return materialize(
        candidate_sets.join(shingles, FINGERPRINT_COLUMNS).select(
            "row", "size", "copies", "shingles"
        )
    )


def _build_prefixes(matrix: DataFrame, bound: Fraction) -> DataFrame:
    """Return each row's prefix: the shingles that could be the rarest one it shares with a matching row.

    `max_partner` is the maximum size of that matching row.
    """
    entries = matrix.select("row", "size", explode("shingles").alias("shingle"))
    frequencies = entries.groupBy("shingle").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("row").orderBy(desc("count"), "shingle")
    max_overlap = row_number().over(frequency_window).cast("long")
    scaled_overlap = max_overlap * (bound.numerator + bound.denominator)
    max_combined_size = call_function("div", scaled_overlap, lit(bound.numerator))
    return materialize(
        salted_join(entries, frequencies, ["shingle"], spread_by=["row"])
        .select(
            "row",
            "size",
            "shingle",
            (max_combined_size - col("size")).alias("max_partner"),
        )
        .where(col("max_partner") * bound.denominator >= col("size") * bound.numerator)
    )


def _cluster_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Return `row`, `size` and `cluster` for rows that share a prefix shingle with another row.

    `cluster` is the minimum id among the row itself and the rows whose prefixes overlap its own.
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("row").alias("anchor"), count("*").alias("rows")
    )
    return materialize(
        salted_join(
            prefixes,
            shingle_stats.where(col("rows") > 1),
            ["shingle"],
            spread_by=["row"],
        )
        .groupBy("row", "size")
        .agg(F.min("anchor").alias("cluster"))
    )


def _find_cliques(
    matrix: DataFrame, clusters: DataFrame, bound: Fraction, blocking: BlockingConfig
) -> DataFrame:
    """Return `row`, `copies` and `cluster` for the rows of each large cluster that are guaranteed to match pairwise.

    A cluster's core is the set of shingles present in a majority of its rows. Two rows with x and y core shingles
    overlap by at least x + y - |core|, so they match if each contributes its own half of the required overlap.
    """
    large_clusters = (
        clusters.groupBy("cluster")
        .agg(count("*").alias("rows"))
        .where(col("rows") >= blocking.crowd_rows)
    )
    cluster_members = materialize(
        salted_join(
            clusters.drop("size"), large_clusters, ["cluster"], spread_by=["row"]
        )
    )
    member_rows = matrix.join(broadcast_if_small(cluster_members), "row")
    cores = (
        member_rows.select("cluster", "rows", explode("shingles").alias("shingle"))
        .groupBy("cluster", "rows", "shingle")
        .count()
        .where(2 * col("count") > col("rows"))
        .groupBy("cluster")
        .agg(collect_list("shingle").alias("core"))
    )
    overlap_contribution = 2 * size(array_intersect("shingles", "core")).cast(
        "long"
    ) - size("core")
    return materialize(
        salted_join(
            member_rows,
            cores,
            ["cluster"],
            spread_by=["row"],
            measured_on=cluster_members,
        )
        .where(
            overlap_contribution * (bound.numerator + bound.denominator)
            >= 2 * col("size") * bound.numerator
        )
        .select("row", "copies", "cluster")
    )


def _build_clique_edges(cliques: DataFrame) -> DataFrame:
    """Build the edges and match counts that the skipped tiles within each clique would have produced."""
    clique_stats = cliques.groupBy("cluster").agg(
        F.sum("copies").alias("documents"), F.min("row").alias("root")
    )
    match_count = (col("documents") - col("copies")).alias("links")
    return salted_join(cliques, clique_stats, ["cluster"], spread_by=["row"]).select(
        "row", match_count, "root"
    )


def _tile_members(
    prefixes: DataFrame,
    clusters: DataFrame,
    cliques: DataFrame,
    blocking: BlockingConfig,
) -> DataFrame:
    """Assign each `row` to tiles keyed by the block pair (`left`, `right`), with `is_right` marking its side.

    Each clique becomes a separate cluster with a negative id. Clusters are hash-partitioned into bounded blocks.
    """
    tagged_rows = clusters.join(
        cliques.select("row", (-1 - col("cluster")).alias("clique")), "row", "left"
    )
    clusters = materialize(
        tagged_rows.select(
            "row", "size", coalesce("clique", "cluster").alias("cluster")
        )
    )
    clustered_prefixes = materialize(prefixes.join(clusters.drop("size"), "row"))
    size_bounds = clustered_prefixes.groupBy(
        "shingle", col("cluster").alias("other")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("accepts"),
        count("*").alias("rows"),
    )
    candidates = materialize(
        salted_join(clustered_prefixes, size_bounds, ["shingle"], spread_by=["row"])
        .where(
            (col("other") != col("cluster"))
            | ((col("rows") > 1) & (col("cluster") >= 0))
        )
        .where(
            (col("least_size") <= col("max_partner")) & (col("size") <= col("accepts"))
        )
        .select("row", "cluster", "other")
        .distinct()
    )
    required_blocks = greatest(
        F.sum("size") / blocking.row_block_entries, count("*") / blocking.row_block_rows
    )
    block_counts = clusters.groupBy("cluster").agg(
        ceil(required_blocks).alias("blocks")
    )
    with_block_counts = salted_join(
        candidates, block_counts, ["cluster"], spread_by=["row"]
    )
    with_block_counts = salted_join(
        with_block_counts,
        block_counts.toDF("other", "other_blocks"),
        ["other"],
        spread_by=["row"],
        measured_on=candidates,
    )
    row_block = _block_key("cluster", pmod(xxhash64("row"), "blocks"))
    other_block = _block_key("other", col("piece"))
    return with_block_counts.withColumn(
        "piece", explode(sequence(lit(0), col("other_blocks") - 1))
    ).select(
        "row",
        least(row_block, other_block).alias("left"),
        greatest(row_block, other_block).alias("right"),
        (row_block > other_block).alias("is_right"),
    )


def _block_key(cluster_col: str, block_index: Column) -> Column:
    return struct(col(cluster_col).alias("cluster"), block_index.alias("piece"))


def _assign_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `component_id` and `n_links` for each fingerprint.

    The connected components pass only needs to merge roots where tiles disagree on a row's root.
    """
    row_roots = materialize(
        links.groupBy("row").agg(
            F.min("root").alias("node"), F.sum("links").alias("links")
        )
    )
    root_components = connected_components(
        links.join(row_roots, "row").select(
            col("root").alias("a"), col("node").alias("b")
        )
    )
    row_components = materialize(
        salted_join(row_roots, root_components, ["node"], spread_by=["row"], how="left")
        .join(distinct_sets, "row")
        .select(
            "row", "links", "first_id", coalesce("component", "node").alias("component")
        )
    )
    component_ids = row_components.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    assignments = salted_join(
        row_components.drop("first_id"), component_ids, ["component"], spread_by=["row"]
    )
    return distinct_sets.join(assignments, "row", "left").select(
        *FINGERPRINT_COLUMNS,
        coalesce("least_id", "first_id").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
