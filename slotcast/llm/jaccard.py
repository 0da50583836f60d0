"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.arrays import to_list_array
from slotcast.llm.jaccard_deletions import allocate_with_deletions
from slotcast.llm.jaccard_filter import PigeonholeFilter
from slotcast.llm.jaccard_verify import Verifier, resolve_component_roots
from slotcast.llm.row_keys import broadcast_if_small, row_key
from slotcast.llm.shingles import ShingleSets, SizeBands
from slotcast.llm.tasks import Columns, add_text_derived_columns, text_or_empty
from slotcast.operators.joins import lookup_join
from slotcast.sources.folders import materialize, unique_name


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    short_list: int = 64,
    tile_shingles: int = 1_000_000,
    count_links: bool = True,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) by linking pairs with Jaccard similarity >= ``threshold``.

    Each document is represented by its set of ``shingle_words``-word shingles, with A-Z
    lowercased; a shorter document yields a single shingle. Identical sets are processed once. The
    pigeonhole filter has no false negatives, and every candidate is verified on its full set using
    integer arithmetic. Shingles and sets are identified by 64-bit hashes. ``docs`` is scanned three
    times, so pass a materialized table.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``n_links`` (the number of directly linked rows, including
    duplicates), ``group_rows`` (the component's row count), ``group_key`` (shared by all rows of a
    component) and ``row_key`` (the join key back to the input).

    A null or wordless text has no shingles, links or group key. Long texts are not truncated.
    Repeated rows count as duplicates of each other. A row with a null id is linked normally but
    never supplies the component id. Empty input yields no rows. Other columns are ignored.

    Args:
        short_list: Maximum posting list length a set may probe before it is also added to the
            one-deletion index. Like ``tile_shingles``, it affects performance but not the result.
        tile_shingles: Approximate number of shingles on one side of a verification tile.
        count_links: If false, ``n_links`` is omitted. The groups are the same, but the runtime for
            a large group of near-duplicates is linear rather than quadratic in its size.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    pigeonhole = PigeonholeFilter(shingle_words, SizeBands(min_similarity), short_list)
    texts = docs.select(
        F.col("doc_id").cast("long"), row_key().alias("row_key"), text_or_empty()
    )
    signatures = materialize(_add_set_signatures(texts, pigeonhole).drop("text"))
    sets = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles", "segments", "spares")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
        )
    )
    candidates, probing_sets = pigeonhole.allocate_whole(
        pigeonhole.shared_subsets(texts, sets)
    )
    probing_keys = sets.select("set_id", "n_shingles", "copies", "row_key").join(
        probing_sets, "set_id"
    )
    probing_texts = materialize(
        texts.join(broadcast_if_small(materialize(probing_keys)), "row_key")
        .drop("doc_id", "row_key")
        .distinct()
    )
    candidates += allocate_with_deletions(probing_texts, pigeonhole)
    verifier = Verifier(probing_texts, shingle_words, min_similarity, tile_shingles)
    links = (
        verifier.all_links(candidates)
        if count_links
        else verifier.connecting_links(candidates)
    )

    has_words = F.col("n_shingles") > 0
    groups = lookup_join(
        signatures, _assign_components(sets, links), ["set_id"], spread_by="row_key"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_rows", F.lit(1)).alias("group_rows"),
        "group_key",
        "row_key",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each ``jaccard_groups`` group.

    All columns are preserved. Null ids rank last, ties on id are broken by a hash of the text, and
    exact duplicates are reduced to one row. Rows without words are ungrouped and always retained.
    """
    groups = jaccard_groups(docs, shingle_words, threshold, count_links=False)
    duplicates = materialize(groups.filter("group_rows > 1"))
    key_counts = duplicates.groupBy("group_key", "row_key", "doc_id").count()
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    canonical_keys = key_counts.groupBy("group_key").agg(
        F.min(sort_key)["row_key"].alias("keeper")
    )
    key_col = unique_name("key")
    keep_col = unique_name("stays")
    dedup_flags = materialize(
        lookup_join(
            key_counts,
            canonical_keys,
            ["group_key"],
            like=duplicates,
            spread_by="row_key",
        )
        .filter("row_key != keeper OR count > 1")
        .select(
            F.col("row_key").alias(key_col),
            (F.col("row_key") == F.col("keeper")).alias(keep_col),
        )
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(dedup_flags.select(key_col)), key_col, "left_anti"
    )
    repeated_keys = dedup_flags.filter(F.col(keep_col)).select(key_col)
    if not repeated_keys.isEmpty():
        canonical_rows = keyed_docs.join(
            broadcast_if_small(repeated_keys), key_col, "left_semi"
        ).dropDuplicates([key_col])
        deduplicated = deduplicated.union(canonical_rows)
    return deduplicated.drop(key_col)


def _add_set_signatures(texts: DataFrame, pigeonhole: PigeonholeFilter) -> DataFrame:
    """Add each row's set fingerprint, shingle count, segment count and spare segments per side."""

    def compute_signatures(chunk: pa.Array) -> Columns:
        sets = ShingleSets.of(chunk, pigeonhole.width)
        segments, spares = np.zeros((2, len(chunk), 2), np.int64)
        for side in (0, 1):
            placement = pigeonhole.bands.place(sets.sizes, side)
            segments[placement.sets, side] = placement.segments
            spares[placement.sets, side] = placement.spare
        spares_by_side = to_list_array(spares.ravel(), 2 * np.arange(len(chunk) + 1))
        return sets.fingerprints(), sets.sizes, segments.sum(axis=1), spares_by_side

    schema = "set_id long, n_shingles long, segments long, spares array<long>"
    return add_text_derived_columns(texts, "text", compute_signatures, schema)


def _assign_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each set with its ``group_key``, ``component_id``, ``group_rows`` and ``n_links``."""
    combined = (
        sets.select(
            "set_id", "first_id", "copies", (F.col("copies") - 1).alias("links")
        )
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(resolve_component_roots(links), allowMissingColumns=True)
    )
    set_stats = materialize(
        combined.groupBy("set_id").agg(
            F.coalesce(F.min("root"), F.col("set_id")).alias("group_key"),
            F.min("first_id").alias("first_id"),
            F.sum("copies").alias("copies"),
            F.sum("links").alias("n_links"),
        )
    )
    component_stats = set_stats.groupBy("group_key").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("group_rows")
    )
    return lookup_join(
        set_stats, component_stats, ["group_key"], spread_by="set_id"
    ).drop("first_id", "copies")
