"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

Any two signatures within the Hamming radius share an index bucket. The result is the same as
verifying every such pair on the full shingle sets, but the pairs are never materialized:

1. Documents with identical shingle sets are collapsed into one representative.
2. Near duplicates share many buckets, so overlapping buckets are merged into candidate groups.
3. Each task takes a candidate group, finds the signatures within the radius, verifies them, and
   returns one edge per document.
4. Shared boilerplate can make a group too large for one task. Its members are reindexed by enough
   of their rarest shingles that no edge is lost (prefix filtering) and split into smaller groups.
5. In groups that are still oversized, members that match the most central member are resolved in
   place. Only the remainder is compared with the whole group, in tiles of bounded size.

Only the number of tiles can grow quadratically. It grows with the members of a single oversized
group that share even their rarest shingles but do not match its central member.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempoboard.llm.columns import pack_columns
from tempoboard.llm.minhash import MinHash
from tempoboard.llm.prefix_index import prefix_index
from tempoboard.llm.tile_linker import TileLinker
from tempoboard.operators.graphs import connected_components
from tempoboard.operators.skew import SALT_COLUMN, find_hot_keys, join_lookup, add_salt
from tempoboard.storage.scratch import leaves_only_result, materialize

# Average shingles per block (a tile is two blocks), and the minimum weight of a document in
# shingles. The minimum weight also bounds the number of documents in a block.
_BLOCK_SHINGLES, _LEAST_WEIGHT = 1 << 18, 512
# Maximum size of the id filter in longs, regardless of corpus size.
_ID_FILTER_LONGS = 1 << 22


@leaves_only_result
def near_duplicate_groups(
    documents: DataFrame,
    similarity: float = 0.8,
    minhash: MinHash = MinHash(),
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``similarity``.
    ``component_id`` is the lowest id in the connected component, and that document is kept. There
    are no false positives. A pair exactly at the threshold falls outside the signature radius with
    probability ``miss_rate``, and more similar pairs do so far less often.

    A text that is null or has no words has no shingles and no matches. Rows with the same id are
    in the same group. A row with a null id has no matches and no component, and is kept. Texts are
    never truncated, other columns are ignored, and empty input gives empty output.
    """
    texts_df = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches_df = materialize(
        texts_df.select("id", minhash.sketch(F.col("text")).alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    can_match = F.col("id").isNotNull() & (F.col("size") > 0)
    distinct_df = materialize(
        sketches_df.where(can_match)
        .groupBy("digest", "size", "signature")
        .agg(F.min("id").alias("id"))
    )
    radius = minhash.radius(similarity, miss_rate)
    members = _build_candidate_groups(minhash.index(distinct_df, radius))
    shingles_df = (
        _with_id_filter(texts_df, members)
        .where("maybe_listed")
        .select("id", minhash.sketch(F.col("text"), with_shingles=True).alias("sketch"))
        .select("id", "sketch.size", "sketch.signature", "sketch.shingles")
    )
    linker = TileLinker(minhash, radius, Fraction(similarity).limit_denominator(10**6))
    members = materialize(members.join(shingles_df.hint("merge"), "id")).where(
        can_match
    )
    components_df = _merged(_build_edges(members, linker))
    digest_components_df = distinct_df.join(components_df, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")
    )

    digests_df = sketches_df.select(
        "id", "size", F.when(can_match, F.col("digest")).alias("digest")
    )
    component = F.coalesce("component", "id")
    return join_lookup(
        digests_df,
        materialize(digest_components_df),
        ["digest"],
        "left",
        spread_by="id",
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


@leaves_only_result
def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, **options
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by ``near_duplicate_groups``.

    Rows with the same id are also deduplicated. Only texts that might be dropped are shuffled.
    """
    duplicate_ids_df = materialize(
        near_duplicate_groups(documents, similarity, **options)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where(F.col("id").isNotNull() & (~F.col("kept") | (F.col("rows") > 1)))
    )
    packed_df = documents.select(
        F.col("doc_id").alias("id"), pack_columns(documents.columns)
    )
    packed_df = _with_id_filter(packed_df, duplicate_ids_df)
    deduplicated_df = (
        packed_df.where("maybe_listed")
        .join(duplicate_ids_df.where(~F.col("kept")), "id", "left_anti")
        .groupBy("id")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return (
        packed_df.where(~F.col("maybe_listed"))
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def _with_id_filter(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Flag the ids in ``ids_df`` as ``maybe_listed`` without shuffling ``df``.

    False positives are possible, but false negatives are not.
    """
    slot = F.pmod(
        F.xxhash64(F.shiftright(F.col("id").cast("long"), 6)), F.lit(_ID_FILTER_LONGS)
    )
    bit = F.expr("shiftleft(1L, int(id & 63))")
    bitmap_df = ids_df.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    joined_df = df.withColumn("slot", slot).join(F.broadcast(bitmap_df), "slot", "left")
    is_set = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return joined_df.select(*df.columns, is_set.alias("maybe_listed"))


@leaves_only_result
def _build_candidate_groups(index: DataFrame) -> DataFrame:
    """Assign each ``id`` to candidate groups (``hood``) so that every bucket is within one group.

    A document's ``home`` is the lowest id in any of its buckets, and a bucket is assigned to the
    lowest ``home`` among its members. ``company`` is the total size of a document's shared buckets.
    Singleton buckets, which make up most of the index, are dropped after the first shuffle.
    """
    hot_keys = find_hot_keys(index, ["bucket"])
    bucket_window = Window.partitionBy("bucket", SALT_COLUMN)
    document_window = Window.partitionBy("id")
    counted_df = add_salt(index, ["bucket"], hot_keys, F.col("id")).withColumns(
        {
            "members": F.count("*").over(bucket_window),
            "lowest": F.min("id").over(bucket_window),
        }
    )
    is_shared = F.col("members") > 1
    if hot_keys is not None:
        counted_df = counted_df.join(F.broadcast(hot_keys), "bucket", "left")
        is_shared |= F.col("slices").isNotNull()
    min_neighbor_id = F.min("lowest").over(document_window).alias("home")
    collision_count = F.sum("members").over(document_window).alias("company")
    shared_df = materialize(
        counted_df.where(is_shared).select(
            "bucket", SALT_COLUMN, "id", min_neighbor_id, collision_count
        )
    )
    group_id = F.min("home").over(bucket_window)
    if hot_keys is not None:
        hot_buckets = shared_df.join(F.broadcast(hot_keys), "bucket").groupBy("bucket")
        shared_df = shared_df.join(
            F.broadcast(hot_buckets.agg(F.min("home").alias("hood"))), "bucket", "left"
        )
        group_id = F.coalesce("hood", group_id)
    return materialize(
        shared_df.select(group_id.alias("hood"), "id", "company").distinct()
    )


@leaves_only_result
def _merged(links: DataFrame) -> DataFrame:
    """Merge per-task ``root`` labels, mapping each ``id`` to the lowest id in its ``component``.

    Only the roots of documents that were linked by several tasks still need to be connected.
    """
    min_roots_df = materialize(links.groupBy("id").agg(F.min("root").alias("node")))
    root_edges_df = links.join(min_roots_df, "id").select(
        F.col("root").alias("a"), F.col("node").alias("b")
    )
    labels_df = materialize(connected_components(root_edges_df))
    nodes_df = join_lookup(
        min_roots_df, labels_df, ["node"], "left", spread_by="id"
    ).select("id", F.coalesce("component", "node").alias("label"))
    min_ids_df = materialize(
        nodes_df.groupBy("label").agg(F.min("id").alias("component"))
    )
    return join_lookup(nodes_df, min_ids_df, ["label"], spread_by="id").drop("label")


def _build_edges(members: DataFrame, linker: TileLinker) -> DataFrame:
    """Return ``id`` to ``root`` edges that connect all matches. Each root also has its own row."""

    def link_within_tiles(df: DataFrame, *tile_keys: str) -> DataFrame:
        tiles = df.select(*tile_keys, "id", "signature", "shingles").groupBy(*tile_keys)
        return tiles.applyInArrow(lambda tile: linker.link(tile), "id long, root long")

    small_df, oversized_df = _split_by_group_size(members)
    edges_df = link_within_tiles(small_df, "hood")
    if oversized_df is not None:
        small_df, oversized_df = _split_by_group_size(
            _regroup_by_rarest_shingles(oversized_df, linker.similarity)
        )
        edges_df = edges_df.union(link_within_tiles(small_df, "hood"))
    if oversized_df is not None:
        compared_df = materialize(_link_to_central_member(oversized_df, linker))
        resolved_df = compared_df.where(F.isnotnull("root")).select("id", "root")
        edges_df = edges_df.union(resolved_df).union(
            link_within_tiles(_assign_tiles(compared_df), "hood", "row", "column")
        )
    return materialize(edges_df)


def _split_by_group_size(members: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of groups that fit in one task, and those of oversized groups or None."""
    members = members.withColumn("weight", F.greatest("size", F.lit(_LEAST_WEIGHT)))
    group_weights_df = members.groupBy("hood").agg(F.sum("weight").alias("total"))
    oversized_groups_df = materialize(
        group_weights_df.where(F.col("total") > 2 * _BLOCK_SHINGLES).select("hood")
    )
    if oversized_groups_df.isEmpty():
        return members, None
    small_df, oversized_df = (
        join_lookup(members, oversized_groups_df, ["hood"], how, spread_by="id")
        for how in ("left_anti", "left_semi")
    )
    return small_df, oversized_df


@leaves_only_result
def _regroup_by_rarest_shingles(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Reassign members to new candidate groups so that any sufficiently similar pair shares one."""
    shingles_df = members.select("id", "size", "signature", "shingles")
    shingles_df = materialize(
        shingles_df.withColumn("set", F.xxhash64("shingles")).dropDuplicates(
            ["id", "set"]
        )
    )
    groups_df = _build_candidate_groups(prefix_index(shingles_df, similarity))
    return materialize(groups_df.join(shingles_df.hint("merge"), "id").drop("set"))


def _link_to_central_member(members: DataFrame, linker: TileLinker) -> DataFrame:
    """Add ``root``: the id of the group's most central member if the row matches it, else null."""
    center_candidate = F.struct("company", "id", "size", "signature", "shingles")
    centers_df = materialize(
        members.groupBy("hood").agg(F.max(center_candidate).alias("centre"))
    )
    distance = linker.minhash.distance(F.col("signature"), F.col("centre.signature"))
    intersection_size = F.size(F.array_intersect("shingles", "centre.shingles")).cast(
        "long"
    )
    union_size = F.col("size") + F.col("centre.size") - intersection_size
    is_match = (distance <= linker.radius) & linker.reaches(
        intersection_size, union_size
    )
    joined_df = join_lookup(members, centers_df, ["hood"], spread_by="id")
    return joined_df.withColumn("root", F.when(is_match, F.col("centre.id"))).drop(
        "centre"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash members into blocks, and pair each unresolved block with every other block."""
    is_unresolved = F.isnull("root")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / _BLOCK_SHINGLES
        )

    block_counts_df = members.groupBy("hood").agg(
        count_blocks(is_unresolved).alias("open"),
        count_blocks(~is_unresolved).alias("done"),
    )
    num_unresolved = F.col("open")
    num_resolved = F.col("done")
    id_hash = F.xxhash64("id")
    block_id = F.when(is_unresolved, F.pmod(id_hash, num_unresolved)).otherwise(
        num_unresolved + F.pmod(id_hash, num_resolved)
    )
    last_paired_block = (
        F.when(is_unresolved, num_unresolved + num_resolved).otherwise(num_unresolved)
        - 1
    )
    return (
        join_lookup(
            members,
            materialize(block_counts_df.where(num_unresolved > 0)),
            ["hood"],
            spread_by="id",
        )
        .withColumns(
            {
                "own": block_id,
                "partner": F.explode(F.sequence(F.lit(0), last_paired_block)),
            }
        )
        .where(
            (F.col("own") != F.col("partner")) | (num_unresolved + num_resolved == 1)
        )
        .withColumns(
            {"row": F.least("own", "partner"), "column": F.greatest("own", "partner")}
        )
    )
