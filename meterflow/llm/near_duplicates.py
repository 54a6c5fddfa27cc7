"""Near-duplicate detection using SetSketch registers, verified against the full sets of word shingles.

1. Sketch every text. Texts with identical shingle sets are represented by their smallest id.
2. Split the sketches into LSH bands. Sketches that match on a band share a *bucket*.
3. Compare each member only with its bucket's leader (the smallest id): first by likelihood, then on the full
   sets. This connects a group of close duplicates in time linear in its size.
4. Check buckets that still span several groups for missed edges. Members that share too few shingles with any
   other group provably have none. The rest are compared in tiles of bounded size, which emit only the edges
   that merge two groups.

No sizes or counts are capped. Counts per bucket, group or shingle are aggregated before the shuffle. Where a join
key may be skewed, the lookup side is materialized so that adaptive query execution can split the key across tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from meterflow.llm import setsketch
from meterflow.llm.batches import map_batches, map_partitions, map_rows
from meterflow.llm.components import connected_components
from meterflow.llm.tables import semi_join_docs, select_doc_texts, anti_join_docs
from meterflow.llm.words import (
    sorted_distinct,
    split_on_whitespace,
    hash_windows,
    hash_words,
)
from meterflow.operators.reshape import repartition_by_keys
from meterflow.sources.folders import materialize, scratch_scope

# A tile compares two blocks, each with about this many documents or shingles, whichever is reached first.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000

_LINKS = "doc_id bigint, other_id bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near duplicates if their word shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    @property
    def threshold(self) -> float:
        return self.percent / 100

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles. A text with too few words is one shingle."""
        hashes = hash_words(split_on_whitespace(text))
        width = min(self.shingle_words, len(hashes))
        return sorted_distinct(hash_windows(hashes, range(width))) if width else hashes

    def is_reached(self, intersection_size, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and
    ``kept`` (whether that is the row's own id) for each row.

    Words are split on ASCII whitespace, and A-Z are lowercased. There are no false positives. A pair exactly at
    the threshold is missed about once in a million times, and more similar pairs far less often.

    Null, empty or blank texts have no shingles and never match. Rows with a null id never match either; they are
    kept with a null component. Duplicate rows get the same result. Different texts must not share an id, or their
    groups may be merged. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_doc_texts(docs)
    with scratch_scope() as keep_result:
        sketches = materialize(_compute_sketches(texts, similarity))
        valid_sketches = sketches.filter(col("digest").isNotNull())
        unique_sketches = materialize(
            valid_sketches.groupBy("digest", "size", "registers").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        members = materialize(_assign_lsh_buckets(unique_sketches, similarity))
        shingle_sets = materialize(
            _compute_shingle_sets(
                semi_join_docs(texts, members.select("doc_id").distinct()), similarity
            )
        )

        roots = connected_components(
            _find_leader_edges(members, shingle_sets, similarity)
        )
        unresolved = _find_unresolved_members(members, shingle_sets, roots, similarity)
        if not unresolved.isEmpty():
            roots = connected_components(
                roots.union(
                    _links_in_tiles(
                        unresolved, shingle_sets, similarity, block_documents
                    )
                )
            )

        groups_by_digest = _with_root(
            unique_sketches.select("doc_id", "digest"), "doc_id", roots, "group"
        ).drop("doc_id")
        component_id = coalesce("group", "doc_id")
        return keep_result(
            sketches.join(groups_by_digest, "digest", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns and one row per non-null id."""
    groups = near_duplicate_groups(docs, similarity).filter(col("doc_id").isNotNull())
    id_stats = groups.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = materialize(id_stats.filter(~col("kept") | (col("n") > 1)))
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return anti_join_docs(docs, affected_ids)
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked_duplicates = semi_join_docs(docs, duplicate_ids).select(
        struct("*").alias("row"), row_number.alias("place")
    )
    return anti_join_docs(docs, affected_ids).union(
        ranked_duplicates.filter("place = 1").select("row.*")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_document(doc_id, text):
        shingles = similarity.shingles(text)
        if doc_id is None or not len(shingles):
            return doc_id, len(shingles), None, None
        return (
            doc_id,
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            setsketch.compute_sketch(shingles).tobytes(),
        )

    return map_rows(
        texts,
        sketch_document,
        "doc_id bigint, size bigint, digest binary, registers binary",
    )


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute full shingle sets. They are larger than the texts, so are only stored for documents sharing a bucket."""

    def shingle_document(doc_id, text):
        shingles = similarity.shingles(text)
        return (
            doc_id,
            len(shingles),
            setsketch.compute_sketch(shingles).tobytes(),
            shingles,
        )

    schema = "doc_id bigint, size bigint, registers binary, shingles array<bigint>"
    return map_rows(texts.distinct(), shingle_document, schema).filter("size > 0")


def _assign_lsh_buckets(
    unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of every multi-member ``bucket``, with its ``leader`` and member count ``n``."""
    num_bands, band_width = setsketch.band_layout(similarity.threshold)
    band_bytes = band_width * setsketch.REGISTER_DTYPE.itemsize
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(num_bands)
    ]
    members = unique_sketches.select(
        "doc_id", "size", explode(array(*band_hashes)).alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    return members.join(materialize(buckets.filter("n > 1")), "bucket")


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges to bucket leaders. Sketches are compared first, so full sets are only joined for likely pairs."""

    def join_both_sides(pairs, *columns):
        left = shingle_sets.select("doc_id", *columns)
        right = left.toDF("other_id", *(f"other_{name}" for name in columns))
        return (
            pairs.join(left, "doc_id")
            .join(right, "other_id")
            .select(*left.columns, *right.columns)
        )

    def filter_by_likelihood(batches):
        for batch in batches:
            sketches = [
                _stack_sketches(batch[name].to_pylist())
                for name in ("registers", "other_registers")
            ]
            sizes = [batch[name].to_numpy() for name in ("size", "other_size")]
            may_match = setsketch.JointLikelihood(*sketches, *sizes).may_reach(
                similarity.threshold
            )
            yield batch.select(["doc_id", "other_id"]).filter(pa.array(may_match))

    def verify_pairs(pairs):
        for doc_id, shingles, other_id, other_shingles in pairs:
            intersection_size = len(
                np.intersect1d(shingles, other_shingles, assume_unique=True)
            )
            if similarity.is_reached(
                intersection_size, len(shingles), len(other_shingles)
            ):
                yield doc_id, other_id

    candidates = (
        members.filter("doc_id != leader")
        .select("doc_id", col("leader").alias("other_id"))
        .distinct()
    )
    # Materialize so that no task runs two Python steps at once, which would double an executor's Python workers.
    likely_pairs = materialize(
        map_batches(
            join_both_sides(candidates, "size", "registers"),
            filter_by_likelihood,
            _LINKS,
        )
    )
    return map_partitions(
        join_both_sides(likely_pairs, "shingles"), verify_pairs, _LINKS
    )


def _find_unresolved_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the ``bucket``, ``doc_id`` and ``group`` of members that could still have an edge to another group.

    Only shingles that occur in multiple groups can contribute to such an edge, and the other document is at least
    as large as the bucket's smallest member. This prunes texts that merely share a passage and heavily edited copies.
    """
    grouped = materialize(
        _with_root(
            members.filter("n > 2").drop("leader", "n"), "doc_id", roots, "group"
        )
    )
    multi_group = materialize(
        _filter_multi_group_buckets(grouped, F.min("size").alias("smallest")).drop(
            "first_group"
        )
    )
    if multi_group.isEmpty():
        return multi_group

    member_sets = shingle_sets.join(
        multi_group.select("doc_id", "group").distinct(), "doc_id"
    )
    doc_shingles = member_sets.select(
        "doc_id", "group", explode("shingles").alias("shingle")
    )
    cross_group_shingles = materialize(
        _find_multi_group_keys(doc_shingles, "shingle").select("shingle")
    )
    shared_counts = (
        doc_shingles.join(cross_group_shingles, "shingle")
        .groupBy("doc_id")
        .agg(count("*").alias("shared"))
    )
    may_match = similarity.is_reached(
        col("shared"), col("size"), greatest("smallest", "shared")
    )
    candidates = multi_group.join(shared_counts, "doc_id").filter(may_match)
    return _filter_multi_group_buckets(
        materialize(candidates.select("bucket", "doc_id", "group"))
    )


def _links_in_tiles(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Find edges between groups by comparing unresolved members in tiles (pairs of blocks).

    Groups connected through buckets form a *cluster*, so a shingle set is shuffled once for all its buckets.
    The blocks of a cluster's largest group are numbered last and are never compared with each other.
    """
    clusters = connected_components(
        unresolved.select("group", "first_group").distinct()
    )
    doc_clusters = _with_root(
        unresolved.select("doc_id", "group").distinct(), "group", clusters, "cluster"
    )
    documents = materialize(doc_clusters.join(shingle_sets, "doc_id"))

    load = greatest(
        lit(BLOCK_SHINGLES // block_documents), least("size", lit(BLOCK_SHINGLES))
    )
    group_loads = documents.groupBy("cluster", "group").agg(F.sum(load).alias("load"))
    block_layouts = group_loads.groupBy("cluster").agg(
        F.max(struct("load", "group"))["group"].alias("largest"),
        ceil(F.max("load") / BLOCK_SHINGLES).alias("major"),
        ceil((F.sum("load") - F.max("load")) / BLOCK_SHINGLES).alias("minor"),
    )

    in_largest_group = col("group") == col("largest")
    major_blocks = col("major")
    minor_blocks = col("minor")
    block_id = when(
        in_largest_group, minor_blocks + _hash_block_id(major_blocks)
    ).otherwise(_hash_block_id(minor_blocks))
    partner_ids = sequence(
        lit(0),
        when(in_largest_group, minor_blocks).otherwise(minor_blocks + major_blocks) - 1,
    )
    replicated = documents.join(materialize(block_layouts), "cluster").withColumns(
        {"block": block_id, "partner": explode(partner_ids)}
    )
    tile_key = concat_ws(
        ":", "cluster", least("block", "partner"), greatest("block", "partner")
    )
    tiles = replicated.select(
        tile_key.alias("tile"),
        expr("sign(block - partner)").alias("side"),
        "group",
        "registers",
        "shingles",
    )
    partitioned = repartition_by_keys(tiles, ["tile"]).sortWithinPartitions("tile")
    return map_partitions(partitioned, partial(_find_tile_edges, similarity), _LINKS)


def _find_tile_edges(
    similarity: SimilarityConfig, rows: Iterable[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge groups across the two sides of each tile. Side 0 is a block compared with itself."""
    for _, tile_rows in groupby(rows, key=lambda row: row[0]):
        _, sides, groups, registers, shingle_sets = zip(*tile_rows)
        sides = np.array(sides)
        groups = np.array(groups)
        registers = _stack_sketches(registers)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        encoded_sets = np.split(codes, sizes.cumsum()[:-1])

        for i in np.flatnonzero(sides <= 0):
            candidates = np.flatnonzero((sides >= 0) & (groups != groups[i]))
            if not sides[i]:
                candidates = candidates[candidates > i]
            if not len(candidates):
                continue
            likelihood = setsketch.JointLikelihood(
                registers[i], registers[candidates], sizes[i], sizes[candidates]
            )
            shingle_mask = np.zeros(len(vocabulary), bool)
            shingle_mask[encoded_sets[i]] = True
            for j in candidates[likelihood.may_reach(similarity.threshold)]:
                if groups[j] == groups[i]:
                    continue
                if similarity.is_reached(
                    np.count_nonzero(shingle_mask[encoded_sets[j]]), sizes[i], sizes[j]
                ):
                    yield groups[i], groups[j]
                    groups[groups == groups[j]] = groups[i]


def _find_multi_group_keys(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the keys that occur in more than one ``group``, with their ``first_group`` and any extra aggregates."""
    key_stats = rows.groupBy(key).agg(
        F.min("group").alias("first_group"),
        F.max("group").alias("last_group"),
        *aggregates,
    )
    return key_stats.filter("first_group < last_group").drop("last_group")


def _filter_multi_group_buckets(members: DataFrame, *aggregates: Column) -> DataFrame:
    return members.join(
        materialize(_find_multi_group_keys(members, "bucket", *aggregates)), "bucket"
    )


def _with_root(rows: DataFrame, node: str, roots: DataFrame, name: str) -> DataFrame:
    return rows.join(roots.toDF(node, name), node, "left").withColumn(
        name, coalesce(name, node)
    )


def _hash_block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)


def _stack_sketches(sketches: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), setsketch.REGISTER_DTYPE).reshape(
        -1, setsketch.NUM_REGISTERS
    )
