"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

1. Deduplicate identical texts, and prune texts with too many unique shingles to match any other.
2. Order shingles by ascending frequency. Texts that share a prefix token are candidates. Instead
   of generating pairs, assign each token's texts to the neighbourhood of their most typical member
   (the pivot), so a near-duplicate cluster produces one list however many tokens it shares.
3. Split neighbourhoods into blocks of bounded size. Within a block, candidates must also share a
   prefix token under each hash ordering before their full sets are compared.
4. Compare each block with its pivot first. Texts connected to the pivot are already in the same
   component, so only the others are compared with the rest of the neighbourhood, block by block.

Shingles are compared by 64-bit hashes. See Rong et al., "Efficient and Scalable Processing of
String Similarity Join" (2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from cabinpulse.functions.text import quoted
from cabinpulse.llm.batches import (
    list_array,
    sizes_to_offsets,
    iter_text_slices,
    make_window_hasher,
    hash_words,
)
from cabinpulse.llm.columns import digest, pack_rows, row_key, text_or_empty
from cabinpulse.llm.components import label_components, union_sets
from cabinpulse.llm.jaccard_blocks import ShingleBlock
from cabinpulse.llm.workspace import Workspace, materialize_result
from cabinpulse.operators.joins import LookupTable, salted_join

BLOCK_SHINGLES = 250_000
# Fixed overhead added to each text's shingle count, which also bounds the texts per block.
_TEXT_WEIGHT = 1000
# Fraction of the hash range probed for unique shingles, as a multiple of the fraction of a set
# that may be unmatched.
_PROBE_MARGIN = 1.6


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts by Jaccard similarity of ``shingle_words``-word shingles.

    Texts match at a similarity of ``percent`` or more, ignoring ASCII case. A text shorter than
    ``shingle_words`` is a single shingle, and a text without words matches nothing. ``n_orders``
    counts the frequency ordering plus the hash orderings; it only affects performance.
    """

    shingle_words: int = 5
    percent: int = 80
    n_orders: int = 3

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_orders, self.percent) < 1
            or self.percent > 100
        ):
            raise ValueError("All settings must be 1 or more, and percent at most 100.")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted distinct shingle hashes of each text."""
        hashers = [
            make_window_hasher(max(width, 1)) for width in range(self.shingle_words + 1)
        ]
        return [
            np.unique_counts(
                hashers[min(len(hashes), self.shingle_words)](hashes)
            ).values
            for hashes in hash_words(pc.ascii_lower(texts))
        ]


def similarity_groups(docs: DataFrame, config: Similarity = Similarity()) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for each input row.
    ``component_id`` is the smallest id in the component, and ``kept`` flags the row with that id.

    The similarity threshold is inclusive. Null and empty texts have no shingles and form singleton
    groups. Duplicate rows get identical results. ``component_id`` is null only if all ids in the
    group are null. If different texts share the smallest id, the one with the smallest digest is
    kept. Empty input returns no rows, and other columns are ignored.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        join = _JaccardJoin(docs, config, workspace)
        set_sizes = join.isolated.unionByName(join.sets.drop("shingles"))
        nodes = join.texts.drop("text").join(set_sizes, "node")
        components = workspace.store(
            label_components(nodes, join.spanning_links(), workspace)
        )
        result = salted_join(
            workspace.store(_document_digests(docs)), components, ["digest"]
        ).selectExpr(
            "doc_id",
            "n AS n_shingles",
            "if(n = 0, doc_id, component_id) AS component_id",
            "n = 0 OR (is_leader AND doc_id <=> first_id) AS kept",
            "key",
        )
        return materialize_result(result, "similarity-groups")


def similar_pairs(
    docs: DataFrame, config: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and a mapping from documents to text digests.

    The first DataFrame has ``digest_a`` and ``digest_b``, the second ``doc_id`` and ``digest``.
    Unlike ``similarity_groups``, the output is quadratic in the size of a near-duplicate cluster.
    """
    with Workspace(docs.sparkSession, "jaccard-join") as workspace:
        join = _JaccardJoin(docs, config, workspace)
        edges = join.all_links()
        for endpoint in ("a", "b"):
            digests = join.texts.selectExpr(
                f"node AS {endpoint}", f"digest AS {endpoint}_text"
            )
            edges = salted_join(workspace.store(edges), digests, [endpoint])
        pairs = edges.selectExpr(
            "least(a_text, b_text) AS digest_a", "greatest(a_text, b_text) AS digest_b"
        )
        return materialize_result(pairs, "similar-pairs"), _document_digests(docs).drop(
            "key"
        )


def drop_near_duplicates(
    docs: DataFrame, config: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per group from ``similarity_groups``, preserving all columns.

    Rows with the same id and text are deduplicated using a hash of the other columns as tiebreaker.
    """
    duplicate_keys = (
        similarity_groups(docs, config).where("NOT kept").select("key").distinct()
    )
    tiebreak_columns = [
        f"row.{quoted(name)}" for name in docs.columns if name.lower() != "text"
    ]
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(to_json(struct(*tiebreak_columns)))
    )
    ranked = pack_rows(docs, row_key("doc_id")).withColumn(
        "copy", row_number().over(dedup_window)
    )
    return (
        ranked.where("copy = 1")
        .join(duplicate_keys, "key", "left_anti")
        .select("row.*")
    )


def _document_digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        digest(text_or_empty()).alias("digest"),
        row_key("doc_id").alias("key"),
    )


class _JaccardJoin:
    """Materialized join stages. A ``node`` is a distinct text, and ``n`` its shingle set size."""

    def __init__(self, docs: DataFrame, config: Similarity, workspace: Workspace):
        self._similarity = config
        self._store = workspace.store
        self.texts = self._store(
            docs.select("doc_id", text_or_empty().alias("text"))
            .groupBy(digest(col("text")).alias("digest"))
            .agg(F.min("doc_id").alias("first_id"), any_value("text").alias("text"))
            .withColumn("node", monotonically_increasing_id())
        )
        self.isolated = self._store(self._isolated())
        candidates = LookupTable(
            self.texts.select("node").join(self.isolated, "node", "left_anti")
        )
        self.sets = self._store(
            _build_shingle_sets(candidates.join_to(self.texts, ["node"]), config)
        )
        self._members = self._store(
            self._neighbourhoods(self._store(self._rare_prefixes()))
        )

    def _isolated(self) -> DataFrame:
        """Find texts with too many unique shingles in the probed hash range to match any other."""
        max_unmatched_percent = 100 - self._similarity.percent
        probes = _build_shingle_sets(
            self.texts, self._similarity, _PROBE_MARGIN * max_unmatched_percent / 100
        )
        return (
            probes.select(
                "node", col("n").cast("int"), explode("shingles").alias("shingle")
            )
            .groupBy("shingle")
            .agg(
                count("*").alias("owners"),
                F.min("node").alias("node"),
                F.min("n").alias("n"),
            )
            .where("owners = 1")
            .groupBy("node", col("n").cast("long").alias("n"))
            .count()
            .where(f"100 * count > {max_unmatched_percent} * n")
            .drop("count")
        )

    def _rare_prefixes(self) -> DataFrame:
        """Return the shared tokens in each set's prefix under the frequency ordering.

        ``reach`` is the size of the largest set that can match this one if the token is the first
        they have in common. ``typicality`` is the mean frequency of the set's shingles.
        """
        percent = self._similarity.percent
        tokens = self.sets.select("node", "n", explode("shingles").alias("shingle"))
        shared_counts = self._store(
            tokens.groupBy("shingle").count().where("count > 1")
        )
        rank_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = salted_join(tokens, shared_counts, ["shingle"]).withColumns(
            {
                "remaining": row_number().over(rank_window).cast("long"),
                "typicality": F.sum("count").over(full_window) / col("n"),
            }
        )
        max_size_expr = f"remaining * {100 + percent} div {percent} - n AS reach"
        prefixes = ranked.where(f"100 * remaining >= {percent} * n")
        return prefixes.selectExpr("shingle", "node", "n", "typicality", max_size_expr)

    def _neighbourhoods(self, prefixes: DataFrame) -> DataFrame:
        """Return ``pivot``, ``node`` and ``n``, such that any two matching texts share a pivot."""
        shingle_stats = self._store(
            prefixes.groupBy("shingle")
            .agg(
                count("*").alias("owners"),
                F.max(struct("typicality", "node"))["node"].alias("pivot"),
                F.min("n").alias("smallest"),
                F.max("reach").alias("farthest"),
            )
            .where("owners > 1 AND smallest <= farthest")
        )
        members = salted_join(prefixes, shingle_stats, ["shingle"])
        candidates = members.where("reach >= smallest AND n <= farthest")
        return candidates.select("pivot", "node", "n").distinct()

    def spanning_links(self) -> DataFrame:
        """Return enough edges (``a``, ``b``) to preserve the full graph's connected components."""
        assigned = self._deal(self._members.withColumn("settled", lit(False)))
        pivots = (
            assigned.select("pivot", "block")
            .distinct()
            .withColumn("node", col("pivot"))
        )
        blocks = (
            assigned.where("node != pivot")
            .select("pivot", "block", "node")
            .unionByName(pivots)
        )
        local_roots = self._compare(
            blocks.selectExpr("*", "array(block) AS tile", "node AS root")
        )
        local_roots = local_roots.withColumnRenamed("a", "node").withColumnRenamed(
            "b", "root"
        )

        multi_block_members = assigned.where("n_blocks > 1 AND node != pivot").select(
            "pivot", "node", "n"
        )
        multi_block_members = self._store(
            multi_block_members.join(local_roots, ["pivot", "node"])
        )
        edges = local_roots.selectExpr("node AS a", "root AS b")
        if multi_block_members.where("NOT settled").isEmpty():
            return edges
        return edges.union(
            self._compare(_replicate_to_tiles(self._deal(multi_block_members))).select(
                "a", "b"
            )
        )

    def all_links(self) -> DataFrame:
        """Return all distinct edges (``a``, ``b``) of the similarity graph."""
        members = self._members.selectExpr("*", "false AS settled", "node AS root")
        edges = self._compare(_replicate_to_tiles(self._deal(members)), spanning=False)
        return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    def _deal(self, members: DataFrame) -> DataFrame:
        """Hash-partition each neighbourhood into ``n_blocks`` blocks, adding a ``block`` column.

        The first ``n_open`` blocks hold the members not yet ``settled`` (connected to the pivot).
        """
        block_count_sql = (
            f"ceil(sum(if({{}}, n + {_TEXT_WEIGHT}, 0)) / {BLOCK_SHINGLES})".format
        )
        block_counts = members.groupBy("pivot").agg(
            expr(block_count_sql("NOT settled")).alias("n_open"),
            expr(
                f"{block_count_sql('NOT settled')} + {block_count_sql('settled')}"
            ).alias("n_blocks"),
        )
        block_expr = """
            if(settled, n_open + pmod(xxhash64(node), n_blocks - n_open),
               pmod(xxhash64(node), n_open)) AS block"""
        return salted_join(members, self._store(block_counts), ["pivot"]).selectExpr(
            "*", block_expr
        )

    def _compare(self, tiles: DataFrame, spanning: bool = True) -> DataFrame:
        """Compare the sets within each ``pivot`` and ``tile``; return ``a``, ``b`` and ``settled``.

        With ``spanning``, ``b`` is the smallest node connected to ``a`` within the tile, and
        ``settled`` is true if ``a`` is connected to the pivot. Nodes with the same ``root`` are
        treated as already connected.
        """
        percent = self._similarity.percent
        n_hash_orders = self._similarity.n_orders - 1

        def compare_tile(tile: pa.Table) -> pa.Table:
            pivot = tile["pivot"][0].as_py()
            tile = tile.take(np.argsort(tile["node"].to_numpy() != pivot))
            nodes, roots, block_ids = (
                tile[name].to_numpy() for name in ("node", "root", "block")
            )
            sets = ShingleBlock(tile["shingles"].to_numpy(), percent, n_hash_orders)
            if spanning:
                a = nodes
                b = _min_connected_nodes(sets, nodes, roots, block_ids)
                reaches_pivot = b == b[0]
            else:
                pairs = [
                    (index, match)
                    for index, matches in sets.links(block_ids)
                    for match in matches
                ]
                a, b = nodes[np.array(pairs, np.int64).reshape(-1, 2).T]
                reaches_pivot = np.zeros(len(a), bool)
            return pa.table(
                {
                    "pivot": np.full(len(a), pivot),
                    "a": a,
                    "b": b,
                    "settled": reaches_pivot,
                }
            )

        tiles = self._store(tiles.select("pivot", "tile", "block", "node", "root"))
        grouped = salted_join(tiles, self.sets.drop("n"), ["node"]).groupBy(
            "pivot", "tile"
        )
        schema = "pivot long, a long, b long, settled boolean"
        return self._store(grouped.applyInArrow(compare_tile, schema))


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to all of its tiles (block pairs), unless both blocks are ``settled``."""
    partner_expr = "explode(sequence(0, if(settled, n_open, n_blocks) - 1)) AS partner"
    replicated = members.where("n_open > 0").selectExpr("*", partner_expr)
    return replicated.withColumn("tile", sort_array(array("block", "partner")))


def _min_connected_nodes(
    sets: ShingleBlock, nodes: np.ndarray, roots: np.ndarray, block_ids: np.ndarray
) -> np.ndarray:
    _, first_indices, inverse = np.unique(roots, return_index=True, return_inverse=True)
    labels = first_indices[inverse]
    for index, matches in sets.links(block_ids, labels):
        union_sets(labels, np.full(len(matches), index), matches)
    min_roots = roots.copy()
    np.minimum.at(min_roots, labels, roots)
    return min_roots[labels]


def _build_shingle_sets(
    texts: DataFrame, config: Similarity, share: float = 1.0
) -> DataFrame:
    """Return ``node``, ``n`` and the ``shingles`` in the lowest ``share`` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                sets = config.shingle_sets(text_slice)
                sampled_sets = [hashes[hashes <= max_hash] for hashes in sets]
                offsets = sizes_to_offsets(list(map(len, sampled_sets)))
                shingles = list_array(
                    np.concatenate(sampled_sets).view(np.int64), offsets
                )
                columns = [
                    batch["node"][row_slice],
                    pa.array(map(len, sets), pa.int64()),
                    shingles,
                ]
                yield pa.record_batch(columns, ["node", "n", "shingles"])

    schema = "node long, n long, shingles array<long>"
    return texts.select("node", "text").mapInArrow(shingle_batches, schema)
