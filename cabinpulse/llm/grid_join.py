"""Find near-duplicate embeddings with an exact epsilon grid order join.

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
and projection never increases their distance. They are projected onto the leading principal axes
and sorted by cell in a grid of width epsilon. The sequence is then self-joined recursively: pairs
of intervals whose bounding boxes are more than epsilon apart are pruned, and the rest are split.
Spark recurses down to blocks of bounded size. The candidate blocks of two short intervals form a
tile, on which a task continues the recursion. Tasks return counts and spanning trees, never pairs
of vectors. See Böhm et al., "Epsilon Grid Order" (2001).

The cost is near linear if a few axes explain most of the variance. For uniformly distributed
vectors nothing can be pruned, and it is quadratic in the number of distinct vectors. Tiles are
then shuffled in waves, so that the vector data on disk stays linear in the input size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cabinpulse.llm.batches import list_array
from cabinpulse.llm.components import label_components
from cabinpulse.llm.grid_blocks import LINKS_SCHEMA, join_blocks, normalize_vectors
from cabinpulse.llm.prefix_sums import with_prefix_sum
from cabinpulse.llm.workspace import Workspace, materialize_result
from cabinpulse.operators.joins import LookupTable, salted_join
from cabinpulse.sources.scratch import task_count

BLOCK_VECTORS = 4096
FAN_OUT = 16
# Each side of a tile holds at most this many vector components, regardless of vector length.
SIDE_COMPONENTS = 1 << 22
# A wave shuffles this many copies of the vectors, or one full tile per task, whichever is larger.
COPIES_PER_WAVE = 2
_IS_VALID_VECTOR = """
    coalesce(forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0), false)"""


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, grid_dimensions: int = 12
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is >= ``threshold`` in double precision.

    Returns per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether ``vec_id``
    equals ``component_id``).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    and neither are vectors of different lengths. Duplicate rows link to each other and get
    identical results. A component's id is null only if all of its ids are null. Empty input yields
    no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or grid_dimensions < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and the grid needs a dimension."
        )
    hashed_vectors = vectors.selectExpr("vec_id", "embedding AS vector").selectExpr(
        "*", f"if({_IS_VALID_VECTOR}, unhex(sha2(string(vector), 256)), NULL) AS digest"
    )
    with Workspace(vectors.sparkSession, "grid-join") as workspace:
        hashed_vectors = workspace.store(hashed_vectors)
        points = workspace.store(
            hashed_vectors.where("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
                any_value("vector").alias("vector"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        links = _join(points, threshold, grid_dimensions, workspace)
        degrees = links.groupBy(col("a").alias("node")).agg(
            F.sum("n_links").alias("n_links")
        )
        nodes = points.drop("vector").join(degrees, "node", "left")
        components = workspace.store(label_components(nodes, links, workspace))
        result = salted_join(
            hashed_vectors.drop("vector"), components, ["digest"], "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return materialize_result(
            result.selectExpr("*", "vec_id <=> component_id AS kept"), "neighbours"
        )


def _join(
    points: DataFrame, threshold: float, n_axes: int, workspace: Workspace
) -> DataFrame:
    """Return, per tile, each linked node ``a``, its ``n_links`` and a reachable node ``b``."""
    # The margin prevents rounding errors from pruning a true match.
    epsilon = math.sqrt(2 - 2 * threshold) + 1e-6
    spark = points.sparkSession
    axes = compute_principal_axes(points, n_axes)
    n_points, max_length = points.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    max_vectors_per_side = max(SIDE_COMPONENTS // max_length, 1)
    vectors_per_block = min(BLOCK_VECTORS, max_vectors_per_side)
    blocks = workspace.store(
        build_grid_blocks(points, axes, epsilon, vectors_per_block, workspace)
    )

    # Make tile sides as large as memory allows, but small enough for about two tiles per core.
    n_blocks = math.ceil(n_points / vectors_per_block)
    max_blocks_per_side = max_vectors_per_side // vectors_per_block
    n_sides = 2 * math.sqrt(spark.sparkContext.defaultParallelism)
    blocks_per_side = min(max(math.ceil(n_blocks / n_sides), 1), max_blocks_per_side)
    tile_assignments = LookupTable(
        assign_blocks_to_tiles(
            find_candidate_block_pairs(blocks, epsilon), blocks_per_side
        )
    )
    blocks_per_wave = max(
        COPIES_PER_WAVE * n_blocks, 2 * max_blocks_per_side * task_count(spark)
    )
    n_waves = max(math.ceil(tile_assignments.measures["n_rows"] / blocks_per_wave), 1)

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        side_ids = tile["block"].to_numpy() // blocks_per_side
        left, *right = (
            tile["points"].filter(side_ids == side_id).combine_chunks().flatten()
            for side_id in np.unique(side_ids)
        )
        links = join_blocks(left, right[0] if right else None, axes, threshold, epsilon)
        return pa.Table.from_batches(links, LINKS_SCHEMA)

    def run_wave(wave: int) -> DataFrame:
        tile_blocks = tile_assignments.join_to(
            blocks.select("block", "points"), ["block"]
        )
        wave_blocks = tile_blocks.where(pmod(xxhash64("tile"), lit(n_waves)) == wave)
        # Tiles are compute-heavy for their size, so Spark must not coalesce partitions by size.
        tiles = wave_blocks.repartition(task_count(spark), "tile").groupBy("tile")
        return workspace.store(
            tiles.applyInArrow(join_tile, "a long, b long, n_links long")
        )

    return reduce(DataFrame.union, map(run_wave, range(n_waves)))


def assign_blocks_to_tiles(pairs: DataFrame, blocks_per_side: int) -> DataFrame:
    """Return each ``block`` once for every ``tile`` in which it belongs to a candidate pair."""
    tile_sql = f"array(a div {blocks_per_side}, b div {blocks_per_side}) AS tile"
    return pairs.selectExpr(tile_sql, "explode(array(a, b)) AS block").distinct()


def compute_principal_axes(points: DataFrame, n_axes: int) -> np.ndarray:
    """Return the unit vectors' leading principal axes as columns of the most common length."""
    length_counts = points.groupBy(size("vector").alias("length")).count()
    length = (length_counts.orderBy(desc("count"), "length").first() or [1])[0]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((length + 1, length + 1))
        for batch in batches:
            augmented = np.pad(
                normalize_vectors(batch["vector"], length),
                ((0, 0), (1, 0)),
                constant_values=1,
            )
            sums += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(sums))
        yield pa.record_batch({"cell": flat_indices, "value": sums.flat[flat_indices]})

    partial_moments = points.select("vector").mapInArrow(
        compute_moments, "cell long, value double"
    )
    flat_indices, values = (
        partial_moments.groupBy("cell").sum("value").toArrow().columns
    )
    sums = np.zeros((length + 1, length + 1))
    sums.flat[flat_indices.to_numpy()] = values.to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[1:, 0], sums[1:, 0]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter, UPLO="L").eigenvectors[:, ::-1][:, :n_axes].copy()


def build_grid_blocks(
    points: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    vectors_per_block: int,
    workspace: Workspace,
) -> DataFrame:
    """Split the points into blocks in grid order.

    Returns ``block``, its ``points``, and their bounding box corners ``low`` and ``high``.
    """
    length, n_axes = axes.shape

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coords = normalize_vectors(vectors, length) @ axes
        return list_array(coords.ravel(), n_axes * np.arange(len(coords) + 1))

    projected = points.select(
        "node", "copies", "vector", project("vector").alias("place")
    )
    cell = transform("place", lambda x: floor(x / epsilon))
    projected = projected.withColumns({"cell": cell, "one": lit(1)})
    ranked = with_prefix_sum(
        projected, "one", "rank", ["cell", "place", "node"], workspace
    )
    return ranked.groupBy(expr(f"rank div {vectors_per_block} AS block")).agg(
        sort_array(collect_list(struct("rank", "node", "copies", "vector"))).alias(
            "points"
        ),
        array(*[F.min(col("place")[axis]) for axis in range(n_axes)]).alias("low"),
        array(*[F.max(col("place")[axis]) for axis in range(n_axes)]).alias("high"),
    )


def find_candidate_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Find block pairs ``a`` <= ``b`` with bounding boxes within epsilon by splitting intervals."""
    n_blocks, n_axes = blocks.selectExpr(
        "count(*)", "coalesce(max(size(low)), 1)"
    ).first()
    spans = [1]
    while spans[-1] * FAN_OUT < n_blocks:
        spans.append(spans[-1] * FAN_OUT)
    squared_gap_sql = (
        "pow(greatest(0, a_low[{0}] - b_high[{0}], b_low[{0}] - a_high[{0}]), 2)"
    )
    within_epsilon = (
        expr(" + ".join(map(squared_gap_sql.format, range(n_axes)))) <= epsilon**2
    )
    pairs = blocks.where("block = 0").selectExpr("block AS a", "block AS b")
    for span in reversed(spans):
        bounding_boxes = blocks.groupBy(expr(f"block div {span}")).agg(
            array(*[F.min(col("low")[axis]) for axis in range(n_axes)]),
            array(*[F.max(col("high")[axis]) for axis in range(n_axes)]),
        )
        for side in ("a", "b"):
            first_child = col(side) * FAN_OUT
            expanded = pairs.withColumn(
                side, explode(sequence(first_child, first_child + FAN_OUT - 1))
            )
            pairs = expanded.join(
                bounding_boxes.toDF(side, f"{side}_low", f"{side}_high"), side
            )
        pairs = pairs.where((col("a") <= col("b")) & within_epsilon).select("a", "b")
    return pairs
