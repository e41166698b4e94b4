"""Exact nearest-neighbour and proximity searches that scale near-linearly in dense areas.

Points are indexed in a 3D grid of cubes and only joined to points in adjacent cubes. Dense cubes
are subdivided rather than joined whole, and each search prunes the subcubes that cannot contain
one of its nearest candidates. Results are never capped or sampled.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, least, lit, nth_value, struct

from hourloom.functions.geo import arc_to_chord_km, distance_km, to_cartesian_km
from hourloom.operators.keys import top_per_key
from hourloom.session import materialize

# Cubes with more candidates than this are subdivided by _SUBDIVISION_FACTOR along each axis.
DENSE_CUBE_THRESHOLD = 64
_SUBDIVISION_FACTOR = 4
# One micrometre: above the floating-point error of a position, below any meaningful distance.
_TOLERANCE_KM = 1e-9
_AXES = ("x", "y", "z")


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    if "layer" not in points.columns:
        points = points.withColumn("layer", lit(0))
    cartesian = points.select("id", "layer", "lat", "lon").withColumns(
        to_cartesian_km("lat", "lon")
    )
    return cartesian.filter("NOT isnan(x) AND x IS NOT NULL")


def _cube_key(size_km: float, prefix: str = "") -> Column:
    indices = ", ".join(
        f"floor({prefix}{axis} / {size_km!r}D) AS {axis}" for axis in _AXES
    )
    return expr(f"struct(layer, {indices})")


def _explode_nearby_cubes(
    df: DataFrame, size_km: float, range_km: float, prefix: str = ""
) -> DataFrame:
    """Explode each row into one row per `cube` within `range_km` of it along all three axes."""
    for axis in _AXES:
        first, last = (
            f"floor(({prefix}{axis} {sign} {range_km!r}D) / {size_km!r}D)"
            for sign in "-+"
        )
        df = df.withColumn(f"step_{axis}", expr(f"explode(sequence({first}, {last}))"))
    cube = expr("struct(layer, step_x AS x, step_y AS y, step_z AS z)")
    return df.withColumn("cube", cube).drop("step_x", "step_y", "step_z")


def _summarize_cubes(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each cube's point count `n`, bounding box and `anchor` (its lowest-id point)."""
    bounds = [
        f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in _AXES
    ]
    aggregates = [
        "count(*) AS n",
        "min(struct(id, lat, lon, x, y, z)) AS anchor",
        *bounds,
    ]
    return members.groupBy(*keys).agg(*map(expr, aggregates))


def _length(component_template: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL component template with `{0}` for the axis."""
    sum_of_squares = " + ".join(
        f"pow({component_template.format(axis)}, 2)" for axis in _AXES
    )
    return expr(f"sqrt({sum_of_squares})")


def _descend_into_subcubes(
    searches: DataFrame, subcubes: DataFrame, k: int
) -> DataFrame:
    """Expand each search from dense cubes to their subcubes, pruning by distance bound.

    Anchors are real candidates, so the distance to the kth nearest anchor is an upper bound on
    the distance to the kth nearest candidate.
    """
    anchor_window = (
        Window.partitionBy("search")
        .orderBy("to_anchor")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    box_distance = _length("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    # The input is small but fans out in the join, so its size must not determine the parallelism.
    n_partitions = int(searches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        searches.repartition(n_partitions, "search")
        .withColumnRenamed("cube", "parent")
        .join(subcubes, "parent")
        .withColumn("to_anchor", _length("{0} - anchor.{0}"))
        .withColumn("to_box", box_distance)
        .filter(col("to_box") <= col("bound") + _TOLERANCE_KM)
        .withColumn(
            "bound", least("bound", nth_value("to_anchor", k).over(anchor_window))
        )
        .filter(col("to_box") <= col("bound") + _TOLERANCE_KM)
        .select(*searches.columns)
    )


def _search_nearest_candidates(
    searches: DataFrame, candidates: DataFrame, k: int, radius_km: float, size_km: float
) -> DataFrame:
    """Return (search, id, distance_km) for a superset of each search's `k` nearest candidates.

    `searches` has one row per search and `cube` to scan. Cubes have an edge length of `size_km`.
    """
    searches = searches.select("search", "cube", "lat", "lon", *_AXES)
    searches = searches.withColumn("bound", lit(float(radius_km)))
    # Subdivision cannot separate co-located candidates. Ties break by id, so keep the k lowest.
    candidates = top_per_key(candidates, ["layer", "lat", "lon"], ["id"], k)
    candidates = candidates.withColumn("cube", _cube_key(size_km))

    def compute_distances(
        searches_df: DataFrame, sparse_candidates: DataFrame
    ) -> DataFrame:
        targets = sparse_candidates.selectExpr(
            "cube", "id", "lat AS target_lat", "lon AS target_lon"
        )
        distance = distance_km(*map(col, ("lat", "lon", "target_lat", "target_lon")))
        return searches_df.join(targets, "cube").select(
            "search", "id", distance.alias("distance_km")
        )

    matches = []
    while size_km > _TOLERANCE_KM:
        dense_cubes = (
            candidates.groupBy("cube")
            .count()
            .filter(col("count") > DENSE_CUBE_THRESHOLD)
        )
        if dense_cubes.isEmpty():
            break
        matches.append(
            compute_distances(
                searches, candidates.join(dense_cubes, "cube", "left_anti")
            )
        )
        size_km /= _SUBDIVISION_FACTOR
        dense_candidates = candidates.join(dense_cubes, "cube", "left_semi")
        candidates = materialize(
            dense_candidates.withColumns(
                {"parent": col("cube"), "cube": _cube_key(size_km)}
            )
        )
        subcubes = _summarize_cubes(candidates, ["parent", "cube"])
        searches = materialize(_descend_into_subcubes(searches, subcubes, k))
    matches.append(compute_distances(searches, candidates))
    return reduce(DataFrame.union, matches).filter(col("distance_km") <= radius_km)


def _get_place_key_columns(points: DataFrame) -> list[str]:
    return ["id", "layer"] if "layer" in points.columns else ["id"]


def nearest(
    points: DataFrame, candidates: DataFrame, radius_km: float, k: int = 1
) -> DataFrame:
    """Find each point's `k` nearest candidates within `radius_km`, breaking ties by lowest id.

    Both inputs must have `id`, `lat` and `lon`. The result has `id`, `neighbour`, `distance_km`
    and a 1-based `rank`. If both inputs have a `layer` column, points only match candidates in the
    same layer, an id may appear in several layers, and the result also includes `layer`.
    """
    range_km = radius_km + _TOLERANCE_KM
    keys = _get_place_key_columns(points)
    searches = _explode_nearby_cubes(
        _with_cartesian_coordinates(points), 2 * range_km, range_km
    )
    searches = searches.withColumn(
        "search", struct(*keys) if "layer" in keys else col("id")
    )
    matches = _search_nearest_candidates(
        searches, _with_cartesian_coordinates(candidates), k, radius_km, 2 * range_km
    )
    key_expr = "search.*" if "layer" in keys else "search AS id"
    pairs = matches.selectExpr(key_expr, "id AS neighbour", "distance_km")
    return top_per_key(pairs, keys, ["distance_km", "neighbour"], k, "rank")


def find_nearest_neighbours(points: DataFrame, radius_km: float, k: int) -> DataFrame:
    """Run `nearest` on `points` against itself, excluding self-matches."""
    neighbours = (
        nearest(points, points, radius_km, k + 1).filter("id <> neighbour").drop("rank")
    )
    return top_per_key(
        neighbours,
        _get_place_key_columns(points),
        ["distance_km", "neighbour"],
        k,
        "rank",
    )


def _pair_adjacent_cubes(
    cubes: DataFrame, size_km: float, radius_km: float
) -> DataFrame:
    """Return cube summary pairs (`a`, `b`) whose bounding boxes are at most `radius_km` apart."""
    range_km = radius_km + size_km + _TOLERANCE_KM
    summary = struct(col("home").alias("cube"), *cubes.drop("cube").columns)
    cubes = cubes.withColumnRenamed("cube", "home")
    left_cubes = _explode_nearby_cubes(cubes, 2 * range_km, range_km, "min_")
    right_cubes = cubes.select(
        _cube_key(2 * range_km, "min_").alias("cube"), summary.alias("b")
    )
    box_distance = _length("greatest(a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0}, 0)")
    return (
        left_cubes.select("cube", summary.alias("a"))
        .join(right_cubes, "cube")
        .filter(
            expr("a.anchor.id < b.anchor.id")
            & (box_distance <= radius_km + _TOLERANCE_KM)
        )
        .select("a", "b")
    )


def build_proximity_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Return edges (a, b) with the same connectivity as linking all pairs within `radius_km`.

    `points` has `id`, `lat`, `lon` and optionally `layer`; edges never cross layers. Cubes are
    sized so that all points in a cube are within `radius_km` of each other. Each point therefore
    needs only an edge to its cube's anchor, and each pair of cubes needs at most one edge. The
    edge count is linear in the number of points.
    """
    size_km = max(
        arc_to_chord_km(radius_km) - _TOLERANCE_KM, _TOLERANCE_KM
    ) / math.sqrt(3)
    members = materialize(
        _with_cartesian_coordinates(points).withColumn("cube", _cube_key(size_km))
    )
    cubes = _summarize_cubes(members, ["layer", "cube"])
    intra_cube_edges = members.join(cubes, "cube").selectExpr(
        "id AS a", "anchor.id AS b"
    )

    anchor_coords = (
        col(f"{side}.anchor.{name}") for side in "ab" for name in ("lat", "lon")
    )
    pairs = materialize(
        _pair_adjacent_cubes(cubes, size_km, radius_km).select(
            col("a.cube").alias("cube"),
            col("b.cube").alias("other_cube"),
            col("a.anchor.id").alias("a"),
            col("b.anchor.id").alias("b"),
            (distance_km(*anchor_coords) <= radius_km).alias("anchors_linked"),
        )
    )
    # If the anchors are too far apart, search for any pair of points that links the two cubes.
    unresolved_pairs = pairs.filter("NOT anchors_linked")
    searches = members.join(unresolved_pairs, "cube").withColumns(
        {"search": struct("id", "a", "b"), "cube": col("other_cube")}
    )
    candidates = members.join(
        unresolved_pairs.selectExpr("other_cube AS cube"), "cube", "left_semi"
    )
    matches = _search_nearest_candidates(
        searches, candidates, 1, radius_km, size_km
    ).select("search.a", "search.b")
    return intra_cube_edges.union(
        pairs.filter("anchors_linked").select("a", "b")
    ).union(matches.distinct())
