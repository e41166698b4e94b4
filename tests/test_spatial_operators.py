"""Grid searches and connected components, checked against brute-force implementations."""

import math
import random
from itertools import combinations

import pytest

from hourloom.functions.geo import EARTH_RADIUS_KM
from hourloom.operators import spatial
from hourloom.operators.components import with_connected_components
from tests.support import make_df, collect_tuples

PLACES_SCHEMA = "id long, lat double, lon double"


def km(a: tuple, b: tuple) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in (1, 2)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(a[1])) * math.cos(math.radians(b[1])) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def generate_clustered_points(
    rng: random.Random, *clusters: tuple[float, float, float, int]
) -> list[tuple]:
    """Generate points with shuffled ids for each (lat, lon, spread in degrees, size) cluster."""
    points = [
        (
            min(90.0, lat + rng.uniform(-spread, spread)),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for lat, lon, spread, size in clusters
        for _ in range(size)
    ]
    return [
        (point_id, *point)
        for point_id, point in enumerate(rng.sample(points, len(points)))
    ]


def find_connected_components(nodes, edges) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def brute_force_nearest(
    points, candidates, radius_km, k, skip_self=False
) -> list[tuple]:
    neighbours = []
    for point in points:
        others = [
            other for other in candidates if not (skip_self and other[0] == point[0])
        ]
        ranked = sorted((km(point, other), other[0]) for other in others)[:k]
        neighbours += [
            (point[0], n + 1, other)
            for n, (distance_km, other) in enumerate(ranked)
            if distance_km <= radius_km
        ]
    return neighbours


WORLD_CLUSTERS = [
    (21.0, 105.8, 0.5, 60),
    (21.0, 105.8, 0.002, 3 * spatial.DENSE_CUBE_THRESHOLD),
    (21.1, 105.9, 0.0, 2 * spatial.DENSE_CUBE_THRESHOLD),
    (10.0, 180.0, 0.3, 30),
    (89.9, 0.0, 0.09, 10),
    (89.9, 170.0, 0.09, 10),
    (-50.0, 20.0, 0.0, 1),
]


def test_nearest_is_exact_in_dense_clusters_at_poles_and_across_antimeridian(spark):
    rng = random.Random(4)
    points = generate_clustered_points(rng, *WORLD_CLUSTERS)
    candidates = generate_clustered_points(rng, *WORLD_CLUSTERS[:-1])
    invalid_points = [(-1, None, 0.0), (-2, float("nan"), 0.0)]
    neighbours_df = spatial.nearest(
        make_df(spark, PLACES_SCHEMA, points + invalid_points),
        make_df(spark, PLACES_SCHEMA, candidates),
        30,
    )
    assert collect_tuples(
        neighbours_df, "id", "rank", "neighbour"
    ) == brute_force_nearest(points, candidates, 30, 1)


def test_nearest_neighbours_exclude_self_but_include_colocated_points(spark):
    points = generate_clustered_points(random.Random(5), *WORLD_CLUSTERS)
    neighbours_df = spatial.find_nearest_neighbours(
        make_df(spark, PLACES_SCHEMA, points), 30, 3
    )
    assert collect_tuples(
        neighbours_df, "id", "rank", "neighbour"
    ) == brute_force_nearest(points, points, 30, 3, True)


def test_nearest_neighbours_are_computed_per_layer(spark):
    points = generate_clustered_points(random.Random(8), *WORLD_CLUSTERS)
    layers = {"common": points, "rare": points[::9]}
    rows = [(*point, layer) for layer, members in layers.items() for point in members]
    neighbours_df = spatial.find_nearest_neighbours(
        make_df(spark, f"{PLACES_SCHEMA}, layer string", rows), 30, 4
    )
    assert collect_tuples(neighbours_df, "layer", "id", "rank", "neighbour") == [
        (layer, *row)
        for layer, members in layers.items()
        for row in brute_force_nearest(members, members, 30, 4, True)
    ]


@pytest.mark.parametrize("radius_km", [0.03, 12])
def test_proximity_edges_are_sparse_and_preserve_connectivity(spark, radius_km):
    points = generate_clustered_points(
        random.Random(6),
        *WORLD_CLUSTERS,
        (21.0, 105.6815, 0.002, 2 * spatial.DENSE_CUBE_THRESHOLD),
    )
    all_edges = [
        (a[0], b[0]) for a, b in combinations(points, 2) if km(a, b) <= radius_km
    ]
    edges = collect_tuples(
        spatial.build_proximity_edges(make_df(spark, PLACES_SCHEMA, points), radius_km)
    )
    ids = [point[0] for point in points]
    assert find_connected_components(ids, edges) == find_connected_components(
        ids, all_edges
    )
    assert len(edges) < 2 * len(points)


def test_proximity_edges_do_not_cross_layers(spark):
    points_df = make_df(
        spark,
        f"{PLACES_SCHEMA}, layer int",
        [(1, 5.0, 5.0, 1), (2, 5.0, 5.0, 2), (3, 5.0, 5.2, 1)],
    )
    assert find_connected_components(
        [1, 2, 3], collect_tuples(spatial.build_proximity_edges(points_df, 30))
    ) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(7).sample(range(-100, 100), 200)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *[(nodes[100], leaf) for leaf in nodes[100:190]] * 2,
    ]
    components_df = with_connected_components(
        make_df(spark, "node int", zip(nodes)), make_df(spark, "a int, b int", edges)
    )
    assert collect_tuples(components_df) == find_connected_components(nodes, edges)
