"""Tests for the generic operators against brute-force reference results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_tuples
from tripkit.operators import boxes, draws, kmeans, pagerank, percentiles
from tripkit.operators.components import connected_components
from tripkit.operators.regression import fit_least_squares
from tripkit.operators.voting import VotingContext, predict_by_vote
from tripkit.schemas import BOX


@pytest.mark.parametrize("shared_edges", [True, False])
def test_box_index_counts_match_brute_force(
    spark, monkeypatch, shared_edges, either_join
):
    if not shared_edges:
        monkeypatch.setattr(boxes, "MAX_SHARED_BOXES", 0)
    rng = random.Random(1)
    values = [0.0, -0.0, 1e-9, 600.0, -1e300, 1e300] + [
        rng.gauss(0, scale) for scale in (0.01, 1, 90) * 12
    ]
    points = [
        (rng.choice(values), rng.choice(values), rng.choice([1, None]), 2)
        for _ in range(900)
    ]
    points += [(math.nan, 0.0, 1, 1), (math.inf, 0.0, 1, 1), (None, 0.0, 1, 1)]
    bounds = [tuple(rng.choices(values, k=4)) for _ in range(400)] + [
        (-0.0, 0.0, 0.0, -0.0)
    ] * 2

    expected = Counter()
    for box in set(bounds):
        for latitude, longitude, day, weight in points:
            if (
                latitude is not None
                and box[0] <= latitude <= box[1]
                and box[2] <= longitude <= box[3]
            ):
                expected[*box, day] += weight
    index = boxes.BoxIndex(make_dataframe(spark, BOX, bounds))
    counts_df = index.count(
        make_dataframe(
            spark, "latitude double, longitude double, day int, weight int", points
        ),
        by="day",
    )
    assert_same_rows(counts_df, [(*key, total) for key, total in expected.items()])


@pytest.mark.parametrize("tasks", [1, 40], ids=["together", "scattered"])
def test_connected_components_handles_long_chains(spark, tasks):
    node_ids = random.Random(2).sample(range(-(10**12), 10**12), 1300)
    chain = node_ids[:1000]
    star = node_ids[1000:1200]
    pairs = list(zip(node_ids[1200::2], node_ids[1201::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    nodes_by_component = defaultdict(set)
    for node, component in to_tuples(
        connected_components(
            make_dataframe(spark, "a long, b long", edges).repartition(tasks)
        )
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        map(frozenset, [chain, star, *pairs])
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def exact_pagerank(edges: list[tuple]) -> dict:
    """Compute the random walk's stationary distribution by solving its balance equations."""
    node_indices = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    adjacency = np.zeros((len(node_indices), len(node_indices)))
    for source, target, weight in edges:
        adjacency[node_indices[target], node_indices[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_indices)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_indices,
            np.linalg.solve(
                coefficients, np.full(len(node_indices), 0.15 / len(node_indices))
            ),
        )
    )


@pytest.mark.parametrize(
    "extrapolated_cycles",
    [pagerank.EXTRAPOLATED_CYCLES, 0],
    ids=["extrapolated", "plain"],
)
def test_pagerank_converges_within_tolerance(spark, monkeypatch, extrapolated_cycles):
    monkeypatch.setattr(pagerank, "EXTRAPOLATED_CYCLES", extrapolated_cycles)
    ring = [(node, (node + 1) % 30, 1) for node in range(30)]
    edges = [
        *ring,
        *((100 + leaf, 0, leaf) for leaf in range(1, 9)),
        (5, 200, 3),
        (300, 301, 1),
        (301, 300, 1),
    ]
    scores_df = pagerank.pagerank(
        make_dataframe(spark, "source long, target long, weight long", edges),
        tolerance=0.01,
    )
    assert dict(to_tuples(scores_df)) == pytest.approx(exact_pagerank(edges), rel=0.01)


def test_percentiles_are_exact_after_several_refinements(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(percentiles, "EVEN_BINS", 16)
    rng = random.Random(3)
    groups = {
        "narrow": [5 + rng.random() * 1e-6 for _ in range(1500)] + [20_000.0],
        "tied": [rng.choice([-1.5, 0.0, 0.0, 2.0]) for _ in range(400)],
        "pair": [1.0, 3.0],
        None: [7.0],
    }
    df = make_dataframe(
        spark,
        "name string, km double",
        [(name, km) for name, values in groups.items() for km in values],
    )
    expected = []
    for name, distances in groups.items():
        percentile_values = [
            sorted(distances)[math.ceil(percent * len(distances) / 100) - 1]
            for percent in (1, 50, 100)
        ]
        expected.append(
            (
                name,
                len(distances),
                sum(distances) / len(distances),
                max(distances),
                *percentile_values,
            )
        )
    summary = to_tuples(percentiles.exact_summary(df, "name", "km", [1, 50, 100]))
    assert_same_rows(summary, expected)
    assert {row[4:] for row in summary} == {row[4:] for row in expected}


def test_kmeans_clusters_group_too_large_for_one_task(spark, monkeypatch, either_join):
    monkeypatch.setattr(kmeans, "CHUNK_POINTS", 100)
    monkeypatch.setattr(kmeans, "SUMMARY_POINTS", 10)
    rng = random.Random(4)
    blobs = [(0, 0), (50, 0), (0, 900)]
    points = [
        ("hot", blob, x + rng.random(), y + rng.random())
        for blob, (x, y) in enumerate(blobs)
        for _ in range(700)
    ]
    points += [
        ("two spots", position, float(position), 0.0) for position in (0, 0, 0, 1)
    ]
    points_df = make_dataframe(
        spark, "name string, blob int, x double, y double", points
    )
    clustered_pdf = kmeans.cluster_groups(
        points_df, ["name"], ["x", "y"], k=3
    ).toPandas()

    assert len(clustered_pdf) == len(points)
    assert (clustered_pdf.groupby(["name", "blob"]).cluster_no.nunique() == 1).all()
    assert clustered_pdf.groupby("name").cluster_no.agg(set).to_dict() == {
        "hot": {0, 1, 2},
        "two spots": {0, 1},
    }
    offsets = clustered_pdf[["x", "y"]] - clustered_pdf.groupby(["name", "cluster_no"])[
        ["x", "y"]
    ].transform("mean")
    assert np.allclose(clustered_pdf.distance, np.linalg.norm(offsets, axis=1))


def test_kmeans_separates_adjacent_floats(spark):
    xs = [6370.1, math.nextafter(6370.1, 7000), 6370.7, math.nextafter(6370.7, 7000)]
    points = [
        ("group", x)
        for num_copies, x in zip((3, 7, 11, 13), xs)
        for _ in range(num_copies)
    ]
    clustered_df = kmeans.cluster_groups(
        make_dataframe(spark, "name string, x double", points), ["name"], ["x"], k=8
    )
    assert_same_rows(
        clustered_df.distinct(),
        [("group", x, cluster_no, 0.0) for cluster_no, x in enumerate(xs)],
    )


def test_kmeans_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    monkeypatch.setattr(kmeans, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="still moving"):
        kmeans.cluster_groups(
            make_dataframe(spark, "name string, x double", [("a", 1.0), ("a", 2.0)]),
            ["name"],
            ["x"],
            k=2,
        )


def test_weighted_sampling_is_independent_of_partitioning(spark, monkeypatch, request):
    values = [("f", f"value {i}", 1) for i in range(3000)] + [("f", "heavy", 6000)]

    def draw_samples(rows):
        sampler = draws.WeightedSampler(
            make_dataframe(spark, "field string, value string, weight long", rows),
            ["f", "absent"],
        )
        return sorted(to_tuples(sampler.draw(spark.range(3000), "id", seed=1)))

    baseline = draw_samples(values)
    request.getfixturevalue("without_broadcast")
    monkeypatch.setattr(draws, "BUCKETS_PER_TASK", 1)
    monkeypatch.setattr(draws, "PAGES_PER_ROW", 7)
    assert draw_samples(values[::-1]) == baseline
    assert [row[0] for row in baseline] == list(range(3000))
    assert sum(row[1:] == ("heavy", None) for row in baseline) == pytest.approx(
        2000, abs=120
    )


def test_least_squares_fits_plane_and_handles_degenerate_inputs(spark):
    schema = "u double, v double, y double"
    plane = [
        (float(u), float(v), 1 + 2.0 * u - 3.0 * v) for u in range(4) for v in range(3)
    ]
    assert_same_rows(
        fit_least_squares(make_dataframe(spark, schema, plane), "y", ["u", "v"]),
        [(1.0, 2.0, -3.0, 1.0, 12)],
    )
    constant_target = [(u, v, 4.0) for u, v, _ in plane]
    assert_same_rows(
        fit_least_squares(
            make_dataframe(spark, schema, constant_target), "y", ["u", "v"]
        ),
        [(4.0, 0.0, 0.0, None, 12)],
    )
    collinear = [(u, 2 * u, y) for u, _, y in plane]
    assert_same_rows(
        fit_least_squares(make_dataframe(spark, schema, collinear), "y", ["u", "v"]),
        [(None, None, None, None, 12)],
    )


def test_voting_falls_back_to_broader_contexts(spark, either_join):
    schema = "town string, street string, label string"
    training = (
        [("A", "1", "x")] * 2
        + [("A", "2", "z"), ("A", None, "w"), ("A", None, "w")]
        + [("A", "3", "y")] * 3
    )
    training += [("B", "1", "q"), ("B", "2", "p")] + [("C", "1", "most")] * 4
    expected = [
        ("A", "1", "x"),
        ("A", "2", "y"),
        ("A", None, "w"),
        ("B", "9", "p"),
        ("new", "1", "most"),
        (None, None, "most"),
    ]
    contexts = [VotingContext(["town", "street"], min_votes=2), VotingContext(["town"])]
    unlabeled_df = make_dataframe(spark, schema, expected).drop("label")
    assert_same_rows(
        predict_by_vote(
            make_dataframe(spark, schema, training),
            unlabeled_df,
            "label",
            contexts,
            "guess",
        ),
        expected,
    )
