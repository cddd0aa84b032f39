import random
from collections import Counter

from nodelens.analytics.queries import address_rank, delegation_clusters
from nodelens.operators.graphs import connected_components, page_rank
from tests.compare import assert_same_rows, collect_rows, run_dependent_sql


def reference_connected_components(edges):
    """Map each vertex to the smallest vertex in its connected component."""
    labels = {vertex: vertex for edge in edges for vertex in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_pagerank(edges, iterations):
    """Compute weighted PageRank and return (vertex, score, incoming weight) rows."""
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    vertices = {*out_weights, *in_weights}
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            vertices,
            sum(scores[v] for v in vertices if v not in out_weights) / len(vertices),
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * contribution
            for vertex, contribution in contributions.items()
        }
    return [(vertex, scores[vertex], in_weights[vertex]) for vertex in vertices]


def test_connected_components_with_long_chains_stars_and_self_loops(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((2500, 2000 + n) for n in range(300)),
    ]
    edges += [
        (3000, 3000),
        *((rng.randrange(4000, 4200), rng.randrange(4000, 4200)) for _ in range(120)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_same_rows(
        collect_rows(components_df),
        [
            item
            for item in reference_connected_components(edges).items()
            if item[0] != item[1]
        ],
    )


def test_page_rank_with_sharded_source_vertex(spark):
    edges = [
        *((0, target, target % 3 + 1) for target in range(40)),
        (5, 0, 2),
        (6, 7, 1),
        (41, 41, 1),
        (42, 0, 1),
    ]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight bigint"),
        7,
        edges_per_shard=6,
    )
    assert_same_rows(collect_rows(ranks_df), reference_pagerank(edges, 7))


def test_delegation_clusters(spark, feed_dir):
    edges = run_dependent_sql(
        "typed_authorizations",
        "SELECT DISTINCT lower(from_address), lower(element.address) FROM typed_authorizations "
        "WHERE is_sighting AND from_address || element.address IS NOT NULL",
        feed_dir,
    )
    labels = reference_connected_components(edges)
    cluster_sizes = Counter(labels.values())
    delegate_counts = Counter(labels[delegate] for delegate in {b for _, b in edges})
    expected = [
        (address, label, cluster_sizes[label], delegate_counts[label])
        for address, label in labels.items()
    ]
    assert_same_rows(collect_rows(delegation_clusters(spark, feed_dir)), expected)


def test_address_rank(spark, feed_dir):
    edges = run_dependent_sql(
        "sightings",
        "SELECT from_address, to_address, count(DISTINCT tx_hash) FROM sightings "
        "WHERE from_address || to_address IS NOT NULL GROUP BY ALL",
        feed_dir,
    )
    assert_same_rows(
        collect_rows(address_rank(spark, feed_dir)),
        reference_pagerank(edges, 20) if edges else [],
    )
