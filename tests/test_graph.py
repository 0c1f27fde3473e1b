import random
from itertools import pairwise

from pyarrow.dataset import dataset

from cellwatch.operators import graph
from tests.support import make_df, in_order, collect_sorted_rows


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(150), 150)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(200, 300)), (7000, 7000)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = graph.connected_components(
        make_df(spark, "one int, other int", edges)
    )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(components_df) == in_order(expected)


def test_aggregate_descendants_handles_long_paths_and_cycles(spark):
    rng = random.Random(2)
    parents = {node: node + 1 for node in range(40)} | {
        40: 28,
        50: 50,
        51: None,
        60: 61,
        61: 60,
    }
    parents |= {node: rng.randrange(100, 170) for node in range(100, 160)}
    parents |= dict(zip(range(200, 230), rng.sample(range(200, 230), 30)))
    parents |= {53: 50, 70: 71, 71: 70}
    start_nodes = [0, 30, 50, 51, 52, 53, 60, *range(100, 230, 2)]

    expected = {}
    for start in start_nodes:
        visited = [start]
        while (
            parent := parents.get(visited[-1])
        ) is not None and parent not in visited:
            count, total, max_hops = expected.get(parent, (0, 0, 0))
            expected[parent] = count + 1, total + start, max(max_hops, len(visited))
            visited.append(parent)

    totals_df = graph.aggregate_descendants(
        make_df(
            spark,
            "id int, count int, total int",
            [(start, 1, start) for start in start_nodes],
        ),
        make_df(spark, "id int, parent int", parents.items()),
    )
    assert collect_sorted_rows(totals_df) == in_order(
        (node, *totals) for node, totals in expected.items()
    )


def test_intermediate_tables_are_bounded_by_node_count_on_long_chain_and_cycle(
    spark, written
):
    chain_length, cycle_length = 100_000, 500
    parents_df = spark.range(chain_length + cycle_length).selectExpr(
        "id",
        f"IF(id < {chain_length}, nullif(id + 1, {chain_length}), {chain_length} + (id + 1) % {cycle_length}) AS parent",
    )
    totals_df = graph.aggregate_descendants(
        parents_df.selectExpr("id", "1 AS below"), parents_df
    )

    expected_count_expr = f"IF(node < {chain_length}, node, {cycle_length - 1})"
    assert (
        totals_df.filter(f"below = {expected_count_expr} AND max_hops = below").count()
        == chain_length + cycle_length - 1
    )
    assert (
        max(dataset(path).count_rows() for _, path in written)
        <= chain_length + cycle_length
    )
