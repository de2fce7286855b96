"""Graph tables: propagation against a dense product, scaling, summaries and integrity checks."""

import numpy as np

from basinframe.operators import graph, patches

KEPT = "state string, year int, area string, row int, col int, flood_fraction double"


def _grid_graph(spark):
    # Two areas: a 3 x 3 grid with one gap and a lone patch; node values are made up.
    rows = [("S", 2019, "A", r * 128, c * 128, 0.1 * (r * 3 + c)) for r in range(3) for c in range(3)
            if (r, c) != (1, 2)]
    rows.append(("T", 2020, "B", 0, 0, 0.9))
    nodes = patches.patch_nodes(spark.createDataFrame(rows, KEPT))
    weights = patches.normalized_adjacency(patches.grid_edges(nodes), nodes)
    return nodes, weights


def test_two_hop_propagation_matches_dense_product(spark):
    nodes, weights = _grid_graph(spark)
    feats = nodes.select("node_id", "flood_fraction", (nodes.grid_row * 2.0 - nodes.grid_col).alias("z"))
    got = graph.propagate(weights, feats, ["flood_fraction", "z"], hops=2).toPandas().sort_values("node_id")
    n = nodes.count()
    a = np.zeros((n, n))
    for r in weights.collect():
        a[r.dst, r.src] = r.weight
    x = feats.toPandas().sort_values("node_id")[["flood_fraction", "z"]].to_numpy()
    want = a @ a @ x
    assert np.allclose(got[["flood_fraction", "z"]].to_numpy(), want, atol=1e-12)


def test_standardize_uses_population_std_and_keeps_constants(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 4.0, 5.0)], "id int, a double, c double")
    got = graph.standardize(df, ["a", "c"]).orderBy("id").toPandas()
    a = np.array([1.0, 2.0, 4.0])
    assert np.allclose(got.a, (a - a.mean()) / a.std())
    assert got.c.tolist() == [0.0, 0.0, 0.0]
    assert list(got.columns) == ["id", "a", "c"]


def test_sequence_index_per_state(spark):
    seqs = spark.createDataFrame([("S", 2021), ("S", 2019), ("S", 2019), ("T", 2023)], "state string, year int")
    got = {(r.state, r.year): r.sequence_index for r in graph.sequence_index(seqs).collect()}
    assert got == {("S", 2019): 0, ("S", 2021): 1, ("T", 2023): 0}


def test_summary_counts_edges_without_self_loops(spark):
    nodes, weights = _grid_graph(spark)
    got = {r.state: r for r in graph.graph_summary(nodes, weights, 3).collect()}
    # 8 grid cells with the (1, 2) cell missing: 40 directed 8-neighbour edges minus the 10 touching it.
    assert (got["S"].nodes, got["S"].edges, got["S"].min_node_id, got["S"].max_node_id) == (8, 30, 0, 7)
    assert (got["T"].nodes, got["T"].edges, got["T"].feature_width) == (1, 0, 3)


def test_check_finds_every_kind_of_violation(spark):
    nodes, weights = _grid_graph(spark)
    sound = {r.check: r.violations for r in graph.graph_check(nodes, weights).collect()}
    assert sound == {"dangling_src": 0, "dangling_dst": 0, "duplicate_node_id": 0,
                     "states_without_edges": 1, "nodes_without_self_loop": 0}
    # A made-up broken graph: a repeated node id, an edge to a missing node, no self-loop on node 2.
    bad_nodes = spark.createDataFrame([(0, "S"), (1, "S"), (1, "S"), (2, "S")], "node_id long, state string")
    bad_w = spark.createDataFrame([(0, 0, 1.0), (1, 1, 1.0), (0, 9, 0.5)], "src long, dst long, weight double")
    got = {r.check: r.violations for r in graph.graph_check(bad_nodes, bad_w).collect()}
    assert got == {"dangling_src": 0, "dangling_dst": 1, "duplicate_node_id": 1,
                   "states_without_edges": 0, "nodes_without_self_loop": 1}
