from collections import Counter, defaultdict
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.operators import graphs
from hourlake.operators.graphs import connected_components, page_rank
from hourlake.plans.reports import product_click_rank
from hourlake.reports.users import find_linked_accounts
from tests.support.compare import sorted_column_values, run_sql
from tests.support.rows import lake_row, make_lake_df
from tests.support.session import sample_tables_dir


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("everything_is_large")


def exact_page_rank(
    nodes: list[int], weights: Counter, damping: float = 0.85
) -> dict[int, float]:
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    transitions = np.array(
        [[weights[source, target] for target in nodes] for source in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def test_chains_stars_and_pairs_each_form_one_component(spark, either_join):
    chain = range(8)
    star = [(100, leaf) for leaf in range(101, 120)]
    edges = [*pairwise(chain), *star, (200, 201), (201, 200), (300, 300)]

    components = defaultdict(list)
    for node, label in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        components[label].append(node)

    expected = [list(range(8)), list(range(100, 120)), [200, 201]]
    assert sorted(map(sorted, components.values())) == expected


def test_long_chain_converges_in_few_iterations(spark):
    edges_df = spark.range(2000).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )

    with mock.patch.object(
        graphs, "save_working_copy", wraps=graphs.save_working_copy
    ) as save_spy:
        sizes_df = connected_components(edges_df).groupBy("component").count()

    assert (
        sorted_column_values(sizes_df, "count") == [2001] and save_spy.call_count < 20
    )


def test_only_valid_sessions_of_signed_in_users_link_accounts(spark):
    visits = [
        (5, "a"),
        (3, "a"),
        (3, "b"),
        (9, "b"),
        (1, "A"),
        (1, ""),
        (2, ""),
        (2, None),
    ]
    visits += [(4, None), (-1, "A"), (-1, "b"), (None, "a")]
    lake_df = make_lake_df(
        spark, *(lake_row(user_id=user, session_id=session) for user, session in visits)
    )

    expected = [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 4, 1), (5, 3, 3), (9, 3, 3)]
    assert sorted(find_linked_accounts(lake_df).collect()) == expected


def test_page_rank_matches_exact_solution(spark, either_join):
    # The graph has a cycle with no outgoing edges (a rank sink), a dangling node and an isolated node.
    weights = Counter({(0, 1): 1, (1, 0): 1, (2, 0): 3, (2, 3): 1})
    edges = [(*edge, weight) for edge, weight in weights.items()]

    scores_df = page_rank(
        spark.range(5).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
        damping=0.4,
    )

    expected = exact_page_rank(list(range(5)), weights, damping=0.4)
    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-6)


def test_page_rank_counts_edges_once_and_leaves_spark_conf_unchanged(spark):
    edges_df = spark.createDataFrame(
        [(0, 1, 1)], "source bigint, target bigint, weight bigint"
    )

    with (
        mock.patch.object(
            graphs, "key_totals", wraps=graphs.key_totals
        ) as key_totals_spy,
        mock.patch.object(type(spark.conf), "set") as conf_set_mock,
    ):
        page_rank(spark.range(2).toDF("node"), edges_df, damping=0.1, tolerance=0.01)

    assert (key_totals_spy.call_count, conf_set_mock.call_count) == (1, 0)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_click_rank_matches_page_rank_of_consecutive_clicks(spark, odd_tables, tables):
    data_dir = odd_tables if tables == "odd" else sample_tables_dir("sf0.001")
    clicks = run_sql(
        data_dir,
        """SELECT DISTINCT session_id, action_time_ms, click_product_id FROM user_actions
           WHERE session_id <> '' AND action_time_ms >= 0 AND click_product_id >= 0 ORDER BY ALL""",
    ).fetchall()
    weights = Counter(
        (a[2], b[2]) for a, b in pairwise(clicks) if a[0] == b[0] and a[2] != b[2]
    )
    expected = exact_page_rank(sorted({click[2] for click in clicks}), weights)

    scores_df = product_click_rank(spark, data_dir)

    assert dict(scores_df.collect()) == pytest.approx(expected, abs=1e-6)
