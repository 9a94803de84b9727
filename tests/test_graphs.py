"""Test chains, graphs and ranking on cases missing from the sample data and against brute force."""

from datetime import date, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import duck
from tests.records import collect_by_key, collect_values, stay
from wardbook.analyses import journeys
from wardbook.common import graph, ranking
from wardbook.common.frames import create_small_df
from wardbook.plans import analyses, sql
from wardbook.schema import LONG, TEXT, struct


def test_readmission_chains_have_no_depth_limit(staging_of):
    days = [date(1950, 1, 1) + timedelta(30 * i) for i in range(1_000)]
    stays = [stay(str(i), day, day) for i, day in enumerate(days)]
    stays.append(stay("too late", days[-1] + timedelta(31)))
    chains_df = journeys.readmission_chains(staging_of(admissions=stays[::-1]))
    expected = {str(i): ("0", i) for i in range(1_000)}
    actual = collect_by_key(chains_df, "admission_id", "index_admission_id", "depth")
    assert actual == expected | {"too late": ("too late", 0)}


def test_connected_components_of_long_path_star_and_isolated_node(spark, as_if_large):
    path = Random(4).sample(range(300), 300)
    star = range(300, 400)
    edges = [*pairwise(path), *((300, leaf) for leaf in star), (400, 400)]
    components_df = graph.connected_components(
        spark.range(401).toDF("node"),
        create_small_df(spark, edges, struct(source=LONG, target=LONG)),
    )
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    actual = sorted(collect_values(stats_df.drop("component")))
    assert actual == [(0, 299, 300), (300, 399, 100), (400, 400, 1)]


def assert_hubs_match_exact_page_rank(spark, data_dir):
    ids = [row["hospital_id"] for row in duck.run_sql(data_dir, "FROM hospitals")]
    n_nodes = len(ids)
    transfers = np.zeros((n_nodes, n_nodes))
    for pair in duck.run_sql(data_dir, sql.build_statement("transfer_pairs")):
        transfers[ids.index(pair["receiver"]), ids.index(pair["sender"])] = pair[
            "transfers"
        ]
    out_degree = transfers.sum(axis=0)
    in_degree = transfers.sum(axis=1)
    transition_matrix = np.where(
        out_degree > 0, transfers / np.maximum(out_degree, 1), 1 / n_nodes
    )
    scores = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition_matrix, np.full(n_nodes, 0.15 / n_nodes)
    )

    hubs_df = analyses.transfer_hub_rank(spark, data_dir)
    assert collect_by_key(
        hubs_df, "hospital_id", "transfers_in", "transfers_out", "hub_score"
    ) == {
        hospital_id: (in_degree[i], out_degree[i], pytest.approx(scores[i], rel=0.001))
        for i, hospital_id in enumerate(ids)
    }


def test_hub_scores_match_page_rank_on_sample_data(spark, sample_dir):
    assert_hubs_match_exact_page_rank(spark, sample_dir)


def test_hub_scores_match_page_rank_with_relay_nodes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("wardbook.analyses.transfers.MAX_DIRECT_SIDE", 1)
    assert_hubs_match_exact_page_rank(spark, awkward_dir)


def test_ranks_for_skewed_groups_match_brute_force(spark, as_if_large):
    rng = Random(6)
    rows = [
        (n, rng.choice(["hot", "hot", "cold", None]), rng.randrange(9))
        for n in range(300)
    ]
    df = create_small_df(spark, rows, struct(id=LONG, team=TEXT, points=LONG))
    ranked_df = ranking.rank_descending(df, ["team"], "points", "rank", crowded=True)
    assert collect_by_key(ranked_df, "id", "rank") == {
        key: 1
        + sum(
            other_team == team and other_points > points
            for _, other_team, other_points in rows
        )
        for key, team, points in rows
    }


@pytest.mark.parametrize("size", [0, 1, 10, 11, 500])
def test_top_decile_threshold_matches_brute_force(spark, size):
    rng = Random(size)
    values = [
        rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(18))
        for _ in range(size)
    ]
    df = create_small_df(
        spark, [(value,) for value in [None, *values]], struct(value=LONG)
    )
    top_decile = [
        value for value in values if sum(other > value for other in values) < size / 10
    ]
    assert ranking.top_share_threshold(df, F.col("value"), one_in=10) == min(
        top_decile, default=None
    )
