"""Compare the address graph jobs with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import NO_BROADCAST
from tests.shops import timestamp_at, make_order, record, write_shop
from tillhouse.operators.graph import nearest_sources
from tillhouse.plans.fraud.network import (
    fraud_link_distance,
    fraud_risk_propagation,
    shared_address_rings,
)
from tillhouse.sources.folders import Folder, work_folder


class Town:
    """A customer-address test graph.

    Contains a long chain with shuffled IDs, a high-degree address, a high-degree customer,
    a random subgraph and some isolated customers.
    """

    def __init__(self, folder):
        rng = random.Random(5)
        ids = [str(number) for number in rng.sample(range(1000), 260)]
        chain_ids = ids[:150]
        hub_ids = ids[150:190]
        random_ids = ids[190:250]
        isolated_ids = ids[250:]
        self.uses = {
            (customer, f"chain {i + offset}")
            for i, customer in enumerate(chain_ids)
            for offset in (0, 1)
        }
        self.uses |= {(customer, "depot") for customer in hub_ids}
        self.uses |= {(hub_ids[0], f"flat {number}") for number in range(30)}
        self.uses |= {
            (customer, f"flat {rng.randrange(28, 90)}") for customer in random_ids * 2
        }
        self.uses |= {(customer, f"hut {customer}") for customer in isolated_ids}
        self.confirmed = {
            chain_ids[0],
            chain_ids[20],
            chain_ids[60],
            hub_ids[5],
            hub_ids[6],
            isolated_ids[0],
        }
        self.customers = sorted(ids)

        # Unregistered customers and unresolved addresses must not create edges.
        invalid_pairs = [("guest", "depot"), ("guest", "chain 3"), (None, "depot")]
        invalid_pairs += [
            (customer, address)
            for customer in isolated_ids
            for address in ("not found", "not asked", None)
        ]
        pairs = [*self.uses, *self.uses, *invalid_pairs]
        orders = [
            make_order(f"by {customer}", customer_id=customer, shipping_address=address)
            for customer, address in pairs
        ]
        verdicts = [
            (customer, True) for customer in (*self.confirmed, "guest", isolated_ids[1])
        ]
        verdicts += [(isolated_ids[1], False), (chain_ids[0], None)]
        self.shop = write_shop(
            folder,
            bronze_orders=[record(order) for order in orders],
            customer_profiles=[
                {"customer_id": customer} for customer in (*ids, "idle")
            ],
            geocoder_replies=[
                *{(address, "A, 1, B") for _, address in self.uses},
                ("not found", None),
            ],
            fraud_reviews=[
                (i, f"by {customer}", timestamp_at(), verdict)
                for i, (customer, verdict) in enumerate(verdicts)
            ],
        )

    def distances_from(self, start: str) -> dict[str, int]:
        distances, frontier = {}, {start}
        while frontier:
            distances |= dict.fromkeys(frontier, len(set(distances.values())))
            addresses = {
                address for customer, address in self.uses if customer in frontier
            }
            frontier = {
                customer for customer, address in self.uses if address in addresses
            } - distances.keys()
        return distances


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> Town:
    return Town(tmp_path_factory.mktemp("town"))


JOIN_STRATEGIES = pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"]
)


@JOIN_STRATEGIES
def test_rings_match_connected_components(settings, side_by_side, session_with, town):
    expected = {}
    for customer in town.customers:
        if customer not in expected:
            members = town.distances_from(customer)
            addresses = {address for member, address in town.uses if member in members}
            expected |= {
                member: (member, min(members), len(members), len(addresses))
                for member in members
            }

    def check(settings):
        assert sorted(
            shared_address_rings(session_with(settings), town.shop).collect()
        ) == sorted(expected.values())

    side_by_side(check)


@JOIN_STRATEGIES
def test_link_distance_matches_shortest_paths(
    settings, side_by_side, session_with, town
):
    candidates = defaultdict(list)
    for source in town.confirmed:
        for customer, distance in town.distances_from(source).items():
            candidates[customer].append((customer, distance, source))

    def check(settings):
        distances_df = fraud_link_distance(session_with(settings), town.shop)
        assert sorted(distances_df.collect()) == sorted(map(min, candidates.values()))

    side_by_side(check)


@JOIN_STRATEGIES
def test_risk_propagation_matches_linear_system_solution(
    settings, side_by_side, session_with, town
):
    addresses = sorted({address for _, address in town.uses})
    incidence = np.array(
        [
            [(customer, address) in town.uses for address in addresses]
            for customer in town.customers
        ],
        float,
    )
    transition_matrix = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    confirmed = [customer in town.confirmed for customer in town.customers]
    expected = np.linalg.solve(
        np.eye(len(incidence)) - transition_matrix / 2, np.where(confirmed, 0.5, 0.005)
    )

    def check(settings):
        rows = sorted(
            fraud_risk_propagation(session_with(settings), town.shop).collect()
        )
        assert [(row.customer_id, row.is_confirmed) for row in rows] == list(
            zip(town.customers, confirmed)
        )
        np.testing.assert_allclose(
            [row.risk for row in rows], expected, rtol=0, atol=1e-9
        )

    side_by_side(check)


def test_nearest_sources_fully_traverses_chains_of_different_lengths(spark):
    chain_lengths = {"long": 24, "short": 14}
    nodes = [(name, i) for name, length in chain_lengths.items() for i in range(length)]
    edges = [
        (f"{name} {i}", f"{name} {i + offset}")
        for name, i in nodes
        for offset in (0, 1)
    ]
    folder = work_folder(spark)
    edges_df = folder.stage(
        spark.createDataFrame(edges, "customer_id string, address string").coalesce(1)
    )
    sources_df = (
        edges_df.filter("customer_id LIKE '% 0'").select("customer_id").distinct()
    )

    result_df = nearest_sources(edges_df, sources_df, folder)

    assert sorted(result_df.collect()) == sorted(
        (f"{name} {i}", i, f"{name} 0") for name, i in nodes
    )


def test_nearest_sources_broadcasts_small_frontiers_but_not_edges(session_with, capsys):
    class ExplainingFolder(Folder):
        def stage(self, df):
            df.explain()
            return super().stage(df)

    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    folder = ExplainingFolder(spark, work_folder(spark).path)
    edges = [(str(i), f"flat {i + offset}") for i in range(4) for offset in (0, 1)]
    edges_df = folder.stage(
        spark.createDataFrame(edges, "customer_id string, address string").coalesce(1)
    )

    result_df = nearest_sources(edges_df, edges_df.filter("address = 'flat 0'"), folder)

    assert sorted(result_df.collect()) == [(str(i), i, "0") for i in range(4)]
    plans = capsys.readouterr().out
    assert "BuildRight" in plans and "BuildLeft" not in plans
