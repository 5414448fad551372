from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shopgauge.functions.components import connected_components
from shopgauge.operators.identity import stitch_user_identities
from tests.support import assert_same_rows, create_dataframe


def test_connected_components_of_long_chain_star_and_pairs(spark):
    nodes = random.Random(3).sample(range(-(2**62), 2**62, 2**40), 1600)
    chain = nodes[:1000]
    star = nodes[1000:1500]
    pair_nodes = nodes[1500:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], node) for node in star),
        *pairs,
        *pairs,
    ]
    edges += [(1, 1), (2, None)]

    labels = connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
    nodes_by_component = defaultdict(list)
    for node, component in labels.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_identity_stitching_handles_skewed_visitor_id(spark):
    events = spark.range(90_000).selectExpr(
        "id AS event_id",
        "if(id < 60000, id, NULL) AS user_id",
        "if(id % 3 = 0, 'kiosk', string(id)) AS visitor_id",
    )
    groups = stitch_user_identities(events).groupBy("group_users")
    actual = groups.agg(F.count("*"), F.min("group_id"), F.max("anonymous_events"))
    assert_same_rows(actual, [(20_000, 20_000, 0, 10_000), (1, 40_000, 1, 0)])
