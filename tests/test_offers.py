"""Offers split over ids and pages, on small hand-worked records."""

import random

from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.functions.components import connected_components
from tradelens.operators.offers import match_split_offers

LISTINGS = "url string, id string, title string, supplier string"


def test_chains_of_pages_and_ids_are_one_offer(spark):
    records = [
        ("p5", "a", "t", "s"), ("p4", "a", "t", "s"), ("p4", "b", "t", "s"), ("p3", "b", "t", "s"), ("p3", "b", "t", "s"),
        ("p1", "c", "t", "s"), ("p2", "c", "t", None), ("p2", "", "t", "s"), ("p6", None, "t", "s"), ("p7", "d", "", "s"),
        (D.SITE_BASE, "a", "t", "s"), ("", "b", "t", "s"), ("P3", "x", "t", "s"),
    ]
    found = sorted(map(tuple, match_split_offers(spark.createDataFrame(records, LISTINGS)).collect()))
    assert found == [
        ("P3", "P3", 1, 1), ("p1", "p1", 1, 1), ("p2", "p2", 0, 2),
        ("p3", "p3", 2, 5), ("p4", "p3", 2, 5), ("p5", "p3", 2, 5), ("p6", "p6", 0, 1), ("p7", "p7", 0, 1),
    ]
    assert match_split_offers(spark.createDataFrame([], LISTINGS)).count() == 0


def test_components_of_long_chains_and_large_hubs(spark):
    chain = list(range(1000, 1300))
    random.Random(1).shuffle(chain)
    hub = [(5000, node) for node in range(5001, 9000)] + [(node, 5000) for node in range(9000, 9300)]
    links = [*zip(chain, chain[1:]), *hub, (1, 2), (2, 1), (7, 7), (9299, 4000)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = {node: 1000 for node in chain if node != 1000} | {node: 4000 for node in range(5000, 9300)} | {2: 1}
    assert found == expected
