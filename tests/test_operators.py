"""Compare skew-resistant operators with pure Python, with and without hot-key handling."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, desc, sort_array

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    expected_clusters,
    create_df,
    create_session_with_conf,
)
from tillhouse.operators import ordered
from tillhouse.operators.components import connected_components, build_star_edges
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.similarity import Rule, find_similar_groups

SKEWED_KEYS = [None, None, None, "hot", "hot", "hot", *"abcdefgh"]


@pytest.fixture(params=["small", "crowded", "too many crowded keys to list"])
def session(request, spark, monkeypatch):
    if request.param.startswith("too many"):
        monkeypatch.setattr(ordered, "MAX_LISTED_KEYS", 1)
    return (
        spark
        if request.param == "small"
        else create_session_with_conf(spark, LARGE_DATA_CONF)
    )


def test_running_aggregates(session, spark):
    rng = random.Random(1)
    data = [
        (rng.choice(SKEWED_KEYS), position, rng.choice([None, None, None, 1, 5]))
        for position in range(50)
    ]
    df = create_df(session, "k string, at int, v int", data)
    groups = ordered.OrderedGroups(df, ["k"])
    assert groups.any_crowded == (session is not spark)

    df = groups.with_previous(df, "previous", col("v"), ["at"])
    df = groups.with_sum_before(df, "later", col("v"), [desc("at")])
    expected = []
    for key, position, value in data:
        preceding_values = [None] + [
            v for k, p, v in data if k == key and p < position and v
        ]
        following_sum = sum(v or 0 for k, p, v in data if k == key and p > position)
        expected.append((key, position, value, preceding_values[-1], following_sum))
    assert_same_rows(df, expected)


def test_ranks_and_medians(session):
    rng = random.Random(2)
    data = [(rng.choice(SKEWED_KEYS), float(rng.randrange(9))) for _ in range(70)]
    values_by_key = {key: [v for k, v in data if k == key] for key, _ in data}
    df = create_df(session, "k string, v double", data)
    assert_same_rows(
        ordered.with_rank(df, ["k"], "v", "rank"),
        [
            (key, v, 1 + sum(other > v for other in values_by_key[key]))
            for key, v in data
        ],
    )
    assert_same_rows(
        ordered.exact_median(df, ["k"], "v"),
        [(key, statistics.median(group)) for key, group in values_by_key.items()],
    )


def test_as_of_join(session):
    rng = random.Random(3)
    times = [None, *range(12)]
    events = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), event_id) for event_id in range(60)
    ]
    states = [
        (rng.choice(SKEWED_KEYS), rng.choice(times), rng.choice([None, 1, 2]))
        for _ in range(40)
    ]

    def get_state_as_of(key, time):
        candidates = [
            (t, s or 0) for k, t, s in states if None not in (k, t, time) and k == key
        ]
        return (
            max([state for state in candidates if state[0] <= time], default=(0, 0))[1]
            or None
        )

    joined = ordered.as_of_join(
        create_df(session, "k string, t int, id int", events),
        create_df(session, "k string, t int, s int", states),
        ["k"],
        "t",
        "s",
    )
    assert_same_rows(
        joined, [(*event, get_state_as_of(*event[:2])) for event in events]
    )


@pytest.mark.parametrize("shape", ["sorted chain", "shuffled chain", "hub and scraps"])
def test_connected_components(spark, shape):
    rng = random.Random(4)
    ids = list(range(-5, 60))
    if shape != "sorted chain":
        rng.shuffle(ids)
    groups = [ids[i : i + 2] for i in range(len(ids))]
    if shape == "hub and scraps":
        groups = [ids[:20], *[rng.choices(ids, k=2) for _ in range(30)]]
    members = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]

    edges = build_star_edges(create_df(spark, "g int, id long", members), ["g"], "id")
    expected = [
        (node, root) for node, root in expected_clusters(groups).items() if node != root
    ]
    assert_same_rows(connected_components(edges), expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_count_large_baskets_exactly(spark, min_baskets):
    rng = random.Random(5)
    sizes = [40, 35, 35, 20, 9, 6, 5] + rng.choices([1, 2, 3, 4], k=60)
    baskets = [sorted(rng.sample(range(40), size)) for size in sizes]
    basket_items = [
        (f"b{basket_id}", item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))

    pairs = frequent_pairs(
        create_df(spark, "basket string, item long", basket_items), min_baskets, 4
    )
    assert_same_rows(
        pairs, [(*pair, n) for pair, n in pair_counts.items() if n >= min_baskets]
    )


def test_similar_groups_contain_exactly_the_pairs_matching_a_rule(spark):
    rng = random.Random(6)

    def random_word():
        return rng.choice(
            [None, *["".join(rng.choices("abé", k=rng.randint(3, 5)))] * 9]
        )

    def is_similar(left, right):
        def get_deletion_variants(text):
            return (
                {text[:i] + text[i + 1 :] for i in range(len(text) + 1)}
                if text
                else set()
            )

        return bool(get_deletion_variants(left) & get_deletion_variants(right))

    records = list(
        {(rng.randrange(70), random_word(), random_word()) for _ in range(90)}
    )
    rules = {
        "x": Rule(same=("x",), near=("y",)),
        "xy": Rule(near=("x", "y")),
        "y": Rule(("y",)),
    }
    expected = set()
    for (id1, x1, y1), (id2, x2, y2) in combinations(records, 2):
        rule_matches = {"x": x1 and x1 == x2, "xy": is_similar(x1, x2), "y": y1 == y2}
        if id1 != id2 and is_similar(y1, y2):
            expected |= {
                (rule, *sorted([id1, id2])) for rule in rules if rule_matches[rule]
            }

    groups = find_similar_groups(
        create_df(spark, "id int, x string, y string", records), "id", rules
    )
    blocks = (
        groups.groupBy("rule", "block").agg(sort_array(collect_list("id"))).collect()
    )
    assert {
        (rule, *pair) for rule, _, ids in blocks for pair in combinations(ids, 2)
    } == expected
