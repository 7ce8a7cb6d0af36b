"""Test generic operators against brute-force results, covering the code paths for large and skewed data."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import check_key, find_orphan_rows
from tallyhouse.operators.duplicates import summarize_duplicates, number_duplicates
from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.operators.membership import KeySets
from tallyhouse.operators.quantiles import Distribution
from tallyhouse.operators.ranking import add_running_totals
from tallyhouse.operators.similarity import find_pairs_by_deletion, find_similar_pairs
from tallyhouse.operators.votes import mode_by_key
from tests.support import rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id END AS key"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(4000).selectExpr("id DIV 2 AS key", "id AS label")
    assert rows(skew_aware_join(skewed, lookup_df, ["key"], "id", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_balances_hot_and_null_keys_across_partitions(spark, skewed):
    joined_df = skew_aware_join(
        skewed, spark.range(6000).toDF("key"), ["key"], "id", "left"
    )
    partition_sizes = Counter(
        partition for (partition,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert (
        max(partition_sizes.values()) < 1.25 * 6000 / len(partition_sizes)
        and len(partition_sizes) == 4
    )


def test_join_side_size_is_measured_in_bytes_not_rows(spark):
    assert JoinSide(spark.range(1000)).is_small
    assert not JoinSide(
        spark.range(100).selectExpr("repeat('x', 1000000) AS text")
    ).is_small


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    records = [
        ("a", "y"),
        ("a", "x"),
        ("a", None),
        ("a", None),
        ("b", "z"),
        ("b", "z"),
        ("b", "Z"),
    ]
    records += [("c", None), (None, "x")]
    assert rows(
        mode_by_key(spark.createDataFrame(records, ["key", "name"]), "key", "name")
    ) == [("a", "x"), ("b", "z")]


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    records = sorted(
        (rng.choice("aaaabc"), position, rng.randint(-9, 9)) for position in range(500)
    )
    totals = Counter()
    expected = []
    for group, position, amount in records:
        totals[group] += amount
        expected.append((group, position, amount, totals[group]))
    df = spark.createDataFrame(records, ["group", "place", "amount"])
    assert (
        rows(add_running_totals(df, ["place"], ["group"], so_far=F.col("amount")))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_are_exact(spark):
    def interpolate_quantile(values, fraction):
        position = fraction * (len(values) - 1)
        low = values[int(position)]
        high = values[min(int(position) + 1, len(values) - 1)]
        return low + (high - low) * (position % 1)

    rng = random.Random(2)
    groups = {
        "wide": [
            Decimal(rng.randint(-(10**6), 10**6)).scaleb(rng.randint(-6, 7))
            for _ in range(1500)
        ],
        "narrow": [1000 + Decimal(rng.randint(0, 300)).scaleb(-6) for _ in range(400)],
        "hot": [Decimal(5)] * 999 + [Decimal(0), Decimal(10**13)],
        "two": [Decimal(-1), Decimal("0.000001")],
        "one": [Decimal(3)],
    }
    fractions = {
        "least": Decimal(0),
        "median": Decimal("0.5"),
        "high": Decimal("0.999"),
        "most": Decimal(1),
    }
    records = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ] + [("none", None)]
    distribution = Distribution(
        spark.createDataFrame(records, "name string, value decimal(20,6)"),
        "value",
        ["name"],
    )
    assert rows(distribution.quantiles(**fractions)) == sorted(
        (
            name,
            len(values),
            *(
                interpolate_quantile(sorted(values), fraction)
                for fraction in fractions.values()
            ),
        )
        for name, values in groups.items()
    )


def test_ties_share_a_rank_and_quantile_of_empty_input_is_none(spark):
    df = spark.createDataFrame([(value,) for value in (1, 5, 7, 7, 9)], "value int")
    assert rows(Distribution(df, "value").ranks_above(F.lit(1))) == [
        (5, 4),
        (7, 2),
        (9, 1),
    ]
    assert (
        Distribution(df.filter("value > 9"), "value").quantile(Decimal("0.5")) is None
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicates_are_numbered_by_id_in_small_and_large_groups(spark):
    rng = random.Random(3)
    values = (
        ["hot"] * 300
        + [None] * 60
        + [""] * 2
        + [str(rng.randrange(150)) for _ in range(200)]
    )
    records = sorted(zip(rng.sample(range(-(2**40), 2**40), len(values)), values))
    occurrences, expected = Counter(), []
    for row_id, value in records:
        occurrences[value] += 1
        if values.count(value) > 1:
            expected.append((row_id, occurrences[value]))
    assert (
        rows(
            number_duplicates(
                spark.createDataFrame(records, ["id", "text"]),
                "id",
                ["text"],
                large_set=50,
            )
        )
        == expected
    )


def test_duplicate_summary_counts_all_group_members(spark):
    df = spark.createDataFrame(
        [("1", "x"), ("1", "x"), ("2", None), ("2", "")], ["a", "b"]
    )
    assert rows(summarize_duplicates(df, ["a", "b"])) == [(4, 1, 2, 1, 50.0)]


def test_key_check_counts_nulls_and_duplicates_separately(spark):
    df = spark.createDataFrame(
        [(1, "a")] * 3 + [(1, None)] * 2 + [(2, "")], ["number", "part"]
    )
    assert rows(check_key(df, ["number", "part"])) == [(6, 2, 1, 2, False)]
    assert rows(check_key(df.select("number").distinct(), ["number"])) == [
        (2, 0, 0, 0, True)
    ]


def test_null_keys_are_not_orphans(spark):
    child_df = spark.createDataFrame(
        [(1, 0, 5), (2, None, 0), (3, 9, 9), (4, None, None)], ["id", "near", "far"]
    )
    parents = {"near": spark.range(2), "far": spark.range(5, 7)}
    assert rows(find_orphan_rows(child_df, "id", parents)) == [
        (2, "far", "0"),
        (3, "far", "9"),
        (3, "near", "9"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    nodes = [f"{number}é" for number in rng.sample(range(10**6), 1500)]
    edges = [
        *itertools.pairwise(nodes[:400]),
        *itertools.pairwise(sorted(nodes[400:700])),
    ]
    edges += [(nodes[700], node) for node in nodes[700:1000]]
    edges += [tuple(rng.choices(nodes[1000:], k=2)) for _ in range(300)]
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        rows(connected_components(spark.createDataFrame([*edges, (nodes[0], None)])))
        == expected
    )


def edits(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        previous_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    previous_costs[j] + (char_a != char_b),
                    previous_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_pairs_for_hot_deletion_variant_are_distributed_across_partitions(spark):
    names = [
        ("x", f"firm {a}{b}") for a, b in itertools.product("ABCDEFGHIJKLMNO", repeat=2)
    ]
    pairs_df = find_pairs_by_deletion(
        spark.createDataFrame(names, ["group", "text"]), block_size=4
    )
    counts_df = pairs_df.groupBy("key", F.spark_partition_id()).count()
    hot_key_stats = (
        counts_df.groupBy("key")
        .agg(F.sum("count").alias("pairs"), F.max("count"))
        .orderBy(F.desc("pairs"))
        .first()
    )
    assert (
        hot_key_stats.pairs == len(names) * (len(names) - 1) // 2
        and hot_key_stats[2] < hot_key_stats.pairs / 3
    )


@pytest.mark.parametrize("crowd", [0, 4, 1000])
def test_similar_pairs_match_brute_force_within_edit_distance_two(spark, crowd):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("abc", k=rng.randint(1, 9))) + rng.choice(["", "ltd"])
        for _ in range(350)
    ]
    records = [(row_id, rng.choice("xxxy"), name) for row_id, name in enumerate(names)]
    groups = defaultdict(list)
    for row_id, group, name in records:
        groups[group].append((row_id, name))
    expected = sorted(
        (group, id_a, id_b, distance)
        for group, members in groups.items()
        for (id_a, name_a), (id_b, name_b) in itertools.combinations(members, 2)
        if (distance := edits(name_a, name_b)) <= 2
    )
    df = spark.createDataFrame(
        [*records, (-1, None, "a"), (-2, None, "a"), (-3, "x", None)],
        ["id", "zone", "name"],
    )
    assert rows(find_similar_pairs(df, "id", "name", "zone", crowd)) == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "kind, max_words", [("long", 100), ("long", 1), ("string", 100)]
)
def test_key_set_membership_is_exact_with_and_without_bit_packing(
    spark, kind, max_words
):
    keys = [None, -(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 10**15, 2**63 - 1]
    df = spark.createDataFrame(enumerate(keys), "place int, key long").withColumn(
        "key", F.col("key").cast(kind)
    )
    members_df = df.union(df).filter("place <> 6")
    key_sets = KeySets(
        members_df,
        "key",
        max_words,
        even=F.expr("place % 2 = 0"),
        late=F.expr("place > 7"),
    )
    expected = [
        (index, index % 2 == 0 and index not in (0, 6), index > 7)
        for index in range(len(keys))
    ]
    assert rows(key_sets.mark(df), "place", "even", "late") == expected
