"""Test the generic operators against brute-force results, with skewed keys and many partitions."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    repeat,
    spark_partition_id,
    upper,
    when,
)

from lapsewatch.operators import categories, memo
from lapsewatch.operators.components import connected_components
from lapsewatch.operators.dedup import first_per_key, last_per_key, nulls_last_keys
from lapsewatch.operators.joins import BROADCAST_LIMIT_KEY, LookupTable, lookup_join
from lapsewatch.operators.ordered import (
    OrderedGroups,
    min_after,
    product_before,
    quantiles,
    ranked_values,
    sum_after,
    sum_before,
)
from lapsewatch.operators.reshape import (
    explode_range,
    create_small_dataframe,
    ensure_parallelism,
)
from lapsewatch.operators.sampling import exact_sample_filter, random_draw
from lapsewatch.operators.similarity import one_edit_pairs
from tests.support import (
    assert_same_table,
    configured,
    capped_edit_distance,
    evaluate_column_function,
    collect_sorted_tuples,
)


def test_deduplication_keeps_first_or_last_row_per_key(spark):
    df = create_small_dataframe(
        spark,
        [
            ("a", 2, 1),
            ("a", 1, 3),
            ("a", 1, 2),
            ("a", None, 0),
            (None, None, 5),
            (None, None, 4),
        ],
        "key string, day int, position int",
    )
    first_df = first_per_key(
        df, ["key"], [*nulls_last_keys("day"), "position"], count_as="copies"
    )
    assert collect_sorted_tuples(first_df) == [(None, None, 4, 2), ("a", 1, 2, 4)]
    assert collect_sorted_tuples(last_per_key(df, ["key"], ["day", "position"])) == [
        (None, None, 5),
        ("a", 2, 1),
    ]


def skewed_rows(spark):
    """Return a DataFrame where a third of the keys are 0 and another third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 24_000, numPartitions=16).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    df = skewed_rows(spark)
    lookup_df = spark.range(9_000).selectExpr(
        "nullif(id DIV 2, 9) AS key", "id AS value"
    )
    assert_same_table(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_splits_hot_keys_over_tasks(spark, as_on_a_cluster):
    lookup_df = spark.range(9_000).selectExpr("id AS key", "id AS value")
    joined_df = lookup_join(skewed_rows(spark), lookup_df, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    task_counts_df = joined_df.groupBy("key").agg(
        count_distinct("task"), F.max("value")
    )
    assert all(
        row[1] >= 4 for row in task_counts_df.filter("key = 0 OR key IS NULL").collect()
    )


def test_broadcast_limit_counts_bytes_not_rows(spark):
    with configured(spark, {BROADCAST_LIMIT_KEY: "10000"}):
        assert LookupTable(spark.range(100), ["id"]).is_small
        assert LookupTable(spark.range(0), ["id"]).is_small
        long_text_df = spark.range(2).withColumn("text", repeat(lit("x"), 6_000))
        assert not LookupTable(long_text_df, ["id"]).is_small


def test_ensure_parallelism_repartitions_only_when_needed(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1_000, numPartitions=parallelism)
    assert ensure_parallelism(df) is df
    assert ensure_parallelism(df.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_map_labels_handles_labels_beyond_cache_limit(spark, monkeypatch):
    monkeypatch.setattr(memo, "_MAX_ENTRIES", 4)
    labels = ["a", "a", "b", "b", "c", "d" * 300, None]
    df = create_small_dataframe(spark, list(enumerate(labels)), "id int, label string")
    mapped_df = memo.map_labels(
        df, "label", lambda label: coalesce(upper(label), lit("?"))
    )
    assert collect_sorted_tuples(mapped_df) == list(
        enumerate((label or "?").upper() for label in labels)
    )


def test_value_at_frequency_threshold_is_not_pooled(spark):
    values = ["once", "twice", "twice", None, None, *["usual"] * 195]
    df = create_small_dataframe(spark, [(value,) for value in values], "plan string")
    pooled_df = categories.pool_rare_values(df, ["plan"], 0.01)
    expected = [("Otros", 1), ("nan", 2), ("twice", 2), ("usual", 195)]
    assert collect_sorted_tuples(pooled_df.groupBy("plan").count()) == expected
    assert_same_table(categories.pool_rare_values(pooled_df, ["plan"], 0.01), pooled_df)


def test_column_names_are_sanitized_unique_and_deterministic(spark):
    values = ["Dirección errada", "Día 1.", "dia 1", "¿?", "", "Guía bilingüe"]
    names = evaluate_column_function(
        spark, lambda value: categories.safe_column_name(lit("q"), value), values
    )
    assert names[0] == "q_direccion_errada_8a658162"
    assert names[-1].startswith("q_guia_bilingue_")
    assert len(set(names)) == len(values)
    assert all(
        name.isidentifier() and name.islower() and "__" not in name for name in names
    )


def test_explode_range_fully_expands_large_ranges(spark):
    ranges_df = create_small_dataframe(
        spark, [(5, 200_000), (-1, 1), (0, None)], "first bigint, size bigint"
    )
    exploded_df = explode_range(ranges_df, "number", col("first"), col("size"))
    assert sorted(exploded_df.toArrow()["number"].to_pylist()) == [
        -1,
        *range(5, 200_005),
    ]


@pytest.mark.parametrize("size", [0, 1, 31_415, 99_999, 100_000])
def test_exact_sample_returns_requested_size(spark, size):
    df = spark.range(100_000)
    assert (
        df.filter(
            exact_sample_filter(df, random_draw(["id"], 1), size, 100_000)
        ).count()
        == size
    )


def test_exact_sample_is_uniform_and_ignores_partitioning(spark):
    def sample_ids(df, seed):
        condition = exact_sample_filter(df, random_draw(["id"], seed), 5_000, 50_000)
        return {row.id for row in df.filter(condition).collect()}

    baseline = sample_ids(spark.range(50_000), seed=1)
    assert sample_ids(spark.range(49_999, -1, -1).repartition(5), seed=1) == baseline
    assert 400 < len(baseline & sample_ids(spark.range(50_000), seed=2)) < 600
    assert all(
        400 < sum(value // 5_000 == decile for value in baseline) < 600
        for decile in range(10)
    )


def test_random_draw_distinguishes_null_positions(spark):
    df = create_small_dataframe(spark, [("x", None), (None, "x")], "a string, b string")
    assert df.select(random_draw(["a", "b"], 1)).distinct().count() == 2


def test_running_aggregates_span_block_boundaries(spark, as_on_a_cluster):
    rng = random.Random(1)
    data = [
        (rng.choice(["hot"] * 5 + ["a", "b", None]), pos, rng.randrange(9))
        for pos in range(600)
    ]
    ordered = OrderedGroups.of(
        create_small_dataframe(spark, data, "key string, at int, v int"),
        ["key"],
        ["at"],
    )
    assert ordered.blocks.filter("key = 'hot'").select("_block").distinct().count() >= 4

    result = ordered.with_running(
        before=sum_before("v"),
        after=sum_after("v"),
        least=min_after(when(col("v") > 6, 600 - col("at") % 97)),
        product=product_before(1 + col("v") / 1000),
    )
    assert result.rows().count() == len(data)
    for row in result.rows().collect():
        preceding = [v for key, pos, v in data if key == row.key and pos < row.at]
        following = [
            (pos, v) for key, pos, v in data if key == row.key and pos > row.at
        ]
        assert (row.before, row.after) == (sum(preceding), sum(v for _, v in following))
        assert row.least == min(
            (600 - pos % 97 for pos, v in following if v > 6), default=None
        )
        assert row.product == pytest.approx(math.prod(1 + v / 1000 for v in preceding))


def test_quantiles_use_nearest_rank(spark, as_on_a_cluster):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randrange(90) for _ in range(size))
        for size in (1, 2, 10, 30, 777)
    }
    df = create_small_dataframe(
        spark, [(k, v) for k in groups for v in groups[k]], "key int, v int"
    )
    fractions = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}
    result_df = (
        ranked_values(df, ["key"], "v").groupBy("key").agg(*quantiles("v", fractions))
    )
    assert collect_sorted_tuples(result_df) == [
        (size, *[values[math.ceil(q * size) - 1] for q in fractions.values()])
        for size, values in groups.items()
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1_000), 1_000)
    edges = [
        *itertools.pairwise(chain),
        *[(1_500, leaf) for leaf in range(1_000, 1_700)],
    ]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)]

    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)

    edges_df = create_small_dataframe(
        spark, [*edges, (5_000, 5_000), (6_000, None)], "a bigint, b bigint"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_tuples(connected_components(edges_df))
    assert actual == sorted(
        (node, min(component)) for node, component in components.items()
    )


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        create_small_dataframe(spark, [], "a bigint, b bigint")
    ).isEmpty()


# Insertion, substitution and deletion of a code point, as (inserted text, code points deleted).
EDITS = [("x", 0), ("y", 1), ("", 1)]


def test_one_edit_pairs_match_brute_force(spark):
    words = [
        "".join(word) for n in range(5) for word in itertools.product("añ𝒜", repeat=n)
    ]
    base = "abcdefghijk"
    words += [
        base[:i] + inserted + base[i + n_deleted :]
        for i in range(11)
        for inserted, n_deleted in EDITS
    ] + [base]
    probes_df = create_small_dataframe(
        spark, [(word,) for word in words[::2]], "probe string"
    )
    texts_df = create_small_dataframe(spark, [(word,) for word in words], "text string")
    pairs = [
        (a, b, capped_edit_distance(a, b)) for a in words[::2] for b in words if a and b
    ]
    actual = collect_sorted_tuples(
        one_edit_pairs(probes_df, texts_df), "probe", "text", "distance"
    )
    assert actual == sorted(pair for pair in pairs if pair[2] <= 1)
