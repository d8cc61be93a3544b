from collections import Counter, defaultdict
from functools import partial
from itertools import accumulate

import pytest

from skyledger.llm.mixing import (
    build_mix_report,
    mix_sources,
    weight_by_name,
    plan_mix,
    weight_round_robin,
)
from skyledger.llm.queries import read_table, source_mix
from tests.llm.support import assert_passes_columns_through, collect_by_doc_id
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped_targets = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [
            name for name, target in targets.items() if target > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | capped_targets
        capped_targets |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }


def assert_meets_targets(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_size = max(row.size for row in rows)
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_redistributed_targets(sizes)
    assert all(
        (row.source_size, row.target)
        == pytest.approx((sizes[row.source], targets[row.source]))
        for row in rows
    )
    assert all(row.taken == row.n_uses * row.size <= 3 * row.size for row in rows)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_size
        for source, target in targets.items()
    )
    assert sizes.total() - max_doc_size < sampled_sizes.total() <= sizes.total()


def test_corpus_mix_meets_targets(spark, data_dir):
    rows = source_mix(spark, data_dir).collect()
    texts = collect_by_doc_id(read_table(spark, data_dir, "documents"), "text")
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert_meets_targets(rows)


def test_schedule_is_fair_and_partition_independent_with_skew_and_edge_cases(
    spark, settings
):
    sources = ["hot"] * 1500 + ["Z", "a", "é", "\uffff", "🦉", None] * 120 + ["tiny"]
    rows = [(n, "word " * (1 + n % 7), source) for n, source in enumerate(sources)]
    edge_case_rows = [
        rows[0],
        (None, "no id", "a"),
        (5000, None, "a"),
        (5001, " ", "blank"),
    ]
    docs_df = spark.createDataFrame(rows + edge_case_rows, SCHEMA)
    plan = plan_mix(docs_df, weight_round_robin([5, 2, 1]))
    report = build_mix_report(plan).collect()
    assert len(report) == len(rows) + 3
    assert_meets_targets(report)

    schedule = plan.schedule.orderBy("position").collect()
    weights = dict(plan.sources.select("source", "weight").collect())
    assert [entry.position for entry in schedule] == list(
        accumulate((entry.size for entry in schedule), initial=0)
    )[:-1]
    cumulative_sizes = defaultdict(int)
    virtual_finish_times = []
    for entry in schedule:
        cumulative_sizes[entry.doc.source] += entry.size
        virtual_finish_times.append(
            cumulative_sizes[entry.doc.source] / weights[entry.doc.source]
        )
    assert virtual_finish_times == sorted(virtual_finish_times)

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    repartitioned_plan = plan_mix(docs_df.repartition(5), weight_round_robin([5, 2, 1]))
    assert repartitioned_plan.schedule.orderBy("position").collect() == schedule


def test_mix_selects_whole_rows_within_budget(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c d e", None),
        (3, "unwanted", "y"),
        (4, "w " * 200_000, "long"),
    ]
    weights = weight_by_name({"x": 2, None: 1, "long": 1})
    mixed_df = mix_sources(
        spark.createDataFrame(rows, SCHEMA), weights, budget=9, max_epochs=2
    )
    assert collect_sorted_tuples(mixed_df) == [
        (1, "a b", "x", 0, 0),
        (1, "a b", "x", 1, 2),
        (2, "c d e", None, 0, 4),
    ]


def test_passes_columns_through(spark):
    docs_df = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    transform = partial(mix_sources, weighting=weight_round_robin([1]))
    assert_passes_columns_through(
        transform,
        docs_df,
        ["epoch", "position"],
        ["size", "doc", "row", "weight", "rank"],
    )
