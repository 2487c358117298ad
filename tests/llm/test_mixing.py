import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.knapsack import select_within_budget, solve_bounded_knapsack
from starmill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import create_documents_df, split_words
from tests.support import collect_sorted


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 30), st.integers(1, 4), max_size=4),
    st.integers(0, 150),
)
def test_knapsack_minimizes_deviation_from_budget(counts_by_length, budget):
    lengths, counts = (
        np.array(sorted(counts_by_length.items()), np.int64).reshape(-1, 2).T
    )
    selected_counts = solve_bounded_knapsack(lengths, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    min_deviation = min(
        abs(np.dot(candidate, lengths) - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert abs(selected_counts @ lengths - budget) == min_deviation


def test_selection_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5001)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) * 2 // 5 + 1
    selected_counts = select_within_budget(lengths, counts, budget)
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(0.4, abs=1e-4)


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 300
        + ["Zed"] * 60
        + ["é"] * 70
        + [""] * 60
        + [None] * 50
        + ["tiny"] * 2
    )
    rows = [
        (doc_id, "word\t" * rng.randint(1, 12), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (1000, None, "hot"),
        (1001, "", "blank"),
        (1002, "long " * 400, "hot"),
        (None, "no id", "é"),
        *rows[:2],
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))

    docs = create_documents_df(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs)).cache()
    targets = expected_targets(sizes)
    planned_word_counts = Counter()
    assert Counter(collect_sorted(plan, "doc_id", "size")) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in plan.collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        planned_word_counts[row.source] += row.taken
    assert planned_word_counts == {
        source: round(target) for source, target in targets.items()
    }

    reordered_df = create_documents_df(spark, rows[::-1], partitions=1)
    assert collect_sorted(
        plan_mix(reordered_df, assign_cyclic_weights(reordered_df))
    ) == collect_sorted(plan)
    mixed_df = apply_mix(docs, plan)
    actual_word_counts = Counter()
    assert mixed_df.columns == docs.columns
    for source, text in collect_sorted(mixed_df, "source", "text"):
        actual_word_counts[source] += len(split_words(text))
    assert actual_word_counts == planned_word_counts


def test_distinct_texts_with_duplicate_or_null_ids_are_sampled_separately(spark):
    rows = [
        (doc_id, f"text{i} {doc_id}", "only") for doc_id in (None, 7) for i in range(10)
    ]
    samples = []
    for docs in (
        create_documents_df(spark, rows),
        create_documents_df(spark, rows[::-1], partitions=1),
    ):
        samples.append(
            collect_sorted(
                apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs), share=0.5)),
                "text",
            )
        )
    assert samples[0] == samples[1] and len(set(samples[0])) == len(samples[0]) == 10


def test_source_without_weight_is_not_sampled(spark):
    docs = create_documents_df(
        spark, [(1, "a b", "kept"), (2, "c d " * 10, "unlisted")]
    )
    weights = spark.createDataFrame(
        [("kept", 1), ("absent", 5)], "source string, weight int"
    )
    assert collect_sorted(plan_mix(docs, weights), "doc_id", "target", "copies") == [
        (1, 6.0, 3),
        (2, 0.0, 0),
    ]


def test_empty_input_returns_empty_mix_plan(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs)).count() == 0
