import random

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm.count_tree import CountTree
from starmill.llm.jaccard import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from starmill.llm.linking import Similarity
from starmill.llm.queries import group_similar_documents
from starmill.llm.tables import read_table
from starmill.llm.words import build_shingle_sets
from tests.llm.corpus import (
    brute_force_similar_pairs,
    components,
    create_documents_df,
    generate_duplicate_clusters,
    generate_prose,
    build_shingle_set,
)
from tests.support import collect_sorted


def expected_rows(rows, width=5, percent=80):
    component_ids = components(rows, width, percent)
    return sorted(
        (doc_id, len(build_shingle_set(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    )


def test_count_tree_prunes_most_pairs_without_false_negatives():
    texts = [
        text
        for _, text in generate_duplicate_clusters()
        if text and 100 < len(text) < 5000
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    row_indices = np.arange(len(texts))
    candidate_pairs = {
        pair
        for block in CountTree(shingle_sets, row_indices).search(
            row_indices, Similarity()
        )
        for pair in zip(*block)
    }
    assert brute_force_similar_pairs(list(enumerate(texts))) <= candidate_pairs
    assert len(candidate_pairs) < len(texts) ** 2 / 4


@pytest.mark.parametrize(
    ("width", "percent", "chunk_shingles"), [(5, 80, 1500), (2, 45, 400_000)]
)
def test_components_match_brute_force(spark, width, percent, chunk_shingles):
    rows = generate_duplicate_clusters()
    rows += rows[20:23]
    docs = create_documents_df(spark, [*rows, (None, "has no id")])
    result_df = find_jaccard_components(
        docs, Similarity(width, percent), chunk_shingles
    )
    assert collect_sorted(result_df) == expected_rows(rows, width, percent)


def test_pairs_and_membership_match_brute_force(spark):
    rows = generate_duplicate_clusters(seed=1)
    pairs, membership = find_jaccard_pairs(
        create_documents_df(spark, rows), chunk_shingles=3000
    )
    representatives = {
        build_shingle_set(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    assert collect_sorted(membership, "doc_id", "representative") == sorted(
        (
            doc_id,
            (
                representatives[build_shingle_set(text)]
                if build_shingle_set(text)
                else doc_id
            ),
        )
        for doc_id, text in rows
    )
    assert collect_sorted(pairs) == sorted(
        brute_force_similar_pairs(
            [row for row in rows if row[0] in representatives.values()]
        )
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    words = generate_prose(random.Random(2), 104).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:])),
        (4, None),
        (5, ""),
        (5, ""),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "digest") == [
        (1, "extra"),
        (3, "extra"),
        (4, "extra"),
        (5, "extra"),
    ]


def test_drops_duplicates_of_earlier_documents_when_id_has_multiple_texts(spark):
    duplicate_text, second_text, third_text = (
        generate_prose(random.Random(seed), 40) for seed in range(3)
    )
    rows = [
        (1, duplicate_text),
        (2, duplicate_text),
        (2, second_text),
        (3, third_text),
        (3, duplicate_text),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows, partitions=1)
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (1, duplicate_text),
        (2, second_text),
        (3, third_text),
    ]


def test_empty_input_returns_no_components(spark):
    result_df = find_jaccard_components(create_documents_df(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_sample_corpus_components_match_brute_force(
    spark, sample_folder, no_broadcasts
):
    rows = collect_sorted(
        read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        group_similar_documents(spark, sample_folder)
    ) == expected_rows(rows)
