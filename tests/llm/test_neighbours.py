import math

import numpy as np

from starmill.llm.multi_index import Codebooks
from starmill.llm.neighbours import VectorIndex
from starmill.llm.queries import find_nearest_vectors
from starmill.llm.tables import read_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(rows, k):
    """Return the exact top-k neighbours of each ID divisible by 20, as (query_id, rank, vec_id, score)."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    neighbours = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = np.cumsum(vectors * vectors[query_idx], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if i != query_idx][:k]
        neighbours += [
            (ids[query_idx], rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def recall(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    unranked = [
        {(query_id, *rest) for query_id, _, *rest in rows}
        for rows in (actual, expected)
    ]
    return len(set.intersection(*unranked)) / len(expected)


def test_traversal_visits_all_cells_by_descending_inner_product():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    inner_products = np.add.outer(
        codebooks.first @ query[:4], codebooks.second @ query[4:]
    )
    assert (
        list(codebooks.traverse(query))
        == np.argsort(-inner_products, axis=None).tolist()
    )


def test_recall_with_varying_norms_and_skewed_cell(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.3, 3, (3000, 1))
    vectors[::3] = vectors[0] / np.linalg.norm(vectors[0]) * 12
    rows = list(enumerate(vectors.tolist()))
    embeddings = create_embeddings_df(spark, rows)
    index = VectorIndex.build(embeddings, sample_vectors=1000, shard_entries=400)
    assert (
        max(
            count for _, count in collect_sorted(index.entries.groupBy("shard").count())
        )
        < 500
    )
    result_df = index.search(
        embeddings.where("vec_id % 20 = 0"), 20, measured_queries=100
    )
    assert recall(collect_sorted(result_df), brute_force_neighbours(rows, 20)) >= 0.9


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (-20, [1.0, 0.0]),
        (0, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (7, [-1.0, 0.0]),
    ]
    invalid_rows = [
        (20, None),
        (40, [0.0, -0.0]),
        (60, [None, 1.0]),
        (80, [math.nan, 1.0]),
        (9, [math.inf, 1.0]),
        (100, []),
    ]
    embeddings = create_embeddings_df(
        spark,
        [
            *valid_rows[:-1],
            (7, [-1.0]),
            valid_rows[1],
            (None, [5.0, 5.0]),
            *invalid_rows,
        ],
    )
    assert collect_sorted(
        VectorIndex.build(embeddings).search(embeddings.where("vec_id % 20 = 0"), 20)
    ) == brute_force_neighbours(valid_rows, 20)


def test_empty_input_returns_no_neighbours(spark):
    embeddings = create_embeddings_df(spark, [])
    result_df = VectorIndex.build(embeddings).search(embeddings, 20)
    assert (result_df.columns, result_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )


def test_recall_on_sample_embeddings(spark, sample_folder):
    rows = collect_sorted(
        read_table(spark, sample_folder, "embeddings"), "vec_id", "embedding"
    )
    assert (
        recall(
            collect_sorted(find_nearest_vectors(spark, sample_folder)),
            brute_force_neighbours(rows, 20),
        )
        >= 0.9
    )
