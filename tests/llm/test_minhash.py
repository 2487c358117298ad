import random

import pytest

from starmill.llm.minhash import MinHash
from tests.llm.corpus import (
    components,
    create_documents_df,
    apply_random_edits,
    generate_duplicate_clusters,
    generate_prose,
    build_shingle_set,
)
from tests.support import collect_sorted


def test_signature_similarity_estimates_full_text_jaccard_index(spark):
    rng, minhash = random.Random(0), MinHash()
    text = generate_prose(rng, 500)
    long_text = generate_prose(rng, 150_000)
    pairs = [
        (text, apply_random_edits(rng, text, num_edits))
        for num_edits in (0, 5, 20, 60, 400)
    ]
    pairs += [
        (text, text.upper()),
        (long_text, long_text[: len(long_text) // 2] + generate_prose(rng, 75_000)),
    ]
    signatures = spark.createDataFrame(pairs, "one string, other string").select(
        minhash.signature("one").alias("one"), minhash.signature("other").alias("other")
    )
    exact = [
        len((a := build_shingle_set(left)) & (b := build_shingle_set(right)))
        / len(a | b)
        for left, right in pairs
    ]
    estimates = [
        row[0] for row in signatures.select(minhash.likeness("one", "other")).collect()
    ]
    assert estimates == pytest.approx(exact, abs=0.12)


def test_null_and_blank_texts_get_max_signature(spark):
    docs = create_documents_df(spark, [(1, None), (2, ""), (3, " \n")])
    assert (
        collect_sorted(docs.select(MinHash().signature("text")))
        == [(b"\xff" * 512,)] * 3
    )


def test_duplicate_clusters_match_brute_force(spark):
    rows = generate_duplicate_clusters()
    rows += rows[20:23]
    component_ids = components(rows)
    result_df = MinHash().classes(
        create_documents_df(spark, [*rows, (None, "has no id")]), chunk_shingles=2000
    )
    assert collect_sorted(result_df) == sorted(
        (doc_id, component_ids[doc_id]) for doc_id, _ in rows
    )


def test_empty_input_returns_no_clusters(spark):
    assert MinHash().classes(create_documents_df(spark, [])).count() == 0
