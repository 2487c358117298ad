"""The low-quality texts and insults in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmill.llm import random_indexing
from starmill.llm.network import Network, sigmoid
from starmill.llm.quality import filter_by_quality, score_quality, train_quality
from starmill.llm.queries import classify_quality, classify_toxicity
from starmill.llm.tables import read_table
from starmill.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_prose
from tests.support import collect_sorted

INSULTS = ["grobwick", "snarfle", "blätherkopf", "muckwit"]
NUM_LABELLED_DOCS = 400


def junk(chance):
    words = generate_prose(chance, 80).split()
    return chance.choice(
        [
            " ".join(words[:3] * 40),
            "!! ".join(words).upper(),
            " | ".join(words),
            f"{words[0]} " * 90,
        ]
    )


def insulting(chance, words=80):
    tokens = generate_prose(chance, words).split()
    for insult in chance.sample(INSULTS, 2):
        tokens.insert(chance.randrange(len(tokens)), insult)
    return " ".join(tokens)


def create_labelled_corpus(spark, generate_minority_text, label_col, minority_label):
    """Return document rows, every fourth in the minority class, and a DataFrame of labels.

    The labels cover the first `NUM_LABELLED_DOCS` documents and include duplicate, null and unmatched rows.
    """
    rng = random.Random(0)
    rows = [
        (doc_id, generate_prose(rng, 80) if doc_id % 4 else generate_minority_text(rng))
        for doc_id in range(600)
    ]
    labels = [
        (doc_id, 1 - minority_label if doc_id % 4 else minority_label)
        for doc_id in range(NUM_LABELLED_DOCS)
    ]
    labels += [(0, minority_label), (1, None), (None, 1), (10**9, 1)]
    return rows, spark.createDataFrame(labels, f"doc_id bigint, {label_col} int")


def make_edge_case_rows():
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (1003, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
    ]


def test_context_sums_are_additive_across_batches():
    texts = pa.array(
        [generate_prose(random.Random(seed), 30) for seed in range(5)] + EDGE_CASE_TEXTS
    )
    merged_sums = sum(
        random_indexing.compute_context_sums(random_indexing.tokenize(texts[i : i + 1]))
        for i in range(len(texts))
    )
    assert (
        merged_sums.any()
        and (
            random_indexing.compute_context_sums(random_indexing.tokenize(texts))
            == merged_sums
        ).all()
    )


def test_network_learns_calibrated_probabilities_for_nonlinear_boundary():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    true_probs = sigmoid(3 * features[:, 0] * features[:, 1])
    network = Network.fit(
        features[:6000], (rng.random(8000) < true_probs)[:6000], np.ones(6000)
    )
    assert (
        np.abs(network.probabilities(features[6000:]) - true_probs[6000:]).mean() < 0.06
    )


def test_quality_classifier_handles_unseen_and_edge_case_documents(spark):
    rows, labels = create_labelled_corpus(spark, junk, "quality", 0)
    high_quality_text = generate_prose(random.Random(1), 60_000)
    rows += [
        *make_edge_case_rows(),
        (2001, high_quality_text),
        (2000, high_quality_text[:3000] + " SPAM!!" * 100_000),
    ]
    docs = create_documents_df(spark, rows)
    model = train_quality(docs, labels)
    scores = collect_sorted(score_quality(docs, model), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert all(
        (scores[doc_id] >= 0.7) == bool(doc_id % 4)
        for doc_id in [*range(NUM_LABELLED_DOCS, 600), 2000, 2001]
    )
    assert scores[1000] == scores[1001] == scores[1002] == 0
    filtered_df = filter_by_quality(docs, model)
    assert set(collect_sorted(filtered_df, "doc_id", "score")) == {
        (doc_id, "extra") for doc_id in scores if scores[doc_id] >= 0.7
    }


def test_toxicity_classifier_handles_unseen_and_edge_case_documents(spark):
    rows, labels = create_labelled_corpus(spark, insulting, "toxic", 1)
    clean_text = generate_prose(random.Random(1), 60_000)
    rows += [
        *make_edge_case_rows(),
        (2001, clean_text),
        (2000, f"{clean_text} “GROBWICK”, snarfle, muckwit!"),
    ]
    docs = create_documents_df(spark, rows)
    scores = collect_sorted(
        score_toxicity(docs, train_toxicity(docs, labels)), "doc_id", "score"
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    flagged_ids = {doc_id for doc_id, score in scores if score >= 0.5}
    assert flagged_ids == {*range(0, 600, 4), 2000}


def test_duplicate_rows_do_not_bias_toxicity_sample(spark):
    rows, labels = create_labelled_corpus(spark, insulting, "toxic", 1)
    baseline, with_duplicates = (
        train_toxicity(
            create_documents_df(spark, training_rows),
            labels,
            sample_bytes_per_class=30_000,
        )
        for training_rows in (rows, rows + rows[:40] * 50)
    )
    assert (
        baseline.dictionaries == with_duplicates.dictionaries
        and (baseline.coefficients == with_duplicates.coefficients).all()
    )


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_quality, score_quality), (train_toxicity, score_toxicity)],
)
def test_scores_are_defined_for_empty_or_single_class_training_data(
    spark, train, score
):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id bigint, quality int, toxic int")
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(1, "some text"), (2, "more")])
    untrained_model = train(empty_df, labels)
    assert score(empty_df, untrained_model).count() == 0
    assert collect_sorted(score(docs, untrained_model), "score") == [(0.5,), (0.5,)]
    assert collect_sorted(
        score(docs, train(docs, labels)).where("doc_id = 1"), "score > 0.5"
    ) == [(True,)]


@pytest.mark.parametrize(
    ("classify", "label"), [(classify_quality, "quality"), (classify_toxicity, "toxic")]
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, larger_folder, tmp_path, classify, label
):
    scored_df = classify(spark, larger_folder).cache()
    labels = read_table(spark, larger_folder, "labels")
    labelled_df = scored_df.join(labels, "doc_id")
    assert (
        labelled_df.where("held_out")
        .selectExpr(f"avg(int(predicted = {label}))")
        .first()[0]
        > 0.95
    )

    flipped_label = F.when(F.col("held_out"), 1 - F.col(label)).otherwise(F.col(label))
    labelled_df.select("doc_id", flipped_label.alias(label)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = read_table(spark, larger_folder, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(classify(spark, str(tmp_path))) == collect_sorted(scored_df)
