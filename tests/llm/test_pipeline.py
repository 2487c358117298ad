import re
from collections import Counter

import corpus_pipeline
from starmill.llm.tables import read_table
from starmill.workspace import materialize
from tests.llm.corpus import (
    components,
    create_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted


def test_each_stage_transforms_previous_stage_output(spark, larger_folder):
    docs = read_table(spark, larger_folder, "documents")
    edge_case_df = spark.createDataFrame(
        [(5000, None, None, None, None), (5001, "", "en", "src0", 0)], docs.schema
    )
    docs_with_null_sources = docs.selectExpr(
        "doc_id", "text", "lang", "nullif(source, 'src3') AS source", "n_chars"
    )
    results = [
        with_conflicting_columns(
            docs_with_null_sources.union(edge_case_df).union(
                docs_with_null_sources.where("doc_id < 9")
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], larger_folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, deduplicated, pseudonymized, mixed = (
        collect_sorted(result, "doc_id", "text") for result in results[:-1]
    )

    labels = collect_sorted(
        read_table(spark, larger_folder, "labels"), "doc_id", "quality"
    )
    filtered_by_id = dict(filtered)
    assert sum(
        (doc_id in filtered_by_id) == quality for doc_id, quality in labels
    ) > 0.97 * len(labels)
    assert [doc_id for doc_id, _ in deduplicated] == sorted(
        set(components(filtered).values())
    )

    emails = [
        {email for _, text in rows for email in re.findall(r"\S+@\S+", text)}
        for rows in (deduplicated, pseudonymized)
    ]
    assert len(emails[0]) == len(emails[1]) > 0 and not emails[0] & emails[1]
    assert results[3].where("n_chars <> length(text)").isEmpty()

    assert set(mixed) < set(pseudonymized) and max(Counter(mixed).values()) in (2, 3)
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (pseudonymized, mixed)
    )
    assert abs(words_after - words_before) < 0.001 * words_before
    assert collect_sorted(results[-1].where("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
