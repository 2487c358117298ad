import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmill.expected import with_warehouse_ctes
from starmill.models import features, forecast, queries, targets, training
from starmill.models.linear import LinearModel
from starmill.sources.operational import Sources
from starmill.warehouse.marts import SourceMart, WarehouseMart
from tests.support import assert_matches_duckdb, collect_sorted

HOLDOUT_QUERIES = {
    targets.REPURCHASE: """
        SELECT ClienteID, Dia, Recompra90Dias FROM targets WHERE Dia BETWEEN '2025-01-01' AND '2025-09-30'""",
    targets.LATE_PAYMENT: """
        SELECT RecebimentoID, Atraso30Dias FROM atrasos WHERE DataVencimentoKey BETWEEN 20250101 AND 20250930""",
    targets.FORWARD_VALUE: """
        SELECT ClienteID, Dia, ValorProximos30Dias FROM targets
        WHERE Dia BETWEEN '2025-01-01' AND '2025-11-30' AND ValorProximos30Dias IS NOT NULL""",
}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def read_quality_metrics(models_dir, target) -> dict:
    return json.loads((models_dir / target.name / "quality.json").read_text())


@pytest.mark.parametrize(
    ("job", "target", "least_auc", "calibration"),
    [
        (queries.train_repurchase_model, targets.REPURCHASE, 0.72, 0.07),
        (queries.train_late_payment_model, targets.LATE_PAYMENT, 0.70, 0.04),
    ],
)
def test_classifier_meets_holdout_thresholds(
    spark, larger_folder, tmp_path, job, target, least_auc, calibration
):
    result_df = job(spark, larger_folder, models=str(tmp_path))
    assert_matches_duckdb(
        result_df.drop("score"),
        larger_folder,
        with_warehouse_ctes(HOLDOUT_QUERIES[target]),
    )

    scored = result_df.toPandas()
    auc = roc_auc(scored[target.column], scored.score)
    assert scored.score.between(0, 1).all() and auc >= least_auc
    assert scored.score.mean() == pytest.approx(
        scored[target.column].mean(), abs=calibration
    )
    assert read_quality_metrics(tmp_path, target)["roc_auc"] == pytest.approx(
        auc, abs=0.005
    )


def test_forward_value_model_beats_median_baseline(spark, larger_folder, tmp_path):
    result_df = queries.train_forward_value_model(
        spark, larger_folder, models=str(tmp_path)
    )
    assert_matches_duckdb(
        result_df.drop("prediction"),
        larger_folder,
        with_warehouse_ctes(HOLDOUT_QUERIES[targets.FORWARD_VALUE]),
    )

    predictions = result_df.toPandas()
    metrics = read_quality_metrics(tmp_path, targets.FORWARD_VALUE)
    log_labels = np.log1p(predictions.ValorProximos30Dias.astype(float).clip(lower=0))
    assert np.isfinite(predictions.prediction).all()
    assert metrics["log_error"] == pytest.approx(
        (np.log1p(predictions.prediction) - log_labels).abs().mean()
    )
    assert metrics["log_error"] <= 0.9 * metrics["log_error_of_median"]


def get_scores_through(target, sources, cutoff) -> list[float]:
    fitted = training.fit(target, SourceMart(sources))
    scored_df = fitted.model.predict(
        target.held_out(fitted.examples).where(F.col(target.day) <= cutoff)
    )
    return [row[-1] for row in collect_sorted(scored_df, *target.ids, "prediction")]


def test_future_sales_do_not_leak_into_repurchase_scores(spark, sample_folder):
    sources = Sources(spark, sample_folder)
    cutoff = date(2025, 3, 31)
    as_of_scores = get_scores_through(
        targets.REPURCHASE,
        sources.where("nota_fiscal", F.col("data_venda") <= cutoff),
        cutoff,
    )
    assert as_of_scores and as_of_scores == pytest.approx(
        get_scores_through(targets.REPURCHASE, sources, cutoff)
    )


def test_future_payments_and_current_state_do_not_leak_into_late_payment_scores(
    spark, sample_folder
):
    sources = Sources(spark, sample_folder)
    cutoff = date(2025, 1, 31)
    as_of_columns = {
        "data_recebimento": F.when(
            F.col("data_recebimento") < cutoff, F.col("data_recebimento")
        ),
        "valor_atual": F.col("valor_atual") * 0,
        "id_situacao": F.lit(1),
    }
    as_of_sources = sources.swap(
        conta_receber=sources["conta_receber"].withColumns(as_of_columns)
    )
    as_of_scores = get_scores_through(targets.LATE_PAYMENT, as_of_sources, cutoff)
    assert as_of_scores and as_of_scores == pytest.approx(
        get_scores_through(targets.LATE_PAYMENT, sources, cutoff)
    )


@pytest.mark.parametrize(
    ("last_known", "counts"), [(date(2024, 3, 2), (1, 0, 1)), (None, (2, 1, 1))]
)
def test_payment_history_of_future_receivable_ends_at_cutoff(shop, last_known, counts):
    history_df = features.build_payment_history(
        SourceMart(shop), known_through=last_known
    ).where("RecebimentoID = 5")
    assert collect_sorted(
        history_df, "paid_before", "late_before", "overdue_titles"
    ) == [counts]


def test_loaded_model_matches_fitted_model_and_ranks_open_receivables(
    spark, larger_folder, tmp_path
):
    mart = SourceMart(Sources(spark, larger_folder))
    model = training.fit(targets.LATE_PAYMENT, mart).model
    model.save(str(tmp_path / "model"))

    result_df = queries.score_open_receivables(
        spark, larger_folder, model=str(tmp_path / "model")
    )
    not_yet_due_sql = """
        SELECT RecebimentoID, ClienteID, ValorOriginal FROM receivables
        WHERE DataRecebimento IS NULL AND DataVencimentoKey > 20251231"""
    assert_matches_duckdb(
        result_df.select(result_df.columns[:3]),
        larger_folder,
        with_warehouse_ctes(not_yet_due_sql),
    )
    assert collect_sorted(result_df) == collect_sorted(
        training.rank_receivables_by_risk(model, mart, date(2025, 12, 31))
    )
    ranked = sorted(
        result_df.collect(), key=lambda row: (-row.amount_at_risk, row.RecebimentoID)
    )
    assert [row.risk_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert all(
        row.amount_at_risk == row.score * float(row.ValorOriginal) for row in ranked
    )
    assert len({row.score for row in ranked}) > 1


def test_rarest_of_forty_payment_methods_affects_score(spark, tmp_path):
    train_df = spark.range(3940).selectExpr(
        "id div 100 AS form", "int(if(id >= 3900, id % 4 > 0, id % 10 = 0)) AS late"
    )
    LinearModel.fit(train_df, {}, "late", "binomial", ["form"]).save(
        str(tmp_path / "model")
    )
    payment_methods_df = spark.createDataFrame(
        [(None,), (0,), (39,), (77,)], "form bigint"
    )
    scores = dict(
        LinearModel.load(str(tmp_path / "model")).predict(payment_methods_df).collect()
    )
    assert scores[39] > 0.5 > 0.15 > scores[77] == scores[None] > scores[0]


def test_source_and_warehouse_marts_produce_same_late_payment_examples(shop, shop_star):
    source_examples = collect_sorted(targets.LATE_PAYMENT.examples(SourceMart(shop)))
    assert source_examples == collect_sorted(
        targets.LATE_PAYMENT.examples(WarehouseMart(shop_star))
    )
    orphan_sources = shop.swap(
        conta_receber=shop["conta_receber"].withColumn("id_forma_pagamento", F.lit(404))
    )
    assert collect_sorted(
        SourceMart(orphan_sources).receivables("FormaPagamentoID"),
        "count(FormaPagamentoID)",
    ) == [(0,)]


def test_forecast_ranks_all_known_customers_without_data_leakage(
    spark, larger_folder, tmp_path
):
    result_df = queries.forecast_customer_revenue(
        spark, larger_folder, models=str(tmp_path)
    )
    outcomes_sql = """
        SELECT ClienteID, bool_or(Dia BETWEEN '2025-10-01' AND '2025-12-29')::INT AS bought_90,
            coalesce(sum(ValorDia) FILTER (Dia BETWEEN '2025-10-01' AND '2025-10-30'), 0) AS revenue_30
        FROM purchase_days GROUP BY ClienteID HAVING min(Dia) <= '2025-09-30'"""
    assert_matches_duckdb(
        result_df.drop("score", "expected_revenue"),
        larger_folder,
        with_warehouse_ctes(outcomes_sql),
    )

    customers = result_df.toPandas().astype({"revenue_30": float})
    top_quintile = customers.nlargest(len(customers) // 5, "expected_revenue")
    assert roc_auc(customers.bought_90, customers.score) >= 0.88
    assert customers.score.mean() == pytest.approx(customers.bought_90.mean(), abs=0.05)
    assert customers.expected_revenue.sum() == pytest.approx(
        customers.revenue_30.sum(), rel=0.4
    )
    assert top_quintile.revenue_30.sum() >= 0.75 * customers.revenue_30.sum()
    assert (
        json.loads((tmp_path / "customer_forecast" / "quality.json").read_text())[
            "roc_auc"
        ]
        >= 0.88
    )

    as_of_sales_df = (
        SourceMart(Sources(spark, larger_folder))
        .sales("ClienteID")
        .where("DataVenda <= DATE '2025-09-30'")
    )
    as_of_forecast_df = forecast.forecast(
        as_of_sales_df,
        date(2025, 9, 30),
        str(tmp_path / "blind"),
        str(tmp_path / "forecasts"),
    )
    assert np.allclose(
        *(
            collect_sorted(df, "ClienteID", "score", "expected_revenue")
            for df in (as_of_forecast_df, result_df)
        )
    )
    assert not (tmp_path / "blind" / "quality.json").exists()


@pytest.mark.parametrize("from_saved_models", [False, True])
def test_feature_contributions_sum_to_prediction(
    spark, sample_folder, tmp_path, from_saved_models
):
    for target in targets.TARGETS if from_saved_models else ():
        training.train(
            target,
            SourceMart(Sources(spark, sample_folder)),
            str(tmp_path / target.name),
        )
    contributions = queries.explain_model_scores(
        spark, sample_folder, str(tmp_path) if from_saved_models else None
    ).toPandas()
    group_columns = [
        "model",
        "ClienteID",
        "Dia",
        "RecebimentoID",
        "baseline",
        "prediction",
    ]
    sums = (
        contributions.groupby(group_columns, dropna=False)
        .contribution.sum()
        .reset_index()
    )
    margin = sums.baseline + sums.contribution
    assert set(sums.model) == {target.name for target in targets.TARGETS}
    assert np.allclose(
        np.where(sums.model == "forward_value", margin, 1 / (1 + np.exp(-margin))),
        sums.prediction,
    )


@pytest.mark.parametrize("examples", [0, 1, 50])
def test_fit_handles_single_class_and_constant_or_missing_features(spark, examples):
    feature_exprs = {"constant": "1", "missing": "NULL", "varying": "id"}
    model = LinearModel.fit(spark.range(examples), feature_exprs, "0", "binomial")
    assert all(
        0 <= score <= 0.5 for _, score in model.predict(spark.range(3)).collect()
    )


def test_segments_have_low_within_cluster_variance(spark, larger_folder):
    result_df = queries.segment_customers(spark, larger_folder)
    rfm_sql = """
        SELECT ClienteID, (DATE '2025-12-31' - max(Dia))::INTEGER AS recency_days, count(*) AS purchase_days,
            sum(ValorDia) AS revenue
        FROM purchase_days GROUP BY ClienteID"""
    assert_matches_duckdb(
        result_df.drop("segment"), larger_folder, with_warehouse_ctes(rfm_sql)
    )

    customers = result_df.toPandas()
    points = np.log1p(
        customers[["recency_days", "purchase_days", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(customers.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[np.arange(len(points)), customers.segment].sum()
        <= 0.4 * (points.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.9


def test_segmentation_handles_small_dataset(spark, shop_folder):
    segments = collect_sorted(queries.segment_customers(spark, shop_folder), "segment")
    assert len(segments) == 5 and all(segment in range(5) for (segment,) in segments)
