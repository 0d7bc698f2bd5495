"""Physical plans: pushed filters, pruned columns, no Python in row expressions, partial aggregation."""

from __future__ import annotations

from farelab.plans import explore, features, linear, registry, tracking


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_udf(spark, small_tables):
    text = plan_text(features.pack_features(spark, small_tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_validity_filters_reach_the_scan_and_columns_are_pruned(spark, small_tables):
    text = plan_text(linear.predict_linear(spark, small_tables))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in text
    assert "medallion" not in text


def test_hot_key_aggregations_have_partial_stages(spark, small_tables):
    for df in (registry.current_aliases(spark, small_tables), tracking.latest_run_per_experiment(spark, small_tables),
               explore.pickup_density_grid(spark, small_tables)):
        text = plan_text(df)
        assert "partial_" in text or "Partial" in text
