import numpy as np
import pytest
from pyspark.sql import functions as F

from termsight.operators import comoments, histogram, metrics
from termsight.plans import evaluation, numeric

NUMERIC_QUERIES = {
    "numeric_histograms": numeric.numeric_histograms,
    "sentinel_histograms": numeric.sentinel_histograms,
    "log_duration_histogram": numeric.log_duration_histogram,
    "correlation_matrix": numeric.correlation_matrix,
    "feature_correlation": numeric.feature_correlation,
    "pairwise_regression": numeric.pairwise_regression,
    "roc_auc": evaluation.roc_auc,
    "recall": evaluation.recall,
    "precision": evaluation.precision,
    "accuracy": evaluation.accuracy,
    "pr_curve": evaluation.pr_curve,
    "pr_auc": evaluation.pr_auc,
    "f1": evaluation.f1,
}


def test_metrics_on_tie_fixture(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1)]
    scored = spark.createDataFrame(rows, "label int, score double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))
    assert metrics.roc_auc(scored).first()[0] == pytest.approx(0.625)
    assert metrics.recall(scored).first()[0] == pytest.approx(0.5)
    assert metrics.precision(scored).first()[0] == pytest.approx(0.5)
    assert metrics.accuracy(scored).first()[0] == pytest.approx(0.5)
    assert metrics.f1(scored).first()[0] == pytest.approx(0.5)
    assert metrics.pr_auc(scored).first()[0] == pytest.approx(2 / 3)
    curve = {r.threshold: (r.precision, r.recall) for r in metrics.pr_curve(scored).collect()}
    assert curve[0.9] == pytest.approx((0.5, 0.5))
    assert curve[0.5] == pytest.approx((2 / 3, 1.0))
    assert curve[None] == (1.0, 0.0)
    assert 0.1 not in curve


def test_running_totals_span_many_buckets(spark):
    # Scores are made up for the test; tiny buckets force the multi-bucket path.
    from termsight.operators import ranking
    df = spark.range(0, 1000).select(F.col("id").cast("double").alias("score"), F.lit(1).alias("v"))
    out = ranking.running_totals(df, "score", ["v"], descending=True, rows_per_bucket=37).toPandas()
    out = out.sort_values("score", ascending=False)
    assert list(out["cum_v"]) == list(range(1, 1001))


def test_histogram_edge_cases(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double").select(F.lit("s").alias("s"), "x")
    h = histogram.histogram(df, "s", "x", 2, series_bound=1).orderBy("bin").collect()
    assert [r.n for r in h] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double").select(F.lit("s").alias("s"), "x")
    h = histogram.histogram(const, "s", "x", 2, series_bound=1).orderBy("bin").collect()
    assert h[0].bin_lo == 2.5 and h[1].bin_hi == 3.5 and sum(r.n for r in h) == 2


def test_regression_band_brackets_the_line(spark, tiny_dir):
    band = numeric.regression_band(spark, tiny_dir, replicates=200).toPandas()
    assert len(band) == 3 * numeric.BAND_POINTS
    assert (band["lower"] <= band["fit"] + 1e-12).all() and (band["fit"] <= band["upper"] + 1e-12).all()
    lines = numeric.pairwise_regression(spark, tiny_dir).toPandas()
    for _, line in lines.iterrows():
        part = band[(band.x_column == line.x_column) & (band.y_column == line.y_column)].sort_values("point")
        assert part["x"].iloc[0] == part["x"].min() and part["x"].iloc[-1] == part["x"].max()
        fit = line.intercept + line.slope * part["x"]
        assert (abs(fit - part["fit"]) < 1e-9 * (1 + abs(fit))).all()


def test_regression_band_matches_brute_force_bootstrap(spark, small_dir):
    from termsight.plans.contacts import distinct_contacts
    band = numeric.regression_band(spark, small_dir).toPandas()
    d = distinct_contacts(spark, small_dir).toPandas()
    rng = np.random.default_rng(11)
    for (xc, yc), part in band.groupby(["x_column", "y_column"]):
        part = part.sort_values("point")
        rows = d[[xc, yc]].dropna().to_numpy(float)
        x, y = rows[:, 0], rows[:, 1]
        xs, fit = part.x.to_numpy(), part.fit.to_numpy()
        fits = []
        for _ in range(1000):
            idx = rng.integers(0, len(x), len(x))
            xb, yb = x[idx], y[idx]
            b = ((xb - xb.mean()) * (yb - yb.mean())).sum() / ((xb - xb.mean()) ** 2).sum()
            fits.append(yb.mean() + b * (xs - xb.mean()))
        lo, hi = np.percentile(np.array(fits), [2.5, 97.5], axis=0)
        # Monte Carlo error of two 1,000-replicate percentile estimates.
        assert (np.abs((part.upper.to_numpy() - fit) - (hi - fit)) <= 0.2 * (hi - fit) + 1e-9).all(), (xc, yc)
        assert (np.abs((fit - part.lower.to_numpy()) - (fit - lo)) <= 0.2 * (fit - lo) + 1e-9).all(), (xc, yc)


def test_regression_band_is_as_wide_as_the_standard_error_says(spark, small_dir):
    """The standard error holds for residuals of unequal spread."""
    from termsight.plans.contacts import distinct_contacts
    contacts = distinct_contacts(spark, small_dir).toPandas()
    for (xc, yc), part in numeric.regression_band(spark, small_dir).toPandas().groupby(["x_column", "y_column"]):
        x, y = contacts[[xc, yc]].dropna().to_numpy(float).T
        slope, intercept = np.polyfit(x, y, 1)
        away = (x - x.mean()) / ((x - x.mean()) ** 2).sum()
        share = 1 / len(x) + np.outer(part.x - x.mean(), away)
        error = 1.96 * np.sqrt((share ** 2) @ (y - intercept - slope * x) ** 2)
        for width in (part.upper - part.fit, part.fit - part.lower):
            assert (np.abs(width - error) <= 0.3 * error).all(), (xc, yc)


def test_sums_over_complete_rows_equal_those_of_the_rows_without_gaps(spark):
    rows = [(float(i), float(i * i % 7), None if i % 5 == 0 else 1.5 * i) for i in range(40)]
    frame = lambda kept: spark.createDataFrame(kept, "a double, b double, c double")
    complete = [r for r in rows if r[2] is not None] + [(0.0, 0.0, 1.5)]  # the same least values in both
    got, want = (comoments.pairwise_moments(frame(kept), list("abc"), complete_rows=flag)[0].orderBy("i", "j").toPandas()
                 for kept, flag in ((rows + [(0.0, 0.0, 1.5)], True), (complete, False)))
    assert np.allclose(got, want)
