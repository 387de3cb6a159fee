import pytest

from termsight import schema
from termsight.functions import recode
from termsight.operators import features, ranking, scaling

RAW_COLUMNS = ("contact_id long, age int, job string, marital string, education string, credit_default string, "
               "housing string, loan string, contact string, month string, day_of_week string, duration int, "
               "campaign int, pdays int, previous int, poutcome string, emp_var_rate double, cons_price_idx double, "
               "cons_conf_idx double, euribor3m double, nr_employed double, y string")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_COLUMNS)


def test_sample_record_is_reproduced(spark):
    # A made-up contact whose engineered values are known exactly.
    row = (1, 32, "admin.", "married", "basic.4y", "no", "no", "no", "cellular", "jul", "fri", 100, 16, 999, 0,
           "nonexistent", 1.4, 93.918, -42.7, 4.857, 5228.1, "no")
    out = features.engineer_features(_raw(spark, [row])).accepted.first()
    assert out.age == 3.4657359027997265
    assert out.nr_employed == 8.561803202334707
    assert out.cons_price_idx == 4.542422061134141
    assert out.cons_conf_idx == 42.7 and out.emp_var_rate == 1.4
    assert out.euribor3m == 4 and out.campaign == 16 and out.pdays == 0
    assert (out.credit_default, out.housing, out.loan, out.contact, out.previous, out.poutcome) == (1, 0, 0, 1, 0, 0)
    cyclical = (out.month_sin, out.month_cos, out.day_sin, out.day_cos)
    assert cyclical == pytest.approx((-0.5, -0.8660254037844386, -0.9749279121818235, -0.2225209339563146), abs=1e-15)


def test_flags_quarantine_unlisted_values(spark):
    base = [2, 40, "admin.", "married", "basic.4y", "no", "no", "no", "cellular", "may", "mon", 100, 1, 999, 0,
            "nonexistent", 1.1, 93.9, -36.4, 4.8, 5191.0, "no"]
    rows = []
    for i, value in enumerate(["no", "yes", "unknown", "maybe"]):
        r = list(base)
        r[0], r[5] = i, value
        rows.append(tuple(r))
    step = features.engineer_features(_raw(spark, rows))
    got = {r.contact_id: r.credit_default for r in step.accepted.collect()}
    assert got == {0: 1, 1: 0, 2: 0}
    assert [(r.contact_id, r.reason) for r in step.rejected.collect()] == [(3, "unmapped credit_default")]


def test_byte_wrap_and_sentinel(spark):
    df = spark.createDataFrame([(999, 0.634), (0, 4.857), (6, -0.3), (300, 255.9)], "pdays int, e double")
    out = df.select(recode.wrap_byte(recode.sentinel_to_zero("pdays")).alias("p"), recode.wrap_byte("e").alias("e")).collect()
    assert [r.p for r in out] == [0, 0, 6, 44]
    assert [r.e for r in out] == [0, 4, 0, 255]


def test_interval_bins_and_duration_codes(spark):
    ages = spark.createDataFrame([(15,), (20,), (21,), (100,), (101,), (None,)], "v int")
    got = [r[0] for r in ages.select(recode.right_closed_bins("v", schema.AGE_EDGES)).collect()]
    assert got == [None, "(15, 20]", "(20, 30]", "(90, 100]", None, None]
    calls = spark.createDataFrame([(1,), (2,), (6,), (56,), (57,)], "v int")
    got = [r[0] for r in calls.select(recode.right_closed_bins("v", schema.CALL_EDGES)).collect()]
    assert got == [None, "(1, 6]", "(1, 6]", "(51, 56]", None]
    d = spark.createDataFrame([(x,) for x in [0, 102, 103, 180, 319, 645, 646]], "d int")
    assert [r[0] for r in d.select(recode.duration_band("d")).collect()] == [1, 1, 2, 2, 3, 4, 5]
    g = spark.createDataFrame([(40, 700), (103, 700), (103, 50)], "a int, d int")
    assert [r[0] for r in g.select(recode.age_gated_duration_code("a", "d")).collect()] == [1, 5, 50]


def test_round_half_even_on_scaled_value(spark):
    # 0.0625 * 1000 is exactly 62.5 (ties to even); 0.5015 * 1000 is 501.49999999999994 in binary.
    df = spark.createDataFrame([(0.0625,), (0.5015,), (0.1234,)], "x double")
    assert [r[0] for r in df.select(recode.round_half_even("x", 3)).collect()] == [0.062, 0.501, 0.123]


def test_target_statistics_and_train_only_fit(spark):
    df = spark.createDataFrame([("a", 0, "train"), ("a", 1, "train"), ("b", 1, "test")], "job string, y int, split string")
    stats = {(r.value, m): r.te for m in features.TARGET_METHODS
             for r in features.target_statistics(df, ["job"], method=m).collect()}
    assert stats[("a", "mean")] == 0.5 and stats[("b", "mean")] == 1.0
    assert stats[("a", "median")] == 0.5 and stats[("b", "median")] == 1.0
    assert stats[("a", "std")] == pytest.approx(0.707107, abs=1e-6) and stats[("b", "std")] is None
    train_stats = features.target_statistics(df.where("split = 'train'"), ["job"])
    enc = {r.job: r.job_te for r in features.attach_target_encodings(df, train_stats, ["job"]).collect()}
    assert enc["a"] == 0.5 and enc["b"] is None
    with pytest.raises(ValueError):
        features.target_statistics(df, ["job"], method="mode")


def test_split_sizes_and_population_scaling(spark):
    df = spark.range(11).withColumnRenamed("id", "contact_id")
    split = ranking.train_test_split(df, "contact_id", 0.2, 11)
    assert split.where("split = 'test'").count() == 3
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    params = scaling.fit_standard_scaler(train, ["x"])
    test = spark.createDataFrame([(4.0,), (None,)], "x double")
    out = [r.x for r in scaling.apply_standard_scaler(train.unionByName(test), params).collect()]
    assert out[:4] == pytest.approx([-1.224745, 0.0, 1.224745, 2.449490], abs=1e-6) and out[4] is None


def test_split_leaves_rows_in_place_and_counts_equal_keys_exactly(spark):
    df = spark.range(500).withColumnRenamed("id", "contact_id")
    split = ranking.train_test_split(df, "contact_id", 0.2, 11)
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    ranked = ranking.hash_rank(df, "contact_id", 11, "split", 500).where("rank < 100")
    assert sorted(r[0] for r in split.where("split = 'test'").select("contact_id").collect()) == sorted(r.contact_id for r in ranked.collect())
    for keys in ([7] * 10, [None] * 3 + [1, 2]):
        rows = spark.createDataFrame([(k,) for k in keys], "contact_id long")
        assert ranking.train_test_split(rows, "contact_id", 0.2, 11).where("split = 'test'").count() == len(keys) // 5


def test_class_weights_example(spark):
    from termsight.plans.features import class_weights
    df = spark.createDataFrame([(0,)] * 24 + [(1,)] * 6, "y int")
    w = {r.y: (r.n_rows, r.weight) for r in class_weights(df).collect()}
    assert w == {0: (24, 0.625), 1: (6, 2.5)}
