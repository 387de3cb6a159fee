import pytest

from termsight.operators import dedup
from termsight.plans import contacts, segments
from tests.oracle import assert_matches

CONTACT_QUERIES = {
    "deduplicate_contacts": contacts.deduplicate_contacts,
    "duplicate_summary": contacts.duplicate_summary,
    "duplicate_groups": contacts.duplicate_groups,
    "preview_contacts": contacts.preview_contacts,
    "dense_row_ids": contacts.dense_row_ids,
    "contact_bins": contacts.contact_bins,
    "duration_bins": contacts.duration_bins,
    "age_gated_duration_bins": contacts.age_gated_duration_bins,
    "column_profile": contacts.column_profile,
    "segment_profile": segments.segment_profile,
    "class_balance": segments.class_balance,
    "class_counts_by_category": segments.class_counts_by_category,
    "group_sizes": segments.group_sizes,
    "conversion_rate": segments.conversion_rate,
    "aligned_counts": segments.aligned_counts,
    "conversion_by_campaign": segments.conversion_by_campaign,
    "repeat_client_conversion": segments.repeat_client_conversion,
    "late_load_profile": contacts.late_load_profile,
}


@pytest.mark.parametrize("name", sorted(CONTACT_QUERIES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_matches(CONTACT_QUERIES[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", ["segment_profile", "deduplicate_contacts", "dense_row_ids"])
def test_matches_reference_sql_on_tiny_scale(spark, tiny_dir, name):
    assert_matches(CONTACT_QUERIES[name](spark, tiny_dir), tiny_dir, name)


def test_one_hot_levels_and_zeros(spark):
    # Made-up rows with a case variant and a null category.
    df = spark.createDataFrame([(1, "admin."), (2, "Admin."), (3, None), (4, "admin.")], "id long, job string")
    from termsight.operators import profile
    out = profile.one_hot(df, "job").orderBy("id").toPandas()
    assert list(out.columns) == ["id", "job", "job_Admin_", "job_admin__2"]
    assert out["job_admin__2"].tolist() == [1, 0, 0, 1] and out["job_Admin_"].tolist() == [0, 1, 0, 0]


def test_one_hot_keeps_every_level_and_every_column_can_be_selected(spark):
    # Made-up levels: many, and some whose names differ only in characters that names cannot hold.
    levels = [f"level {i}" for i in range(1_100)] + ["a-b", "a.b", "a`b", "A b"]
    df = spark.createDataFrame([(v,) for v in levels], "job string")
    from termsight.operators import profile
    out = profile.one_hot(df, "job")
    assert len(out.columns) == 1 + len(levels)
    assert all(len(out.select(name).columns) == 1 for name in out.columns)
    sums = out.where("job in ('a-b', 'a.b', 'a`b', 'A b')").groupBy().sum("job_A_b", "job_a_b_2", "job_a_b_3", "job_a_b_4").first()
    assert list(sums) == [1, 1, 1, 1]


def test_eda_report_sections(spark, tiny_dir):
    from termsight.plans import report
    sections = {r.section: r.rows for r in report.eda_report(spark, tiny_dir).collect()}
    assert sections["column_profile"] == 26 and sections["duplicate_summary"] == 1
    assert sections["correlation_matrix"] == 121 and sections["pairwise_regression"] == 3
    assert sections["sentinel_histograms"] == 40 and sections["log_duration_histogram"] == 10


def test_summary_tells_contacts_apart_by_short_keys(spark):
    """Made-up contacts; the same value in another attribute, beside a null, makes another contact."""
    rows = spark.createDataFrame([(1, "yes", None), (2, None, "yes"), (3, None, "yes"), (3, "yes", ""), (4, None, None)], "id long, a string, b string")
    summary = dedup.duplicate_summary(rows, "id", ["a", "b"])
    assert tuple(summary.first()) == (5, 4, 1, 1)
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [a#" in line]
