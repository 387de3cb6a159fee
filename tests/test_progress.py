import datetime as dt

import pytest
from pyspark.sql import functions as F

from termsight.plans import streams
from termsight.streaming import progress
from tests.oracle import assert_matches


def test_whole_table_equals_one_batch_query(spark, odd_dir):
    assert_matches(streams.live_campaign_progress(spark, odd_dir), odd_dir, "live_campaign_progress")


def test_restarts_and_late_rows_change_nothing(spark, small_dir, tmp_path):
    """Files arrive one by one, with a stop after each and one in the middle of a batch."""
    contacts = spark.read.parquet(f"{small_dir}/campaign_contacts.parquet")
    campaigns = spark.read.parquet(f"{small_dir}/campaigns.parquet")
    source, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    part = F.pmod(F.xxhash64("contact_id", "loaded_at"), F.lit(3))
    seen = []
    for number in range(4):
        # The last delivery repeats the first one.
        contacts.where(part == number % 3).coalesce(1).write.mode("append").parquet(source)
        query = progress.start_campaign_progress(spark, source, out, checkpoint, contacts.schema, files_per_trigger=1)
        query.awaitTermination()
        seen.append(progress.read_progress(spark, out, campaigns).agg(F.sum("contacts")).first()[0])
        if number == 1:
            # As after a crash before the commit: the batch runs again and replaces its additions.
            newest = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
            newest.unlink()
            newest.with_name(f".{newest.name}.crc").unlink()
    expected = progress.daily_counts(contacts.dropDuplicates(["contact_id"])).collect()
    found = progress.read_progress(spark, out, campaigns).select("campaign_id", "call_date", "contacts", "subscribers").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected))
    assert seen[0] < seen[1] < seen[2] == seen[3] == sum(r.contacts for r in expected)


@pytest.mark.parametrize("planned", [None, 0, 4])
def test_share_of_planned_calls(spark, tmp_path, planned):
    """Made-up contacts of one campaign, two of them on the same day."""
    rows = [(i, 1, dt.datetime(2025, 3, day, 12), y) for i, (day, y) in enumerate([(1, "yes"), (3, None), (3, "YES")])]
    progress.daily_counts(spark.createDataFrame(rows, "contact_id long, campaign_id long, contacted_at timestamp, y string")) \
        .write.parquet(f"{tmp_path}/batch_id=0")
    campaigns = spark.createDataFrame([(2 if planned is None else 1, planned or 0)], "campaign_id long, planned_contacts long")
    found = [tuple(r)[2:] for r in progress.read_progress(spark, str(tmp_path), campaigns).orderBy("call_date").collect()]
    assert found == [(1, 1, 1, 0.25 if planned else None), (2, 0, 3, 0.75 if planned else None)]
