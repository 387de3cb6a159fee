import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import calls
from termsight.plans import contacts


def usable(column, value):
    if column in schema.CATEGORIES and value is not None:
        value = value.strip(" \t\n\r\f\v").lower()
        return value if value in schema.CATEGORIES[column] else None
    return value


def history(rows):
    """Each call against every other call of its client."""
    out = {}
    for r in rows:
        earlier = [o for o in rows if o.client_id == r.client_id and o.campaign_id != r.campaign_id and o.contacted_at < r.contacted_at]
        most = {}
        for o in earlier:
            most[o.campaign_id] = max(most.get(o.campaign_id, 0), 1 if o.campaign is None else o.campaign)
        if not earlier:
            out[r.contact_id] = (999, 0, "nonexistent")
            continue
        last = max(earlier, key=lambda o: (o.contacted_at, o.contact_id))
        outcome = {"yes": "success", "no": "failure", None: None}[last.y]
        out[r.contact_id] = ((r.contacted_at.date() - last.contacted_at.date()).days, sum(most.values()), outcome)
    return out


def test_calls_logged_twice_are_merged(spark, odd_dir):
    groups = {}
    for r in spark.read.parquet(f"{odd_dir}/campaign_contacts.parquet").collect():
        groups.setdefault((r.client_id, r.campaign_id, r.contacted_at), []).append(r)
    found = contacts.clean_contacts(spark, odd_dir).collect()
    assert len(found) == len(groups) and max(r.n_ids for r in found) > 1
    for r in found:
        copies = sorted(groups[r.client_id, r.campaign_id, r.contacted_at], key=lambda c: c.contact_id)
        assert r.contact_id == copies[0].contact_id and r.n_ids == len({c.contact_id for c in copies})
        for column in schema.SOURCE_COLUMNS:
            values = [v for v in (usable(column, c[column]) for c in copies) if v is not None]
            assert r[column] == (values[0] if values else None), column


def test_cleaning_again_changes_only_the_number_of_ids(spark, odd_dir):
    once = contacts.clean_contacts(spark, odd_dir)
    again = calls.merge_calls(once)
    assert once.drop("n_ids").exceptAll(again.drop("n_ids")).count() == 0
    assert again.where("n_ids != 1").count() == 0


def test_history_equals_brute_force(spark, odd_dir):
    rows = contacts.clean_contacts(spark, odd_dir).collect()
    by_client = {}
    for r in rows:
        by_client.setdefault(r.client_id, []).append(r)
    expected = {k: v for group in by_client.values() for k, v in history(group).items()}
    assert {r.contact_id: tuple(r)[1:] for r in contacts.client_history_features(spark, odd_dir).collect()} == expected
    assert len({v[2] for v in expected.values()}) >= 3


@pytest.mark.parametrize("days", [3, 400])
def test_history_of_a_client_with_many_calls(spark, days):
    """Made-up calls of two clients, many of them at the same time."""
    rng = random.Random(days)
    start = dt.datetime(2025, 1, 30, 22)
    data = [(i, i % 7 == 0 and 2 or 1, rng.randint(1, 6), start + dt.timedelta(hours=8 * rng.randint(0, 3 * days)),
             rng.choice([None, 1, 2, 5, 9]), rng.choice(["yes", "no", "no", None])) for i in range(900)]
    frame = spark.createDataFrame(data, "contact_id long, client_id long, campaign_id long, contacted_at timestamp, campaign int, y string")
    expected = {k: v for c in (1, 2) for k, v in history([r for r in frame.collect() if r.client_id == c]).items()}
    assert {r.contact_id: tuple(r)[1:] for r in calls.client_history(frame).collect()} == expected
    assert calls.client_history(frame.where(F.lit(False))).collect() == []
