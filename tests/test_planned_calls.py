import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations as subsets

import pytest
from pyspark.sql import functions as F

from termsight import schema
from termsight.operators import calls, combinations, completion
from termsight.plans import contacts, segments

INDICATORS = ["euribor3m", "emp_var_rate", "cons_price_idx", "cons_conf_idx", "nr_employed"]


def period(column, moment):
    return moment.date() if column == "euribor3m" else moment.date().replace(day=1)


def usual_values(rows):
    counts = defaultdict(Counter)
    for r in rows:
        for c in INDICATORS:
            if r[c] is not None:
                counts[c, period(c, r.contacted_at)][r[c]] += 1
    return {k: min(v, key=lambda x: (-v[x], x)) for k, v in counts.items()}


def cleaned(column, value):
    if column in schema.CATEGORIES and value is not None:
        value = value.strip(" \t\n\r\f\v").lower()
        return value if value in schema.CATEGORIES[column] else None
    return value


def test_completed_prospects_equal_brute_force(spark, odd_dir):
    known = contacts.clean_contacts(spark, odd_dir).collect()
    by_client, usual = defaultdict(list), usual_values(known)
    for r in sorted(known, key=lambda r: (r.contacted_at, r.contact_id)):
        by_client[r.client_id].append(r)
    source = {r.prospect_id: r for r in spark.read.parquet(f"{odd_dir}/prospect_contacts.parquet").collect()}
    found = contacts.complete_prospects(spark, odd_dir).collect()
    assert len(found) == len(source)
    filled_columns = Counter()
    for r in found:
        raw, n = source[r.prospect_id], 0
        for c in raw.__fields__:
            value = want = cleaned(c, raw[c])
            if value is None:
                if c in completion.CLIENT_ATTRIBUTES:
                    earlier = [k[c] for k in by_client[r.client_id] if k.contacted_at < r.listed_at and k[c] is not None]
                    want = earlier[-1] if earlier else None
                elif c == "month":
                    want = schema.MONTHS[r.planned_call_at.month - 1]
                elif c == "day_of_week":
                    want = schema.WEEKDAYS[r.planned_call_at.weekday()]
                elif c in INDICATORS:
                    want = usual.get((c, period(c, r.planned_call_at)))
                filled_columns[c] += want is not None
                n += want is not None
            assert r[c] == want, c
        assert r.n_filled == n
    assert filled_columns["month"] and sum(filled_columns[c] for c in completion.CLIENT_ATTRIBUTES) > 0


def test_completing_again_fills_nothing(spark, odd_dir):
    once = contacts.complete_prospects(spark, odd_dir).drop("n_filled")
    again = completion.complete_prospects(once, contacts.clean_contacts(spark, odd_dir))
    assert again.where("n_filled > 0").count() == 0 and again.drop("n_filled").exceptAll(once).count() == 0


def test_latest_known_value_of_simultaneous_and_daily_calls(spark):
    """Made-up calls of one client over several days, some at the very time a prospect was listed."""
    start = dt.datetime(2025, 3, 1, 12)
    rows = [(i, 1, start + dt.timedelta(hours=6 * (i % 40)), None if i % 3 else i) for i in range(200)]
    made = spark.createDataFrame(rows, "contact_id long, client_id long, contacted_at timestamp, age int")
    listed = [(k, 1 + k // 60, start + dt.timedelta(hours=5 * k - 10)) for k in range(61)]
    moments = spark.createDataFrame(listed, "prospect_id long, client_id long, listed_at timestamp")
    expected = {}
    for k, client, at in listed:
        earlier = [(t, i, age) for i, c, t, age in rows if c == client and t < at and age is not None]
        expected[k] = max(earlier)[2] if earlier else None
    assert dict(map(tuple, completion.latest_known(moments, made, ["age"]).collect())) == expected


def test_rule_check_equals_brute_force(spark, odd_dir, tmp_path):
    once = {r.contact_id: r for r in spark.read.parquet(f"{odd_dir}/campaign_contacts.parquet").collect()}.values()
    usual, expected, broken = usual_values(once), defaultdict(lambda: [0, 0]), set()
    for r in once:
        for c in [*schema.CATEGORIES, "duration", "campaign", "pdays", *INDICATORS]:
            v, cell = r[c], expected[r.loaded_at.date().replace(day=1), c]
            if v is None:
                continue
            wrong = (v != schema.MONTHS[r.contacted_at.month - 1] if c == "month" else
                     v != schema.WEEKDAYS[r.contacted_at.weekday()] if c == "day_of_week" else
                     v not in schema.CATEGORIES[c] if c in schema.CATEGORIES else
                     v < 0 or v == 0 and r.y == "yes" if c == "duration" else
                     v < 1 if c == "campaign" else
                     v < 0 or v == 999 and (r.previous or 0) > 0 if c == "pdays" else
                     v != usual[c, period(c, r.contacted_at)])
            cell[0], cell[1] = cell[0] + 1, cell[1] + wrong
            if wrong:
                broken.add((r.contact_id, c))
    found = contacts.contact_rule_check(spark, odd_dir, str(tmp_path)).collect()
    assert {(r.load_month, r.column_name): [r.n_values, r.n_broken] for r in found} == dict(expected)
    written = spark.read.parquet(f"{tmp_path}/broken").select("contact_id", "column_name").collect()
    assert len(written) == len(broken) > 0 and set(map(tuple, written)) == broken


def test_segments_equal_brute_force(spark, odd_dir):
    rows = contacts.clean_contacts(spark, odd_dir).where("y is not null").collect()
    total, yes = Counter(), Counter()
    for r in rows:
        low = next((lo for lo, hi in zip(schema.AGE_EDGES, schema.AGE_EDGES[1:]) if r.age is not None and lo < r.age <= hi), None)
        values = {**r.asDict(), "age_grp": low and f"({low}, {schema.AGE_EDGES[schema.AGE_EDGES.index(low) + 1]}]"}
        parts = [f"{a}={values[a]}" for a in combinations.ATTRIBUTES if values[a] is not None]
        for k in range(4):
            for chosen in subsets(parts, k):
                total[chosen] += 1
                yes[chosen] += r.y == "yes"
    found = {r.segment: r for r in segments.target_segments(spark, odd_dir).collect()}
    assert len(found) == sum(len(s) >= 2 for s in total)
    for chosen, n in total.items():
        if len(chosen) < 2:
            continue
        r, rate = found[" & ".join(chosen)], yes[chosen] / n
        best = max(yes[s] / total[s] for k in range(len(chosen)) for s in subsets(chosen, k))
        lower = (rate + 9 / (2 * n) - 3 * math.sqrt(rate * (1 - rate) / n + 9 / (4 * n * n))) / (1 + 9 / n)
        assert (r.n, r.n_yes, r.rate, r.parts_rate) == (n, yes[chosen], rate, best)
        assert r.lower == pytest.approx(lower, abs=1e-12) and r.stands_out == (r.lower > best)


def test_call_effort_equals_brute_force(spark, odd_dir):
    last = {}
    for r in contacts.clean_contacts(spark, odd_dir).collect():
        if (r.client_id, r.campaign_id) not in last or r.contacted_at > last[r.client_id, r.campaign_id].contacted_at:
            last[r.client_id, r.campaign_id] = r
    rows = [(r.campaign, r.y == "yes") for r in last.values() if r.campaign is not None and r.campaign >= 1 and r.y is not None]
    found = {r.call_no: tuple(r)[1:] for r in segments.call_effort(spark, odd_dir).collect()}
    assert set(found) == {n for n, _ in rows}
    for c, row in found.items():
        made, won = sum(n >= c for n, _ in rows), sum(n == c and y for n, y in rows)
        assert row == (made, won, won / made, sum(n - c for n, _ in rows if n > c), sum(n > c and y for n, y in rows))
    assert calls.call_effort(contacts.clean_contacts(spark, odd_dir).where(F.lit(False))).collect() == []
