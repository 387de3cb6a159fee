import pytest
from termsight.sources import csv_lines


def test_csv_binds_by_header_name_and_quarantines(spark):
    header_a = '"age";"job";"marital";"education";"default";"housing";"loan";"contact";"month";"day_of_week";' \
               '"duration";"campaign";"pdays";"previous";"poutcome";"emp.var.rate";"cons.price.idx";' \
               '"cons.conf.idx";"euribor3m";"nr.employed";"y"'
    names = [f.strip('"') for f in header_a.split(";")]
    order_b = names[::-1]
    header_b = "\ufeff" + ";".join(f'"{n}"' for n in order_b)
    rec = {"age": "41", "job": '"admin."', "marital": '" married"', "education": '"basic.4y"', "default": '"no"',
           "housing": '"yes"', "loan": '"no"', "contact": '"cellular"', "month": '"may"', "day_of_week": '"mon"',
           "duration": "120", "campaign": "2", "pdays": "999", "previous": "0", "poutcome": '"nonexistent"',
           "emp.var.rate": "1.1", "cons.price.idx": "93.994", "cons.conf.idx": "-36.4", "euribor3m": "4.857",
           "nr.employed": "5191", "y": '"no"'}
    line_a = ";".join(rec[n] for n in names)
    line_b = ";".join(rec[n] for n in order_b) + "\r"
    bad_age = line_a.replace("41;", '"41 years";', 1)
    rows = [(1, "a.csv", 1, header_a), (2, "a.csv", 2, line_a), (3, "a.csv", 3, ""), (4, "a.csv", 4, header_a),
            (5, "a.csv", 5, bad_age), (6, "a.csv", 6, "# junk;" + "x" * 50), (7, "b.csv", 1, header_b),
            (8, "b.csv", 2, line_b), (9, "b.csv", 3, "1;2;3")]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")
    step = csv_lines.parse_contact_lines(lines)
    good = {(r.file_name, r.line_no): r for r in step.accepted.collect()}
    assert set(good) == {("a.csv", 2), ("b.csv", 2)}
    a, b = good[("a.csv", 2)], good[("b.csv", 2)]
    assert a.asDict() | {"file_name": "", "line_no": 0} == b.asDict() | {"file_name": "", "line_no": 0}
    assert a.marital == " married" and a.credit_default == "no" and a.emp_var_rate == 1.1 and a.y == "no"
    bad = {(r.file_name, r.line_no): r.reason for r in step.rejected.collect()}
    assert bad[("a.csv", 5)] == "bad integer age"
    assert set(bad) == {("a.csv", 5), ("a.csv", 6), ("b.csv", 3)}
