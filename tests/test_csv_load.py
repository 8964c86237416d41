"""Loading loan CSV lines, checked against a plain-Python parser of the same rules."""

from __future__ import annotations

import datetime as dt
import re
import uuid

import pytest
from pyspark.sql import functions as F

from loanbook import jobs
from loanbook.plans import loading as L
from loanbook.schemas import CSV_LINES, LOAN_CSV_COLUMNS, PAYMENT_CSV_COLUMNS, RAW_LOANS, RAW_PAYMENTS
from loanbook.session import shared_dir
from loanbook.sources.csv_lines import parse_lines
from loanbook.sources.raw import read_raw
from loanbook.sources.store import TableStore

LOAD_TIME = dt.datetime(2025, 1, 2, 6, 0, 0)
TYPES = {f.name: f.dataType.simpleString() for f in RAW_LOANS.fields}


def split_line(line: str) -> list[str] | None:
    """Fields of a line under the quoting rules, or None when it is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append(("q", "".join(buf)))
            i = j + 1
        else:
            j = i
            while j < n and line[j] not in ',"':
                j += 1
            if j < n and line[j] == '"':
                return None
            fields.append(("u", line[i:j]))
            i = j
        if i == n:
            return [text for _, text in fields]
        if line[i] != ",":
            return None
        i += 1


def convert(text: str | None, dtype: str):
    """(ok, value) for one field text under its raw type."""
    if text is None or text == "":
        return True, None
    if dtype == "bigint":
        return (True, int(text)) if re.fullmatch(r"[+-]?\d{1,18}", text) else (False, None)
    if dtype == "double":
        ok = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
        return (True, float(text)) if ok else (False, None)
    if dtype == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    return True, text


def expected_parse(rows):
    """(accepted {(file, line_no): values}, rejected {(file, line_no)}) for non-header lines."""
    accepted, rejected = {}, set()
    for file_name, line_number, line in rows:
        if line_number == 1:
            continue
        key = (file_name, line_number)
        fields = split_line(line) if line else None
        if fields is None or len(fields) != len(LOAN_CSV_COLUMNS):
            rejected.add(key)
            continue
        values, ok = [], True
        for name, text in zip(LOAN_CSV_COLUMNS, fields):
            good, value = convert(text if text != "" else None, TYPES[name])
            ok = ok and good
            values.append(value)
        if ok:
            accepted[key] = values
        else:
            rejected.add(key)
    return accepted, rejected


def header() -> str:
    return ",".join(LOAN_CSV_COLUMNS)


def good_fields(loan_id: str = "77", **over) -> list[str]:
    base = {name: "" for name in LOAN_CSV_COLUMNS}
    base.update(loan_id=loan_id, member_id="5", loan_amnt="1000.5", term='" 36 months"', grade="B",
                issue_d="2024-10-01", loan_status="Current", purpose="car", addr_state="CA",
                delinq_2yrs="0", last_pymnt_d="2024-12-01")
    base.update(over)
    return [base[name] for name in LOAN_CSV_COLUMNS]


def made_up_lines(spark):
    # Made-up CSV lines covering the quoting and typing rules, good and bad.
    lines = [
        ("a.csv", 1, header()),
        ("a.csv", 2, ",".join(good_fields())),
        ("a.csv", 3, ",".join(good_fields(loan_id="", emp_title='"Smith, ""Jr"" Co"'))),
        ("a.csv", 4, ",".join(good_fields(loan_id=""))),
        ("a.csv", 5, ""),
        ("a.csv", 6, ",".join(good_fields(loan_amnt="n/a"))),
        ("a.csv", 7, ",".join(good_fields(issue_d="Dec-2024"))),
        ("a.csv", 8, ",".join(good_fields()[:20])),
        ("a.csv", 9, ",".join(good_fields(emp_title='"unclosed'))),
        ("a.csv", 10, ",".join(good_fields(emp_title='mid"quote'))),
        ("a.csv", 11, ",".join(good_fields(loan_id="78", title='""'))),
        ("a.csv", 12, ",".join(good_fields() + [""])),
        *[("a.csv", 13 + i, ",".join(good_fields(loan_amnt=text))) for i, text in enumerate(["100d", "NaN", "Infinity", "0x1p3"])],
        ("a.csv", 17, ",".join(good_fields(application_type='"Joint"')) + "\r"),
        ("b.csv", 1, header()),
        ("b.csv", 2, ",".join(good_fields(loan_id="", emp_title="Straße café"))),
        ("b.csv", 3, ",".join(good_fields(loan_id="9", delinq_2yrs="1.5"))),
        ("b.csv", 4, ",".join(good_fields(loan_id="", issue_d="2024-02-30"))),
    ]
    return spark.createDataFrame(lines, CSV_LINES)


def check_against_python(spark, lines_df, loans_df):
    rows = [tuple(r) for r in lines_df.collect()]
    accepted, rejected = expected_parse(rows)
    plan = L.plan_csv_load(parse_lines(lines_df, L.LOANS.fields), loans_df, LOAD_TIME)

    got_rejects = {(r["file_name"], r["line_number"]) for r in plan.rejects.collect()}
    assert got_rejects == rejected
    kept = {(r["file_name"], r["line_number"]): r["line"] for r in plan.rejects.collect()}
    by_key = {(f, n): line for f, n, line in rows}
    assert all(by_key[k] == v for k, v in kept.items())

    ids = {(r["file_name"], r["line_number"]): (r["loan_id"], r["assigned"]) for r in plan.ids.collect()}
    assert set(ids) == set(accepted)
    existing = {r["loan_id"] for r in loans_df.select("loan_id").collect()}
    supplied = {v[0] for v in accepted.values() if v[0] is not None}
    new_ids = [loan_id for loan_id, assigned in ids.values() if assigned]
    assert len(set(new_ids)) == len(new_ids)
    assert not set(new_ids) & (existing | supplied)
    for key, values in accepted.items():
        loan_id, assigned = ids[key]
        assert assigned == (values[0] is None)
        assert loan_id is not None
        if not assigned:
            assert loan_id == values[0]

    got_rows = plan.accepted.collect()
    assert len(got_rows) == len(accepted)
    assert plan.accepted.columns == [f.name for f in RAW_LOANS.fields] + ["file_name", "line_number"]
    by_id = {r["loan_id"]: r for r in got_rows}
    for key, values in accepted.items():
        row = by_id[ids[key][0]]
        for name, value in zip(LOAN_CSV_COLUMNS[1:], values[1:]):
            assert row[name] == value, (key, name, row[name], value)
        assert row["loaded_at"] == LOAD_TIME
    return plan


def test_made_up_lines(spark, sf_small):
    loans = read_raw(spark, sf_small, "raw_loans")
    plan = check_against_python(spark, made_up_lines(spark), loans)
    quoted = plan.accepted.where(F.col("emp_title").contains("Jr")).first()
    assert quoted["emp_title"] == 'Smith, "Jr" Co'
    assert plan.rejects.count() == 14


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_delivered_lines(spark, request, folder):
    raw_dir = request.getfixturevalue(folder)
    lines = read_raw(spark, raw_dir, "loan_csv_lines")
    check_against_python(spark, lines, read_raw(spark, raw_dir, "raw_loans"))


def test_registered_jobs_agree(spark, sf_mid):
    lines = read_raw(spark, sf_mid, "loan_csv_lines")
    non_header = lines.where("line_number != 1").count()
    accepted = jobs.trial_loan_csv_load(spark, sf_mid).count()
    assert accepted + jobs.loan_csv_rejects(spark, sf_mid).count() == non_header
    assert jobs.assign_loan_ids(spark, sf_mid).count() == accepted


def test_restart_skips_loaded_files(spark, sf_small):
    store = TableStore(spark, shared_dir(spark, "test-csv-load", uuid.uuid4().hex))
    loans = read_raw(spark, sf_small, "raw_loans")
    lines = made_up_lines(spark)
    first = L.load_csv(store, lines.where("file_name = 'a.csv'"), loans, LOAD_TIME)
    assert first.count() == 4
    again = L.load_csv(store, lines.where("file_name = 'a.csv'"), loans, LOAD_TIME)
    assert again.count() == 0
    second = L.load_csv(store, lines, loans, LOAD_TIME)
    assert second.count() == 1
    everything = L.grown(store, "raw_loans", loans)
    assert everything.count() == loans.count() + 5
    assert everything.select("loan_id").distinct().count() == loans.count() + 5
    assert store.read_all(L.LOANS.rejects).count() == 14
