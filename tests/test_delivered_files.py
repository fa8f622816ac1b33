"""Files as delivered, and reports on small tables with answers worked out by hand."""

import datetime as dt

import pytest

from quarry.plans import credit, indicators, recruit, survey
from quarry.plans import star_queries as q
from quarry.plans import warehouse as wh
from quarry.sources import tables
from quarry.sources.store import TableStore


def _file(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return f"{folder}/{name}"


def test_text_of_a_file_stays_as_it_is(spark, scratch):
    path = _file(scratch, "a.csv", 'zip,note\n01001,"two\r\nlines, ""quoted"""\n00020,\n3, x \n4,""\n')
    rows = tables.read_csv(spark, path, multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("01001", 'two\r\nlines, "quoted"'), ("00020", None), ("3", " x "), ("4", "")]


def test_applications_are_named_by_position(spark, scratch):
    path = _file(scratch, "a.csv", 'b,30.83,0,u,g,w,v,1.25,t,t,1,f,g,00202,0,+\n?,?,4.46,u,g,q,h,3.04,t,t,6,f,g,00043,560,-\n')
    first, second = credit.read_applications(spark, path).collect()
    assert (first.gender, first.age, first.zip_code, first.approval_status) == ("b", 30.83, "00202", "+")
    assert (second.gender, second.age, second.credit_score, second.income) == (None, None, 6, 560)


def _answers(folder, rows):
    head = ";".join(["ID", *[f"Section 5 of 6 [{c}]" for c in [*recruit.ITEMS, "referral_code"]]])
    return _file(folder, "answers.csv", "\n".join([head, *[";".join([str(i), *cells, *[""] * (51 - len(cells))]) for i, cells in rows]]) + "\n")


def test_recruits_meet_their_departments_by_id(spark, scratch):
    answers = _answers(scratch, [(2, ["(1,5)", "( 2 , 3 )"]), (1, ["(3,40)", "(1,99999999999999999999)", "(99999999999999999999,1)"]), (2, ["(1,5)", "( 2 , 3 )"]), (3, ["(7,1)"])])
    departments = _file(scratch, "departments.csv", '﻿ID;Department\r\n1;"Web dev"\r\n2;Visual\r\n9;Visual\r\n')
    got = recruit.screen_from_files(spark, answers, departments, f"{scratch}/reports").collect()
    assert sorted((r.id, r.department, r.extraversion, r.agreeableness, r.conscientiousness, r.risk) for r in got) == [
        (1, "Web Dev", 0, 0, 40, "low_risk"), (2, "Visual", 5, 3, 0, "high_risk"), (3, None, 0, 0, 0, "high_risk")]
    reports = TableStore(spark, f"{scratch}/reports")
    assert "referral_code" in {r[0] for r in reports.read("report_empty_columns").collect()}
    counts = {r.risk: (r["Visual"], r["Web Dev"]) for r in reports.read("report_risk_counts").collect()}
    assert counts == {"high_risk": (1, 0), "low_risk": (0, 1)}


def test_a_recruit_with_two_different_answers_is_an_error(spark, scratch):
    answers = _answers(scratch, [(1, ["(1,5)"]), (1, ["(1,3)"])])
    departments = _file(scratch, "departments.csv", "ID;Department\n1;Visual\n")
    with pytest.raises(AssertionError, match="different answers"):
        recruit.screen_from_files(spark, answers, departments, f"{scratch}/reports")


def test_empty_columns_of_the_panel_are_reported(spark):
    columns = [*indicators.IDS, *indicators.YEAR_COLUMNS, "footnotes"]
    row = lambda code, **cells: tuple(cells.get(c, {"countrycode": code, "seriescode": 749, "country": "x", "series": "s"}.get(c)) for c in columns)
    types = {"countrycode": "int", "seriescode": "int"}
    wide = spark.createDataFrame([row(1, y1990="1.5", y1991=" "), row(2, y2000="-2")], ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))
    assert {r[0] for r in indicators.empty_columns(wide).collect()} == {"mdg", "footnotes", *indicators.YEAR_COLUMNS} - {"y1990", "y2000"}
    long = indicators.long_clean(wide).collect()
    assert len(long) == 44 and {(r.countrycode, r.year, r.value) for r in long if r.value is not None} == {(1, 1990, 1.5), (2, 2000, -2.0)}


def test_delivery_days_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # One day and 1.5 seconds over the start of summer time in New York.
    times = spark.createDataFrame([(dt.datetime(2018, 3, 10, 12), dt.datetime(2018, 3, 11, 12, 0, 1, 500_000))], "a timestamp_ntz, b timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert times.select(q.days_between("a", "b"), q.days_between("b", "a")).first()[:] == pytest.approx((1 + 1.5 / 86400, -1 - 1.5 / 86400), rel=1e-12)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_points_of_reported_income_sources(spark):
    flags = survey.INCOME_FLAGS
    row = lambda i, x, y, *chosen: (i, x, y, *[int(f in chosen) for f in flags])
    valid = spark.createDataFrame([row(1, 35.5, -6.25, flags[0], flags[2]), row(2, None, -6.0, flags[0]), row(3, 30.0, -5.0)],
                                  "respondent_id long, longitude double, latitude double, " + ", ".join(f"{f} int" for f in flags))
    assert sorted(map(tuple, survey.income_points(valid).collect())) == [(1, flags[0], 35.5, -6.25), (1, flags[2], 35.5, -6.25)]


def test_rows_that_break_a_constraint_are_never_shown(spark, data_dir, scratch, monkeypatch):
    src = wh.read_marketplace(spark, f"{data_dir}/sf0.001")
    broken = spark.createDataFrame([("dim_orders", 3)], "table_name string, violations long")
    with monkeypatch.context() as patched:
        patched.setattr(wh, "load_constraint_report", lambda *_: broken)
        with pytest.raises(wh.ConstraintViolation):
            wh.warehouse_full_load(spark, src, scratch)
    assert all(wh.read_star(TableStore(spark, scratch)).table(name).isEmpty() for name in wh.STAR_TABLES)
    assert {r.table_name: r.row_count for r in wh.warehouse_full_load(spark, src, scratch).collect()}["dim_date"] == 1461
    assert wh.read_star(TableStore(spark, scratch)).fact_order_items.count() > 0
