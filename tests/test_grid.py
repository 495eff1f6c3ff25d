"""Grid operators on small made-up sheets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laborpanel.operators.grid import (
    drop_columns,
    drop_rows_by_label,
    header_conformance,
    promote_header,
    rename_positional,
    replace_sentinel,
    sheet_file_profile,
    trim_rows,
)
from laborpanel.plans.ingest import ingest_employment_sheets
from laborpanel.schemas import GRID_SCHEMA

HEADER = ["Area Code", "State Code", "County Code", "Area Title", "Year", None, "Force", "Employed", "Unemployed", "Rate"]


def sheet(name, n_data, start=0):
    rows = [(name, 0, HEADER)]
    rows += [(name, i, [f"pre {i}"] + [None] * 9) for i in range(1, 6)]
    for k in range(n_data):
        code = f"{start + k:03d}"
        rows.append(
            (name, 6 + k, [f"CT01{code}", "01", code, f"Town {k}, AL", "2015", None, "100", "90", "10", "10.0"])
        )
    last = 6 + n_data
    rows += [(name, last + j, [f"foot {j}"] + [None] * 9) for j in range(3)]
    return rows


def test_trim_keeps_each_files_own_data_rows(spark):
    rows = sheet("laucnty15_a.xlsx", 4) + sheet("laucnty15_b.xlsx", 1) + sheet("laucnty15_c.xlsx", 0)
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    kept = trim_rows(grid, 5, 3).groupBy("file").count().collect()
    assert {r["file"]: r["count"] for r in kept} == {"laucnty15_a.xlsx": 4, "laucnty15_b.xlsx": 1}


def test_short_sheet_keeps_nothing(spark):
    rows = [("short.xlsx", i, ["x"]) for i in range(9)]
    assert trim_rows(spark.createDataFrame(rows, GRID_SCHEMA), 5, 3).count() == 0


def test_replace_sentinel_whole_cells_only(spark):
    grid = spark.createDataFrame([("f.xlsx", 6, ["N.A.", "n.a.", " N.A.", "N.A.x", None])], GRID_SCHEMA)
    assert replace_sentinel(grid).first()["cells"] == ["0", "n.a.", " N.A.", "N.A.x", None]
    assert replace_sentinel(grid, value=None).first()["cells"] == [None, "n.a.", " N.A.", "N.A.x", None]


def test_ingest_sentinel_suffix_and_quarantine(spark):
    rows = sheet("laucnty05_00001.xlsx", 3) + sheet("laucnty05_00002.csv", 2) + sheet("laucnty05_00003.XLSX", 2)
    rows[6] = ("laucnty05_00001.xlsx", 6, ["CT01001", "01", "001", "T, AL", "2005.0", None, "N.A.", "N.A.", "N.A.", "N.A."])
    rows[7] = ("laucnty05_00001.xlsx", 7, ["CT01002", "1", None, "U, AL", None, None, "1,000", "900", "100", "n.a."])
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    good, bad = ingest_employment_sheets(grid)
    good_rows = {r["row_no"]: r for r in good.collect()}
    assert set(good_rows) == {6, 8}
    assert good_rows[6]["year"] == 2005 and good_rows[6]["labor_force"] == 0
    assert good_rows[6]["unemployment_rate"] == 0.0 and good_rows[6]["period"] == 2005
    q = bad.collect()
    assert len(q) == 1 and q[0]["row_no"] == 7
    assert q[0]["bad_columns"] == ["labor_force", "unemployment_rate"]
    assert q[0]["cells"][6] == "1,000"


def test_drop_rows_by_label_reports_files_missing_a_label(spark):
    full = [("a.xlsx", i, [f"r{i}"]) for i in range(8)]
    gap = [("b.xlsx", i, [f"r{i}"]) for i in range(8) if i != 3]
    kept, errors = drop_rows_by_label(spark.createDataFrame(full + gap, GRID_SCHEMA), [0, 1, 2, 3])
    assert sorted(r["row_no"] for r in kept.collect()) == [5, 6, 7]
    err = errors.collect()
    assert [(r["file"], r["missing_labels"]) for r in err] == [("b.xlsx", [2])]


def test_promote_header_names_blank_cells(spark):
    grid = spark.createDataFrame(sheet("f.xlsx", 1), GRID_SCHEMA)
    table = promote_header(grid)
    assert table.columns[:3] == ["file", "row_no", "Area Code"]
    assert "Unnamed: 5" in table.columns
    with pytest.raises(ValueError):
        drop_columns(table, ["no such column"])
    dropped = drop_columns(table, ["Unnamed: 5"])
    with pytest.raises(ValueError):
        rename_positional(dropped, ["a", "b"])


def test_promote_header_lines_workbooks_up_by_name(spark):
    rows = [
        ("a.xlsx", 0, ["Code", "", "Rate", "Rate"]), ("a.xlsx", 1, ["1", "x", "2.5", "3.5"]),
        ("b.xlsx", 0, ["Rate", "Code", "Note", None]), ("b.xlsx", 1, ["4.5", "2", "n", "y"]), ("b.xlsx", 2, ["5.5"]),
        ("c.xlsx", 3, ["no", "header"]),
    ]
    table = promote_header(spark.createDataFrame(rows, GRID_SCHEMA))
    assert table.columns == ["file", "row_no", "Code", "Rate", "Unnamed: 1", "Note", "Rate.1", "Unnamed: 3"]
    assert sorted(map(tuple, table.collect())) == [
        ("a.xlsx", 1, "1", "2.5", "x", None, "3.5", None),
        ("b.xlsx", 1, "2", "4.5", None, "n", None, "y"),
        ("b.xlsx", 2, None, "5.5", None, None, None, None),
        ("c.xlsx", 3, None, None, None, None, None, None),
    ]
    assert promote_header(spark.createDataFrame(rows, GRID_SCHEMA), ["Note"]).columns == ["file", "row_no", "Note"]


def test_header_conformance(spark):
    other = [("laucnty16_x.xlsx", 0, HEADER[:5] + ["spacer"] + HEADER[6:])]
    no_header = [("laucnty16_y.xlsx", 1, ["x"])]
    grid = spark.createDataFrame(sheet("laucnty15_a.xlsx", 1) + other + no_header, GRID_SCHEMA)
    got = {r["file"]: r for r in header_conformance(grid).collect()}
    assert got["laucnty15_a.xlsx"]["matches"] and got["laucnty15_a.xlsx"]["spacer_blank"]
    assert not got["laucnty16_x.xlsx"]["matches"] and not got["laucnty16_x.xlsx"]["spacer_blank"]
    assert not got["laucnty16_y.xlsx"]["has_header"] and got["laucnty16_y.xlsx"]["width"] is None
    # Without a header in the first workbook there is nothing to match.
    headless = spark.createDataFrame([("a.xlsx", 1, ["x"]), *sheet("laucnty15_a.xlsx", 1)], GRID_SCHEMA)
    assert not any(r["matches"] for r in header_conformance(headless).collect())


def test_sheet_file_profile_counts_repeats_and_missing_markers(spark):
    rows = sheet("laucnty15_a.xlsx", 3)
    rows[7] = ("laucnty15_a.xlsx", 7, list(rows[6][2]))  # an exact repeat of the first data row
    rows[8] = ("laucnty15_a.xlsx", 8, rows[8][2][:6] + ["N.A.", "N.A.", "N.A.", "N.A."])
    prof = sheet_file_profile(spark.createDataFrame(rows, GRID_SCHEMA)).first()
    assert (prof["rows"], prof["max_row_no"], prof["data_rows"]) == (12, 11, 3)
    assert (prof["na_rows"], prof["repeated_rows"], prof["accepted"]) == (1, 1, True)


def test_grid_without_data_gives_empty_outputs(spark):
    grid = spark.createDataFrame([], GRID_SCHEMA)
    good, bad = ingest_employment_sheets(grid)
    assert good.count() == 0 and bad.count() == 0
    assert sheet_file_profile(grid).filter(F.col("rows") > 0).count() == 0


def test_leading_and_trailing_drops_are_per_file(spark):
    from laborpanel.operators.grid import drop_leading_rows, drop_trailing_rows

    rows = [("a.xlsx", i, [str(i)]) for i in range(10)] + [("b.xlsx", i, [str(i)]) for i in range(7)]
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    lead = {(r["file"], r["row_no"]) for r in drop_leading_rows(grid, 5).collect()}
    assert lead == {("a.xlsx", i) for i in range(6, 10)} | {("b.xlsx", 6)}
    tail = drop_trailing_rows(grid, 3).groupBy("file").agg(F.max("row_no").alias("m")).collect()
    assert {r["file"]: r["m"] for r in tail} == {"a.xlsx": 6, "b.xlsx": 3}
    both = drop_trailing_rows(drop_leading_rows(grid, 5), 3).collect()
    assert sorted(r["row_no"] for r in both if r["file"] == "a.xlsx") == [6]
