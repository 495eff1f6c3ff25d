"""Workbook decoding on hand-built .xlsx packages with every kind of cell."""

from __future__ import annotations

import gc
import os
import zipfile

import pytest

from laborpanel.plans.ingest import ingest_workbook_folder
from laborpanel.sources import workbooks
from laborpanel.sources.workbooks import column_index, decode_workbook, decode_workbooks, number_text

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _package(path: str, sheet_xml: str, shared: list[str] | None):
    """Writes a workbook whose first sheet (by workbook order) is ``sheet_xml``.

    The first sheet is stored as ``sheet2.xml`` and listed second among the relationships, so the
    decoder has to follow the workbook's sheet order rather than file names.
    """
    workbook = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{DOC}"><sheets>'
        '<sheet name="Data" sheetId="1" r:id="rId7"/><sheet name="Other" sheetId="2" r:id="rId3"/>'
        "</sheets></workbook>"
    )
    wb_rels = (
        f'<Relationships xmlns="{RELS}">'
        f'<Relationship Id="rId3" Type="{DOC}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId7" Type="{DOC}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        + (f'<Relationship Id="rId9" Type="{DOC}/sharedStrings" Target="strings.xml"/>' if shared else "")
        + "</Relationships>"
    )
    root_rels = (
        f'<Relationships xmlns="{RELS}">'
        f'<Relationship Id="rId1" Type="{DOC}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    )
    other = f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>wrong sheet</t></is></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", wb_rels)
        z.writestr("xl/worksheets/sheet1.xml", other)
        z.writestr("xl/worksheets/sheet2.xml", sheet_xml)
        if shared:
            z.writestr("xl/strings.xml", f'<sst xmlns="{MAIN}">' + "".join(shared) + "</sst>")


def _sheet(rows: str, dimension: str | None = None) -> str:
    dim = f'<dimension ref="{dimension}"/>' if dimension else ""
    return f'<worksheet xmlns="{MAIN}">{dim}<sheetData>{rows}</sheetData></worksheet>'


def test_sheets_are_parsed_without_searching_for_cycles(tmp_path):
    _package(f"{tmp_path}/a.xlsx", _sheet('<row r="1"><c r="A1"><v>1</v></c></row>' * 5000), None)
    with open(f"{tmp_path}/a.xlsx", "rb") as f:
        data = f.read()
    searches = []
    gc.callbacks.append(lambda phase, info: searches.append(phase))
    try:
        first = next(decode_workbook(data))
    finally:
        gc.callbacks.pop()
    assert first == (0, ["1"]) and len(searches) <= 2 and gc.isenabled()
    with pytest.raises(workbooks.WorkbookError):
        next(decode_workbook(b"made up, no workbook"))
    assert gc.isenabled()


def test_whole_numbers_are_shown_as_a_spreadsheet_does():
    stored = ["0", "007", "12", "999999999999999", "1000000000000000", "-5", "1.50", "n/a"]
    shown = ["0", "7", "12", "999999999999999", "1000000000000000.0", "-5", "1.5", "n/a"]
    assert [number_text(v) for v in stored] == shown


def test_helpers():
    assert [column_index(x) for x in ("A", "J", "Z", "AA", "AB")] == [0, 9, 25, 26, 27]
    assert [number_text(v) for v in ("2015", "4.2999999999999998", "1E-3", "12.5")] == [
        "2015", "4.3", "0.001", "12.5"
    ]


def test_decodes_all_cell_kinds(spark, scratch):
    folder = scratch.replace("file:", "")
    os.makedirs(folder)
    shared = [
        "<si><t>Area</t></si>",
        '<si><r><rPr><b/></rPr><t>Rich </t></r><r><t xml:space="preserve">text  </t></r></si>',
        "<si><t>Ærøby</t><rPh><t>ignored</t></rPh></si>",
        '<si><t xml:space="preserve">  padded  </t></si>',
    ]
    rows = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3"><v>2015</v></c><c r="B3"><v>4.2999999999999998</v></c>'
        '<c r="C3" t="b"><v>1</v></c><c r="D3" t="e"><v>#N/A</v></c></row>'
        '<row r="5"><c r="A5" t="str"><f>A1&amp;"x"</f><v>Areax</v></c><c r="B5"><f>1+1</f><v>2</v></c>'
        '<c r="E5" t="inlineStr"><is><t>inline</t></is></c></row>'
        '<row r="6"><c r="A6" t="s"><v>2</v></c><c r="B6" t="s"><v>3</v></c></row>'
        '<row r="8"/>'
    )
    _package(os.path.join(folder, "typed.xlsx"), _sheet(rows, "A1:XFD9"), shared)
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"this is not a zip package")  # made up: a corrupt upload
    grid, errors = decode_workbooks(spark, scratch, f"{scratch}-decoded")
    got = {r["row_no"]: r["cells"] for r in grid.filter("file = 'typed.xlsx'").collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]  # first to last non-empty row, interior gap kept
    assert got[1] == ["Area", None, "Rich text  ", None, None]
    assert got[2] == ["2015", "4.3", "TRUE", "#N/A", None]
    assert got[3] == [None] * 5
    assert got[4] == ["Areax", "2", None, None, "inline"]
    assert got[5] == ["Ærøby", "  padded  ", None, None, None]
    assert [r["file"] for r in errors.collect()] == ["broken.xlsx"]
    assert grid.filter("file = 'broken.xlsx'").count() == 0


def test_width_is_the_widest_row_without_dimension(spark, scratch):
    folder = scratch.replace("file:", "")
    os.makedirs(folder)
    rows = (
        '<row><c t="inlineStr"><is><t>a</t></is></c></row>'
        '<row><c t="inlineStr"><is><t>b</t></is></c><c/><c t="inlineStr"><is><t>c</t></is></c></row>'
    )
    _package(os.path.join(folder, "plain.xlsx"), _sheet(rows), None)
    grid, _ = decode_workbooks(spark, scratch, f"{scratch}-decoded")
    assert [(r["row_no"], r["cells"]) for r in grid.orderBy("row_no").collect()] == [
        (0, ["a", None, None]),
        (1, ["b", None, "c"]),
    ]


def test_sheet_is_parsed_once_unless_it_is_long(tmp_path, monkeypatch):
    rows = "".join(f'<row r="{i}"><c r="A{i}"><v>{i}</v></c></row>' for i in range(1, 5))
    path = tmp_path / "four.xlsx"
    _package(str(path), _sheet(rows + '<row r="5"><c r="B5"><v>5</v></c></row>'), None)
    parse, passes = workbooks.sheet_rows, []
    monkeypatch.setattr(workbooks, "sheet_rows", lambda *a: passes.append(1) or parse(*a))
    expected = [(i, [str(i + 1), None]) for i in range(4)] + [(4, [None, "5"])]
    assert list(decode_workbook(path.read_bytes())) == expected and len(passes) == 1
    monkeypatch.setattr(workbooks, "KEPT_ROWS", 2)
    assert list(decode_workbook(path.read_bytes())) == expected and len(passes) == 3


def test_workbooks_are_decoded_once(spark, scratch):
    folder = scratch.replace("file:", "")
    os.makedirs(folder)
    _package(os.path.join(folder, "one.xlsx"), _sheet('<row r="1"><c r="A1"><v>1</v></c></row>'), None)
    grid, errors = decode_workbooks(spark, scratch, f"{scratch}-decoded")
    for frame in (grid, errors):  # both read the stored result
        assert "MapInArrow" not in frame._jdf.queryExecution().executedPlan().toString()
    assert grid.count() == 1


def test_folder_with_other_files_is_loaded(spark, scratch):
    """Made-up folder: one good workbook, a damaged one and a file of another format."""
    folder = scratch.replace("file:", "")
    os.makedirs(folder)
    cells = ["CN1", "01", "001", "Ash, AL", "2012", None, "10", "8", "2", "20.0"]
    row = "".join("<c/>" if c is None else f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells)
    filler = '<row><c t="inlineStr"><is><t>note</t></is></c></row>'
    sheet = _sheet(filler * 6 + f"<row>{row}</row>" + filler * 3)
    _package(os.path.join(folder, "laucnty12.xlsx"), sheet, None)
    for name in ("laucnty13.xlsx", "laucnty14.XLSX"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(b"not a workbook")
    out = f"{scratch}-zone"
    for _ in range(2):
        rows = ingest_workbook_folder(spark, scratch, out).collect()
        assert [(r.file, r.row_no, r.labor_force, r.period) for r in rows] == [("laucnty12.xlsx", 6, 10, 2012)]
    assert [r.file for r in spark.read.parquet(f"{out}/undecodable_files").collect()] == ["laucnty13.xlsx"]
    assert [r.file for r in spark.read.parquet(f"{out}/skipped_files").collect()] == ["laucnty14.XLSX"]
