"""Decoding spreadsheet workbooks (Office Open XML, ``.xlsx``) into grids, on the executors.

Spark has no workbook source, so workbooks are read as whole files with the ``binaryFile`` source
and decoded by ``mapInArrow``: every task decodes its own files and returns Arrow batches of
``file, row_no, cells``. A workbook cannot be split, so parallelism comes from the number of
files; each task holds at most about ``spark.sql.files.maxPartitionBytes`` of workbook bytes.

The first sheet is found through the package relationships. Cells may hold shared strings
(plain or rich text), inline strings, numbers, booleans, errors and formulas (their cached value is
used). The sheet XML is streamed and a bounded number of rows kept, so memory does not grow with the
sheet. Rows run from the first to the last row holding a non-empty cell, interior empty rows
included; ``row_no`` is the sheet row number minus one, so the first sheet row is ``row_no`` 0.
Every row is padded with NULL cells to the widest row of its sheet; the sheet is read to its end
before any row is emitted, so a damaged workbook fails before it contributes one.

A workbook that cannot be decoded is reported by name in a separate frame instead of failing
the job.
"""

from __future__ import annotations

import gc
import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, lru_cache
from itertools import chain, islice
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, iterparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_M = "{" + MAIN_NS + "}"
_R = "{" + REL_NS + "}"
_P = "{" + PKG_REL_NS + "}"
_ROW, _CELL, _VALUE = _M + "row", _M + "c", _M + "v"
_TEXT, _RUN, _ITEM = _M + "t", _M + "r", _M + "si"

DECODED_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)
DECODED_DDL = "file string, row_no int, cells array<string>, error string"

BATCH_ROWS = 8192
PIECE_BYTES = 1 << 14
# Rows held while the width of their sheet isn't known yet.
KEPT_ROWS = 50_000


class WorkbookError(ValueError):
    """The bytes are not a readable workbook."""


@contextmanager
def collector_paused() -> Iterator[None]:
    """Python looks for no reference cycles inside.

    The cells of a sheet form none and are freed without it, but every search visits all that are alive.
    """
    running = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if running:
            gc.enable()


def _rels(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationships of ``part``: id -> (type, absolute target)."""
    folder, name = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", name + ".rels")
    if rels_name not in zf.namelist():
        return {}
    out = {}
    for _, el in iterparse(zf.open(rels_name)):
        if el.tag == _P + "Relationship":
            target = el.get("Target", "")
            if el.get("TargetMode") == "External":
                continue
            if target.startswith("/"):
                absolute = target.lstrip("/")
            else:
                absolute = posixpath.normpath(posixpath.join(folder, target))
            out[el.get("Id")] = (el.get("Type", ""), absolute)
    return out


def locate_parts(zf: zipfile.ZipFile) -> tuple[str, str | None]:
    """(first worksheet part, shared strings part or None)."""
    root = _rels(zf, "")
    book = next((t for typ, t in root.values() if typ.endswith("/officeDocument")), None)
    if book is None:
        book = "xl/workbook.xml"
    if book not in zf.namelist():
        raise WorkbookError("no workbook part")
    rels = _rels(zf, book)
    first_sheet = None
    for _, el in iterparse(zf.open(book)):
        if el.tag == _M + "sheet":
            first_sheet = el.get(_R + "id")
            break
    if first_sheet is None or first_sheet not in rels:
        raise WorkbookError("no worksheet")
    strings = next((t for typ, t in rels.values() if typ.endswith("/sharedStrings")), None)
    return rels[first_sheet][1], strings


def _string_item_text(si) -> str:
    """Text of a string item: plain ``<t>`` or rich-text runs; phonetic runs are skipped."""
    if len(si) == 1 and si[0].tag == _TEXT:
        return si[0].text or ""
    parts = []
    for child in si:
        if child.tag == _TEXT:
            parts.append(child.text or "")
        elif child.tag == _RUN:
            for t in child.iter(_TEXT):
                parts.append(t.text or "")
    return "".join(parts)


def child_elements(stream, parent: str) -> Iterator[Element]:
    """Children of element ``parent`` of an XML part, read in pieces; those handed out leave the tree."""
    tree = TreeBuilder()
    top = tree.start("top", {})  # what is parsed so far hangs below it
    parser = XMLParser(target=tree)
    data = None
    while piece := stream.read(PIECE_BYTES):
        parser.feed(piece)
        if data is None:
            data = top.find(f".//{parent}")
        if data is not None:
            complete = data[:-1]  # the last child may go on in the next piece
            del data[:-1]
            yield from complete
    parser.close()
    if data is not None:
        yield from data


def shared_strings(zf: zipfile.ZipFile, part: str | None) -> list[str]:
    if part is None or part not in zf.namelist():
        return []
    return [_string_item_text(el) for el in child_elements(zf.open(part), _M + "sst") if el.tag == _ITEM]


@cache
def column_index(letters: str) -> int:
    """0-based column index of column letters ('A' is 0, 'AA' is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


@lru_cache(maxsize=1 << 16)  # rates and years come again and again
def number_text(v: str) -> str:
    """Display text of a stored number: whole numbers without '.0', others shortest round trip."""
    if len(v) < 16 and v.isascii() and v.isdigit() and v[0] != "0":
        return v
    try:
        x = float(v)
    except ValueError:
        return v
    if x.is_integer() and abs(x) < 1e15:
        return str(int(x))
    return repr(x)


def _cell_text(c) -> str | None:
    """Text of a cell that holds no shared string."""
    typ = c.get("t", "n")
    if typ == "inlineStr":
        is_el = c.find(_M + "is")
        return None if is_el is None else _string_item_text(is_el)
    v = c.findtext(_VALUE)
    if not v:
        return None
    if typ == "b":
        return "TRUE" if v.strip() in ("1", "true") else "FALSE"
    if typ in ("str", "e", "d"):
        return v
    return number_text(v)


def sheet_rows(stream, strings: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """Yields ``(row_no, cells)`` from the first to the last non-empty row; interior empty rows
    are yielded with no cells. ``cells`` runs up to the row's last non-empty cell."""
    prev_idx = None
    next_row = 1
    for el in child_elements(stream, _M + "sheetData"):
        if el.tag != _ROW:
            continue
        r = el.get("r")
        row_idx = int(r) if r else next_row
        next_row = row_idx + 1
        cells: list[str | None] = []
        next_col = 0
        for c in el.findall(_CELL):
            letters = c.get("r", "").rstrip("0123456789")
            col = column_index(letters) if letters else next_col
            next_col = col + 1
            kind = c.get("t")
            if kind == "s" or kind is None:  # most cells: shared strings and plain numbers
                v = c.findtext(_VALUE)
                text = None if not v else number_text(v) if kind is None else strings[int(v)]
            else:
                text = _cell_text(c)
            if text is None:
                continue
            if col == len(cells):
                cells.append(text)
            else:
                cells += [None] * (next_col - len(cells))
                cells[col] = text
        if not cells:
            continue
        if prev_idx is not None:
            # rows between two non-empty rows are empty rows, whether or not the XML lists them
            for empty in range(prev_idx + 1, row_idx):
                yield empty - 1, []
        prev_idx = row_idx
        yield row_idx - 1, cells


def decode_workbook(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Rows of the first sheet of a workbook given as bytes, padded to the sheet's width.

    The whole sheet is read before a row is returned, which finds the widest row and surfaces any
    damage. Its first ``KEPT_ROWS`` rows are kept meanwhile; only a longer sheet is read again.
    """
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile as ex:
        raise WorkbookError(f"not a zip package: {ex}") from ex
    sheet, strings_part = locate_parts(zf)
    kept, width, longer = [], 0, False
    with collector_paused():
        strings = shared_strings(zf, strings_part)
        for row in sheet_rows(zf.open(sheet), strings):
            width = max(width, len(row[1]))
            if len(kept) < KEPT_ROWS:
                kept.append(row)
            else:
                longer = True
    rest = islice(sheet_rows(zf.open(sheet), strings), len(kept), None) if longer else ()
    for row_no, cells in chain(kept, rest):
        yield row_no, cells + [None] * (width - len(cells))


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, rows, cells, errors = [], [], [], []

    def flush():
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(files, pa.string()),
                pa.array(rows, pa.int32()),
                pa.array(cells, pa.list_(pa.string())),
                pa.array(errors, pa.string()),
            ],
            schema=DECODED_SCHEMA,
        )
        for buf in (files, rows, cells, errors):
            buf.clear()
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            name = base_name(path)
            try:
                for row_no, row_cells in decode_workbook(contents[i].as_py()):
                    files.append(name)
                    rows.append(row_no)
                    cells.append(row_cells)
                    errors.append(None)
                    if len(files) >= BATCH_ROWS:
                        yield flush()
            except Exception as ex:  # any failure to decode marks the file, not the job
                files.append(name)
                rows.append(None)
                cells.append(None)
                errors.append(f"{type(ex).__name__}: {ex}")
        if files:
            yield flush()
    if files:
        yield flush()


def _ship_by_value() -> None:
    """Lets executors run the decoder without the package installed: this module depends only on
    the standard library and pyarrow, so its functions travel with the task."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbook_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """The raw bytes of the workbooks under ``path`` (``path``, ``content``)."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "content")


def decode_workbooks(
    spark: SparkSession, path: str, out: str, glob: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Decodes every workbook under ``path`` once, into Parquet at ``out``; returns (grid, errors).

    ``grid``: ``file`` (base name), ``row_no``, ``cells``. ``errors``: ``file``, ``error`` for
    workbooks that could not be read. ``glob`` limits the file names, upper and lower case apart.
    """
    _ship_by_value()
    decoded = read_workbook_files(spark, path, glob).mapInArrow(_decode_batches, DECODED_DDL)
    decoded.write.mode("overwrite").parquet(out)
    stored = spark.read.schema(DECODED_DDL).parquet(out)
    grid = stored.filter(F.col("error").isNull()).select("file", "row_no", "cells")
    errors = stored.filter(F.col("error").isNotNull()).select("file", "error")
    return grid, errors
