"""Operators on workbook grids (``file, row_no, cells``).

A grid holds one row per sheet row; ``row_no`` 0 is the header row. Every operator works per
file, so one call cleans any number of workbooks. Per-file facts (the last row number, label hits)
are computed with a grouped aggregate, which Spark combines map-side before shuffling, and joined
back; the join side has one row per file, so adaptive execution broadcasts it when it is small and
falls back to a shuffle join when there are very many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborpanel.functions.util import as_col

MISSING_MARKER = "N.A."


def with_last_row(grid: DataFrame, name: str = "last_row_no") -> DataFrame:
    """Adds each file's highest ``row_no`` as column ``name``."""
    last = grid.groupBy("file").agg(F.max("row_no").alias(name))
    return grid.join(last, "file")


def trim_rows(grid: DataFrame, head: int = 5, tail: int = 3) -> DataFrame:
    """Keeps rows with ``row_no > head`` and ``row_no <= last row_no - tail`` of their file.

    With ``head=5`` this drops the header (row 0) and five preamble rows; the last ``tail`` rows
    of each file are dropped whatever they hold. Files too short to hold data keep nothing.
    """
    trimmed = with_last_row(grid, "_last_row_no").filter(
        (F.col("row_no") > head) & (F.col("row_no") <= F.col("_last_row_no") - tail)
    )
    return trimmed.select(*grid.columns)


def drop_leading_rows(grid: DataFrame, n: int = 5) -> DataFrame:
    """Removes the header row and the first ``n`` rows after it."""
    return grid.filter(F.col("row_no") > n)


def drop_trailing_rows(grid: DataFrame, n: int = 3) -> DataFrame:
    """Removes the last ``n`` rows of each file, whatever they hold."""
    kept = with_last_row(grid, "_last_row_no").filter(
        F.col("row_no") <= F.col("_last_row_no") - n
    )
    return kept.select(*grid.columns)


def drop_rows_by_label(
    grid: DataFrame, labels: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Drops rows whose original label (``row_no - 1``) is listed; labels do not shift.

    The header row (``row_no`` 0) has no label and is dropped too. A file missing any listed label
    is an error: it contributes no rows and is returned in the second frame
    (``file, missing_labels``).
    """
    wanted = sorted(set(int(x) for x in labels))
    label = F.col("row_no") - 1
    body = grid.filter(F.col("row_no") > 0)
    hits = grid.groupBy("file").agg(
        F.array_sort(F.collect_set(F.when(label.isin(wanted), label))).alias("_found")
    )
    checked = hits.withColumn(
        "missing_labels",
        F.array_except(F.array(*[F.lit(x) for x in wanted]), F.col("_found")),
    )
    good = checked.filter(F.size("missing_labels") == 0).select("file")
    errors = checked.filter(F.size("missing_labels") > 0).select("file", "missing_labels")
    kept = body.join(good, "file", "left_semi").filter(~label.isin(wanted))
    return kept.select(*grid.columns), errors


def replace_in_cells(cells, sentinel: str = MISSING_MARKER, value: str | None = "0") -> Column:
    """Cells exactly equal to ``sentinel`` (whole cell, case-sensitive) become ``value``."""
    repl = F.lit(value).cast("string")
    return F.transform(as_col(cells), lambda x: F.when(x == sentinel, repl).otherwise(x))


def replace_sentinel(
    grid: DataFrame, sentinel: str = MISSING_MARKER, value: str | None = "0"
) -> DataFrame:
    """Replaces the missing-value marker in every cell; ``value=None`` makes such cells NULL.

    Spark's ``DataFrame.replace`` rejects a text-to-number replacement, and the cells are still
    text here, so the replacement is text and numbers are parsed afterwards.
    """
    return grid.withColumn("cells", replace_in_cells("cells", sentinel, value))


def header_names(header) -> Column:
    """Column names from a header row's cells.

    A blank cell at position ``i`` is named ``Unnamed: i``. A name's second occurrence gets the ending
    ``.1``, its third ``.2`` and so on, so that no column hides another.
    """
    named = F.transform(
        as_col(header),
        lambda h, i: F.when(F.trim(F.coalesce(h, F.lit(""))) == "", F.concat(F.lit("Unnamed: "), i)).otherwise(h),
    )

    def numbered(names: Column) -> Column:
        def name(h: Column, i: Column) -> Column:
            earlier = F.size(F.filter(F.slice(names, 1, i), lambda x: x == h))
            return F.when(earlier > 0, F.concat_ws(".", h, earlier)).otherwise(h)

        return F.transform(names, name)

    return F.get(F.transform(F.array(named), numbered), F.lit(0))


def promote_header(grid: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Turns the grid into a table whose columns are named by each workbook's own header row.

    Cells are found by name, so workbooks with their columns in another order, or with further
    columns, line up. A column that a workbook lacks is NULL in its rows, and so is every column of
    a workbook without a header. ``file`` and ``row_no`` are kept in front.

    Without ``names``, the columns are all names found in any header, leftmost first; one row per
    distinct name is read for that.
    """
    headers = grid.filter(F.col("row_no") == 0).select("file", header_names("cells").alias("_names"))
    if names is None:
        found = (
            headers.select(F.posexplode("_names").alias("place", "name"))
            .groupBy("name")
            .agg(F.min("place").alias("place"))
            .orderBy("place", "name")
            .collect()
        )
        if not found:
            raise ValueError("no header row in the grid")
        names = [row["name"] for row in found]
    cells = [F.get("cells", F.array_position("_names", F.lit(n)).cast("int") - 1).alias(n) for n in names]
    rows = grid.filter(F.col("row_no") > 0).join(headers.dropDuplicates(["file"]), "file", "left")
    return rows.select("file", "row_no", *cells)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drops named columns; an unknown name is an error (Spark would ignore it silently)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Assigns names by position; a different width is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Projects and orders columns."""
    return df.select(*names)


def header_conformance(grid: DataFrame, suffix: str = ".xlsx") -> DataFrame:
    """Checks each file's header row against the expected header.

    The expected header is row 0 of the first accepted file in name order. If that file has none, no
    file matches.
    Output: ``file, has_header, width, matches, spacer_blank``; ``matches`` compares position by
    position with NULLs equal, and is false for a file without a header.
    """
    files = grid.select("file").distinct()
    headers = grid.filter(F.col("row_no") == 0).select("file", F.col("cells").alias("header"))
    accepted = grid.filter(F.col("file").endswith(suffix))
    first = accepted.agg(F.min(F.struct("file", "row_no", "cells")).alias("row")).first()["row"]
    ref = first["cells"] if first and first["row_no"] == 0 else None
    h = F.col("header")
    if ref is None:
        same = F.lit(False)
    else:
        ref_col = F.array(*[F.lit(x).cast("string") for x in ref])
        # element-wise equality with NULLs equal, independent of how arrays compare NULL elements
        same = (F.size(h) == len(ref)) & F.forall(
            F.zip_with(h, ref_col, lambda a, b: a.eqNullSafe(b)), lambda x: x
        )
    spacer = F.get(h, 5)
    return files.join(headers, "file", "left").select(
        "file",
        h.isNotNull().alias("has_header"),
        F.when(h.isNotNull(), F.size(h)).alias("width"),
        F.when(h.isNotNull(), same).otherwise(F.lit(False)).alias("matches"),
        (spacer.isNull() | (spacer == "")).alias("spacer_blank"),
    )


def sheet_file_profile(
    grid: DataFrame, suffix: str = ".xlsx", head: int = 5, tail: int = 3
) -> DataFrame:
    """Per file: accepted, rows, max_row_no, data_rows, na_rows and repeated_rows.

    Data rows run from ``row_no`` ``head + 1`` to ``max_row_no - tail``. A repeated row equals an
    earlier data row of its file cell for cell; counting them needs only a grouped count per
    ``(file, cells)``, so no file is gathered into one task.
    """
    stats = grid.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.max("row_no").alias("max_row_no")
    )
    data = grid.join(stats.select("file", "max_row_no"), "file").filter(
        (F.col("row_no") > head) & (F.col("row_no") <= F.col("max_row_no") - tail)
    )
    has_na = F.exists("cells", lambda x: x.eqNullSafe(F.lit(MISSING_MARKER)))
    per_copy = data.groupBy("file", "cells").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(has_na, 1)).alias("na")
    )
    per_file = per_copy.groupBy("file").agg(
        F.sum("n").alias("data_rows"),
        F.sum("na").alias("na_rows"),
        F.sum(F.col("n") - 1).alias("repeated_rows"),
    )
    return stats.join(per_file, "file", "left").select(
        "file",
        F.col("file").endswith(suffix).alias("accepted"),
        "rows",
        "max_row_no",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce("na_rows", F.lit(0)).cast("bigint").alias("na_rows"),
        F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


# ---------------------------------------------------------------- the same rules in SQL (DuckDB dialect), for tests

_LAST_ROW = "WITH f AS (SELECT file, max(row_no) AS m FROM sheet_rows GROUP BY file)"

TRIM_SHEET_ROWS_SQL = f"""{_LAST_ROW}
SELECT s.file, s.row_no, s.cells FROM sheet_rows s JOIN f USING (file)
WHERE s.row_no > 5 AND s.row_no <= f.m - 3
"""

REPLACE_SENTINEL_SQL = f"""{_LAST_ROW}
SELECT s.file, s.row_no, list_transform(s.cells, lambda x: CASE WHEN x = 'N.A.' THEN '0' ELSE x END) AS cells
FROM sheet_rows s JOIN f USING (file)
WHERE s.row_no > 5 AND s.row_no <= f.m - 3
"""

_HEADER = [
    "Area Code", "State Code", "County Code", "Area Title", "Period Year", "Unnamed: 5",
    "Civilian Labor Force", "Employed Persons", "Unemployed Persons", "Rate (%)",
]
NAMED_SHEET_ROWS_SQL = f"""{_LAST_ROW},
h AS (SELECT file, list_transform(cells, lambda x, i: coalesce(nullif(trim(x), ''), 'Unnamed: ' || (i - 1))) AS names
      FROM sheet_rows WHERE row_no = 0)
SELECT s.file, s.row_no, {", ".join(f"""s.cells[list_position(h.names, '{n}')] AS "{n}" """ for n in _HEADER)}
FROM sheet_rows s JOIN f USING (file) LEFT JOIN h USING (file)
WHERE s.row_no > 5 AND s.row_no <= f.m - 3
"""

SHEET_FILE_PROFILE_SQL = f"""{_LAST_ROW},
d AS (SELECT s.file, s.row_no, s.cells FROM sheet_rows s JOIN f USING (file)
      WHERE s.row_no > 5 AND s.row_no <= f.m - 3),
g AS (SELECT file, count(*) AS n,
             count(*) FILTER (WHERE list_contains(cells, 'N.A.')) AS na FROM d GROUP BY file, cells),
p AS (SELECT file, sum(n) AS data_rows, sum(na) AS na_rows, sum(n - 1) AS repeated_rows FROM g GROUP BY file),
a AS (SELECT file, count(*) AS rows, max(row_no) AS max_row_no FROM sheet_rows GROUP BY file)
SELECT a.file, a.file LIKE '%.xlsx' AS accepted, CAST(a.rows AS BIGINT) AS rows, a.max_row_no,
       CAST(coalesce(p.data_rows, 0) AS BIGINT) AS data_rows, CAST(coalesce(p.na_rows, 0) AS BIGINT) AS na_rows,
       CAST(coalesce(p.repeated_rows, 0) AS BIGINT) AS repeated_rows
FROM a LEFT JOIN p USING (file)
"""

HEADER_CONFORMANCE_SQL = """
WITH files AS (SELECT DISTINCT file FROM sheet_rows),
h AS (SELECT file, cells FROM sheet_rows WHERE row_no = 0),
one AS (SELECT min(file) AS file FROM sheet_rows WHERE file LIKE '%.xlsx'),
ref AS (SELECT h.cells AS rc FROM one LEFT JOIN h USING (file))
SELECT files.file, h.cells IS NOT NULL AS has_header,
       CAST(len(h.cells) AS INTEGER) AS width,
       coalesce(h.cells IS NOT NULL AND len(h.cells) = len(ref.rc)
                AND list_bool_and(list_transform(list_zip(h.cells, ref.rc),
                    lambda z: z[1] IS NOT DISTINCT FROM z[2])), false) AS matches,
       (h.cells[6] IS NULL OR h.cells[6] = '') AS spacer_blank
FROM files LEFT JOIN h USING (file) CROSS JOIN ref
"""
