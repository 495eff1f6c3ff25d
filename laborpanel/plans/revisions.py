"""Impact of re-issued workbooks on figures already loaded.

New rows come from the landed workbooks (one per area and year: the highest file, then the highest
row); old rows are the raw zone's current rows. Both sides are reduced to one row per key with
rank filters that Spark applies partially before the shuffle, then joined on the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborpanel.functions.text import pad_state_code
from laborpanel.operators.current import current_rows
from laborpanel.operators.current import CURRENT_ROWS_SQL
from laborpanel.plans.ingest import INGEST_EMPLOYMENT_SHEETS_SQL, ingest_employment_sheets
from laborpanel.schemas import MEASURES
from laborpanel.sources.tables import read_table

KEY = ["LAUS_code", "year"]


def latest_new_rows(ingested: DataFrame) -> DataFrame:
    """One ingested row per ``(LAUS_code, year)`` with a year: highest file, then highest row."""
    w = Window.partitionBy(*KEY).orderBy(F.col("file").desc(), F.col("row_no").desc())
    return (
        ingested.filter(F.col("year").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def _differs(new_prefix: str = "n_", old_prefix: str = "o_") -> Column:
    """True when any measure differs, NULLs equal to NULLs."""
    cond = F.lit(False)
    for m in MEASURES:
        cond = cond | ~F.col(new_prefix + m).eqNullSafe(F.col(old_prefix + m))
    return cond


def _side(df: DataFrame, prefix: str, extra: list[str] = ()) -> DataFrame:
    return df.select(*KEY, *[F.col(c).alias(prefix + c) for c in [*MEASURES, *extra]])


def revision_impact_by_state(grid: DataFrame, raw: DataFrame) -> DataFrame:
    """Per old state code (padded) and year: matched pairs, changed pairs and measure deltas."""
    new_rows, _ = ingest_employment_sheets(grid)
    new = _side(latest_new_rows(new_rows), "n_")
    old = _side(current_rows(raw), "o_", ["state_fips"])
    pairs = new.join(old, KEY)
    return (
        pairs.withColumn("state_fips", pad_state_code("o_state_fips"))
        .groupBy("state_fips", "year")
        .agg(
            F.count(F.lit(1)).alias("matched"),
            F.count(F.when(_differs(), 1)).alias("changed"),
            F.sum(F.col("n_labor_force") - F.col("o_labor_force")).alias("labor_force_delta"),
            F.sum(F.col("n_unemployed") - F.col("o_unemployed")).alias("unemployed_delta"),
        )
    )


def revised_row_diff(
    grid: DataFrame, raw: DataFrame, first_year: int = 2012, last_year: int = 2017
) -> DataFrame:
    """Area-years added, removed or changed by the re-issued workbooks within the overlap years."""
    in_years = F.col("year").between(first_year, last_year)
    new_rows, _ = ingest_employment_sheets(grid)
    new = _side(latest_new_rows(new_rows).filter(in_years), "n_").withColumn("_n", F.lit(True))
    old = _side(current_rows(raw).filter(in_years), "o_").withColumn("_o", F.lit(True))
    both = new.join(old, KEY, "full")
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(_differs(), F.lit("changed"))
    )
    return both.select(
        *KEY,
        change.alias("change"),
        F.col("o_unemployment_rate").alias("old_rate"),
        F.col("n_unemployment_rate").alias("new_rate"),
    ).filter(F.col("change").isNotNull())


def revision_impact_by_state_job(spark: SparkSession, tables: str) -> DataFrame:
    return revision_impact_by_state(
        read_table(spark, tables, "sheet_rows"), read_table(spark, tables, "raw_employment")
    )


def revised_row_diff_job(spark: SparkSession, tables: str) -> DataFrame:
    return revised_row_diff(
        read_table(spark, tables, "sheet_rows"), read_table(spark, tables, "raw_employment")
    )



# ---------------------------------------------------------------- the same rules in SQL (DuckDB dialect), for tests

_SIDES = f"""WITH n AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY LAUS_code, year ORDER BY file DESC, row_no DESC) AS _rn
    FROM ({INGEST_EMPLOYMENT_SHEETS_SQL}) WHERE year IS NOT NULL) WHERE _rn = 1),
o AS ({CURRENT_ROWS_SQL})"""

_DIFFERS = """(n.labor_force IS DISTINCT FROM o.labor_force OR n.employed IS DISTINCT FROM o.employed
   OR n.unemployed IS DISTINCT FROM o.unemployed OR n.unemployment_rate IS DISTINCT FROM o.unemployment_rate)"""

REVISION_IMPACT_BY_STATE_SQL = f"""{_SIDES}
SELECT CASE WHEN length(o.state_fips) < 2 THEN lpad(o.state_fips, 2, '0') ELSE o.state_fips END AS state_fips,
       n.year, CAST(count(*) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE {_DIFFERS}) AS BIGINT) AS changed,
       CAST(sum(n.labor_force - o.labor_force) AS BIGINT) AS labor_force_delta,
       CAST(sum(n.unemployed - o.unemployed) AS BIGINT) AS unemployed_delta
FROM n JOIN o ON n.LAUS_code = o.LAUS_code AND n.year = o.year
GROUP BY 1, 2
"""

REVISED_ROW_DIFF_SQL = f"""{_SIDES},
nn AS (SELECT * FROM n WHERE year BETWEEN 2012 AND 2017),
oo AS (SELECT * FROM o WHERE year BETWEEN 2012 AND 2017)
SELECT coalesce(n.LAUS_code, o.LAUS_code) AS LAUS_code, coalesce(n.year, o.year) AS year,
       CASE WHEN o.LAUS_code IS NULL THEN 'added' WHEN n.LAUS_code IS NULL THEN 'removed' ELSE 'changed' END
         AS change,
       o.unemployment_rate AS old_rate, n.unemployment_rate AS new_rate
FROM nn n FULL JOIN oo o ON n.LAUS_code = o.LAUS_code AND n.year = o.year
WHERE o.LAUS_code IS NULL OR n.LAUS_code IS NULL OR {_DIFFERS}
"""
