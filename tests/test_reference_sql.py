"""Every report and job compared with its reference SQL run by DuckDB over the same tables."""

import pytest

from topup_pulse.plans import reports, reports_sql
from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

REPORTS = sorted(n[:-4].lower() for n in dir(reports_sql) if n.endswith("_SQL") and n != "PRELUDE_SQL")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, tables, name):
    got = rows_of_spark(getattr(reports, name)(spark, tables))
    want = rows_of_duckdb(duckdb_over(tables), getattr(reports_sql, name.upper() + "_SQL"))
    assert got == want, diff(got, want)
