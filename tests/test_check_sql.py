"""Each job against its DuckDB check SQL over the same Parquet tables."""

import os

import pytest

from churnwise.plans import customers, evaluation, experiments, profiling, reports
from tests.conftest import assert_same_rows, rows_of, sql_rows

MODULES = [reports, evaluation, profiling, experiments, customers]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and name.isupper() and callable(getattr(m, name[:-4].lower(), None))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_check_sql(spark, duck, data_root, module, name, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = getattr(module, name)(spark, data_dir)
    cols, expected = sql_rows(duck(data_dir), getattr(module, name.upper() + "_SQL"))
    assert df.columns == cols
    assert_same_rows(rows_of(df), expected)


def test_cases_cover_the_reports():
    names = {n for _, n in CASES}
    assert set(reports.SUITE) <= names
