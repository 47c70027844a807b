"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from faultscope.plans import collection, events_table, fleet, history, logs, report, store
from tests.conftest import same_rows

MODULES = [collection, events_table, fleet, history, logs, report, store]
TABLES = ["log_lines", "log_files", "log_types", "history_rows", "incident_store", "events"]
JOBS = sorted((m.__name__.rsplit(".", 1)[1], name[:-4].lower()) for m in MODULES for name in dir(m)
              if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[:-4].lower()))


def duck_views(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t)}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    """The regular tables, and the small copy with nulls, repeated rows and keys."""
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("module,job", JOBS)
def test_job_equals_reference_sql(spark, tables_dir, module, job):
    mod = next(m for m in MODULES if m.__name__.endswith("." + module))
    got = getattr(mod, job)(spark, tables_dir).collect()
    want = duck_views(tables_dir).execute(getattr(mod, job.upper() + "_SQL")).fetchall()
    assert same_rows(got, want)


def test_every_reference_sql_is_checked():
    assert len(JOBS) >= 50
