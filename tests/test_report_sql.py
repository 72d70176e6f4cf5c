"""Every report with a DuckDB statement returns the same multiset of rows."""

import os

import pytest

from runway.plans import ground, history, reports
from runway.plans.ground import GROUND_SQL
from runway.plans.history import HISTORY_SQL
from runway.plans.reports_sql import REPORT_SQL
from tests.compare import diff, duck


# DuckDB type names of the statements' columns and the Spark types they stand for.
SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean",
             "TIMESTAMP WITH TIME ZONE": "timestamp"}


STATEMENTS = [(module, name, sql) for module, found in ((reports, REPORT_SQL), (ground, GROUND_SQL), (history, HISTORY_SQL))
              for name, sql in sorted(found.items())]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("module, name, sql", STATEMENTS, ids=[name for _, name, _ in STATEMENTS])
def test_report_matches_sql(spark, data_dir, sample, module, name, sql):
    folder = f"{data_dir}/{sample}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} absent")
    result = getattr(module, name)(spark, folder)
    rows = result.collect()
    rel = duck(folder).sql(sql)
    assert [c.lower() for c in result.columns] == [c.lower() for c in rel.columns]
    assert [f.dataType.simpleString() for f in result.schema.fields] == [SQL_TYPES.get(str(t), str(t)) for t in rel.types]
    assert diff(rows, rel.fetchall()) == ""
