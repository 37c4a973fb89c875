"""Every query with reference SQL returns the same rows and columns as that
SQL run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from compare import diff_rows, duckdb_views
from conftest import data_dir
from emporion.operators import reference_sql
from emporion.plans import jobs as J
from emporion.plans import queries as Q
from emporion.streaming import clickstream as ST

SQL = reference_sql()
CONNECTIONS = {}


def _con(folder):
    if folder not in CONNECTIONS:
        CONNECTIONS[folder] = duckdb_views(data_dir(folder))
    return CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, name, folder):
    fn = getattr(Q, name, None) or getattr(J, name, None) or getattr(ST, name)
    df = fn(spark, data_dir(folder))
    con = _con(folder)
    expected = con.execute(SQL[name]).fetchall()
    assert [c[0] for c in con.description] == df.columns
    problems = diff_rows([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
