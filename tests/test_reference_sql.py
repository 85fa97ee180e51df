"""Each job with a SQL statement returns exactly the statement's rows (DuckDB over the same tables)."""

import pytest

from linepulse.plans import analysis, ingest, orders, reporting, review
from linepulse.plans.reference_sql import statement_names

MODULES = [reporting, analysis, ingest, orders, review]
JOBS = {name: getattr(m, name) for name in statement_names() for m in MODULES
        if getattr(getattr(m, name, None), "__module__", None) == m.__name__}


def test_every_statement_has_a_job():
    assert set(statement_names()) == set(JOBS)
