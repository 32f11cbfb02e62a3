"""Every query that has reference SQL returns exactly what the SQL returns."""

import importlib

import pytest

from tests.compare import duck, rows

MODULES = ["staff", "retail", "clicks", "cards", "products"]


def _pairs():
    for m in MODULES:
        plan = importlib.import_module(f"ledgerline.plans.{m}")
        sql = importlib.import_module(f"ledgerline.plans.{m}_sql")
        for name in dir(sql):
            if name.endswith("_SQL") and name.isupper():
                query = name[: -len("_SQL")].lower()
                if hasattr(plan, query):
                    yield m, query


PAIRS = sorted(_pairs())


def test_every_plan_module_has_reference_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("tables", ["tiny", "odd"])
@pytest.mark.parametrize("module,query", PAIRS)
def test_query_matches_reference_sql(spark, request, tables, module, query):
    tables_dir = request.getfixturevalue(tables)
    plan = importlib.import_module(f"ledgerline.plans.{module}")
    sql = getattr(importlib.import_module(f"ledgerline.plans.{module}_sql"), query.upper() + "_SQL")
    expected = rows(duck(tables_dir).sql(sql).fetchall())
    got = rows(getattr(plan, query)(spark, tables_dir).collect())
    assert got == expected
