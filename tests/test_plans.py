"""Plan properties of every batch job: no Python UDF, no nested-loop or cartesian join, and no
single-partition exchange except over a handful of already aggregated rows."""

import pytest

from tests.conftest import tables_dir
from tierflow import jobs, operator_jobs

BATCH_JOBS = [(module, name) for module in (jobs, operator_jobs) for name in dir(module)
              if not name.startswith(("_", "stream_")) and callable(getattr(module, name))
              and getattr(getattr(module, name), "__module__", "") == module.__name__]
# Jobs whose grand total is a window over one row per category (already aggregated).
SINGLE_PARTITION_OK = {"category_share"}


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module, name", sorted(BATCH_JOBS, key=lambda m: (m[0].__name__, m[1])),
                         ids=lambda v: getattr(v, "__name__", v))
def test_plan_shape(spark, module, name):
    df = getattr(module, name)(spark, tables_dir("sf0.001"))
    plan = _executed_plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in plan, banned
    if name not in SINGLE_PARTITION_OK:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only a global aggregate may gather, and only its one partial row per task.
                child = lines[i + 1] if i + 1 < len(lines) else ""
                assert "HashAggregate" in child and "partial_" in child, line


def test_dedup_limits_rows_before_the_shuffle(spark):
    from tierflow.plans.silver import silver_customers
    from tierflow.sources.tables import read_table

    plan = silver_customers(read_table(spark, tables_dir("sf0.001"), "crm_cust_info"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    from tierflow.plans.checks import invalid_int_dates
    from tierflow.sources.tables import read_table

    df = invalid_int_dates(read_table(spark, tables_dir("sf0.001"), "crm_sales_details"), "sls_due_dt")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<sls_ord_num:string,sls_due_dt:int>" in plan
    assert "PushedFilters: [IsNotNull(sls_due_dt), Or(Or(Or(Or(LessThanOrEqual(sls_due_dt,0)" in plan
