"""Plan checks: the main jobs keep to equi-joins and built-in expressions."""

import pytest

from ledgerlens.plans import audit, reports, validate

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [audit.enrich_transactions, audit.risk_high_value, audit.account_daily_totals,
                                 reports.balance_box_stats, reports.amount_histogram,
                                 reports.stored_daily_limit_breaches, validate.duplicate_key_rates],
                         ids=lambda j: j.__name__)
def test_no_nested_loop_join_or_row_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not [w for w in FORBIDDEN if w in plan], plan[:2000]


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(audit.successful_auths(spark, small_dir))
    assert "PushedFilters: [IsNotNull(auth_status), EqualTo(auth_status,SUCCESS)" in plan.replace("\n", " ") or \
        "EqualTo(auth_status,SUCCESS)" in plan
    assert "ReadSchema: struct<customer_id:bigint,device_id:bigint,auth_method:string,auth_status:string," in plan
