"""The allocation history: spans follow changes, and the order in which loads arrive doesn't matter."""

import datetime as dt

from duesight.operators import outcomes
from duesight.plans import jobs

COLUMNS = "disbursement_id string, bank_mst_id long, inserted_date timestamp_ntz, customer_name string, mobile_no string, branch_code string, loan_classification string, overdue_amount decimal(18,2), emi_amount decimal(18,2), total_outstanding decimal(18,2)"


def _load(spark, *rows):
    """Made-up snapshots (account, day of June, branch)."""
    return spark.createDataFrame([(a, 53, dt.datetime(2026, 6, d), None, "1", b, "X", None, None, None) for a, d, b in rows], COLUMNS)


def _spans(history):
    rows = sorted(history.collect(), key=lambda r: (r.disbursement_id, r.valid_from))
    return [(r.disbursement_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.branch_code) for r in rows]


def test_returning_values_open_a_new_span_whatever_the_order_of_loads(spark):
    none = _load(spark)
    late = outcomes.tenant_snapshots(_load(spark, ("A", 1, "01"), ("A", 9, "01"), ("A", 20, "01"), ("B", 1, None), ("B", 2, None)), none, 53)
    early = outcomes.tenant_snapshots(none, _load(spark, ("A", 5, "02"), ("A", 9, "02")), 53)
    expected = [("A", 1, 5, False, "01"), ("A", 5, 9, False, "02"), ("A", 9, None, True, "01"), ("B", 1, None, True, None)]
    for both in (late.unionByName(early), early.unionByName(late)):
        assert _spans(outcomes.allocation_history(outcomes.one_per_load(both))) == expected


def test_loading_again_changes_nothing(spark, data_dir, scratch_dir):
    run = lambda: jobs.allocation_history(spark, f"{data_dir}/sf0.001", table_dir=f"{scratch_dir}/allocation_history")
    first = _spans(run())
    assert first and _spans(run()) == first
