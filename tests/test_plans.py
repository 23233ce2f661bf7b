"""Plan shapes that the reports rely on at scale."""

from __future__ import annotations

import pytest

from paperdigest.plans import daily as DY
from paperdigest.plans import report_plans as RP
from paperdigest.plans import retrieval_plans as TP
from paperdigest.plans.ann_plans import ann_topk

REPORTS = {
    "topk_vectors": TP.topk_vectors,
    "topk_vectors_day": TP.topk_vectors_day,
    "topk_vectors_cosine": TP.topk_vectors_cosine,
    "daily_topk": TP.daily_topk,
    "multi_query_topk": TP.multi_query_topk,
    "ann_topk": ann_topk,
    "stage_status": DY.stage_status,
    "daily_report": DY.daily_report,
    "daily_themes": RP.daily_themes,
    "translate_text": RP.translate_text,
    "map_representatives": RP.map_representatives,
}


def _physical_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_no_cross_join_in_plan(spark, data_dir, name):
    plan = _physical_plan(REPORTS[name](spark, f"{data_dir}/sf0.001"))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_single_query_top_k_is_scan_project_take(spark, data_dir):
    plan = _physical_plan(TP.topk_vectors(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "Join" not in plan


def test_per_query_top_k_is_limited_before_the_shuffle(spark, data_dir):
    df = TP.multi_query_topk(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The lower limit stands below the shuffle, over candidates that the node scan has written.
    assert -1 < plan.find("Exchange") < plan.rfind("WindowGroupLimit")
    assert "Join" not in plan
