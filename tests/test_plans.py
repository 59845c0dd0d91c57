"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

from roadflow.plans import enrichment, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_reports_prune_columns_push_filters_and_stay_in_the_jvm(spark, sf_small):
    plan = plan_of(reports.hourly_traffic(spark, sf_small))
    assert "PushedFilters: [IsNotNull(location_id), IsNotNull(datetime)]" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "humidity" not in read_schema and "wind_speed" not in read_schema
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_current_version_is_limited_before_the_shuffle(spark, sf_small):
    plan = plan_of(reports.peak_hours(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_small_lookups_are_broadcast(spark, sf_small):
    plan = plan_of(enrichment.site_attributes_join(spark, sf_small))
    assert "BroadcastHashJoin" in plan
