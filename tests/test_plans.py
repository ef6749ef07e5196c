"""Physical plan shapes: parse counts, shuffles and Python evaluation."""

import re

import pytest

from ledgerline.plans import contacts, loads, reports
from ledgerline.plans.registry import EVENT_TYPES

from .conftest import tables

PATH = tables("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("event_type", EVENT_TYPES)
def test_detail_loads_parse_once_without_key_shuffles(spark, event_type):
    plan = _plan(getattr(loads, f"load_{event_type}_details")(spark, PATH))
    assert plan.count("parseJson") == 1
    assert "hashpartitioning" not in plan
    assert "EvalPython" not in plan


def test_reports_aggregate_partially_before_one_shuffle(spark):
    plan = _plan(reports.card_totals_by_type(spark, PATH))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_sum" in plan and "partial_count" in plan
    assert "EvalPython" not in plan


def test_contact_profiles_shuffle_once_on_uid(spark):
    plan = _plan(contacts.contact_profiles_of(spark, PATH))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^,]+)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("uid")
    assert "partial_collect_set" in plan
