"""Fixtures for inspecting and controlling the query plans of an operator's intermediate tables."""

import pytest

from tests.support import get_physical_plan, written_plans
from trayline.operators.skew import broadcast_if_few


@pytest.fixture
def runs_python():
    """Check whether the physical plan of a DataFrame, or of any intermediate table written, executes Python."""

    def has_python_operator(df):
        plan_text = get_physical_plan(df) + "".join(plan for _, plan in plans)
        return any(
            name in plan_text for name in ("Python", "Pandas", "Arrow", "ExistingRDD")
        )

    with written_plans() as plans:
        yield has_python_operator


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate a corpus whose lookup tables are too large to broadcast."""
    monkeypatch.setattr(broadcast_if_few, "__defaults__", (-1,))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
