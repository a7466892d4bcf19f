"""Exact message text for alerts, checked against strings formatted by hand."""

from __future__ import annotations

import datetime as dt

from costpulse.operators import alerts
from costpulse.plans import pipeline
from costpulse.sources import schemas
from fixtures import frame, hand_rows


def test_messages_on_the_hand_fixture(spark):
    fact = pipeline.daily_fact(pipeline.clean_master(frame(spark, hand_rows()), keep_sequence=True))
    got = {(r["alert_type"], r["project_id"]): r for r in alerts.alert_messages(alerts.alert_log(fact)).collect()}
    assert got[("CRITICAL", "A")]["message"] == "CRITICAL: Project A exceeds burn rate by 20.0%. Mitigation required."
    assert got[("WARNING", "A")]["message"] == (
        "WARNING: Project A (Client X - Site) | +6.7% over budget as of 2024-01-03 | $20 variance. "
        "Monitoring escalated.")
    assert got[("WARNING", "L")]["message"] == (
        "WARNING: Project L (Client X - Site) | +6.0% over budget as of 2024-03-11 | $66 variance. "
        "Monitoring escalated.")
    detail = got[("CRITICAL", "H")]["detail"]
    for part in ("H", "Client X - Site", "EMEA", "2024-03-11", "UAT", "760", "40.0"):
        assert part in detail
    assert got[("WARNING", "A")]["detail"] is None


def test_amounts_use_thousands_separators_and_half_even(spark):
    row = ("WARNING", "BIG", "Made-up Client", "EMEA", dt.date(2024, 5, 1), "UAT", 7.25, 1234567.5, 10.0, 80.0)
    got = alerts.alert_messages(spark.createDataFrame([row], schemas.ALERT_LOG)).first()["message"]
    assert got == ("WARNING: Project BIG (Made-up Client) | +7.2% over budget as of 2024-05-01 | "
                   "$1,234,568 variance. Monitoring escalated.")
