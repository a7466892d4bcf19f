"""Edge cases of cleaning, accumulation and validation on tiny tables."""

from __future__ import annotations

import pytest

from costpulse.operators import cleaning, quality, summary, timeline
from costpulse.plans import pipeline
from fixtures import frame, row


def test_latest_region_is_the_last_known_one(spark):
    rows = [row("R", "2024-05-01", 10.0, 10.0, 0.0, region="EMEA"),
            row("R", "2024-05-02", 10.0, 10.0, 0.0, region=None)]
    fact = pipeline.daily_fact(pipeline.clean_master(frame(spark, rows), keep_sequence=True))
    assert summary.latest_snapshot(fact).first()["region"] == "EMEA"


def test_planned_total_skips_missing_days(spark):
    rows = [row("P", "2024-05-01", 100.0, 1.0, 0.0), row("P", "2024-05-02", None, 1.0, 0.0),
            row("P", "2024-05-03", 100.0, 1.0, 0.0)]
    got = pipeline.clean_master(frame(spark, rows)).orderBy("date").collect()
    assert [r["cumulative_planned_usd"] for r in got] == [100.0, None, 200.0]
    assert {r["total_planned_usd"] for r in got} == {200.0}


def test_even_count_median_is_the_mean_of_the_middle_two(spark):
    rows = [row("M", "2024-05-01", 1.0, 1.0, 1.0), row("M", "2024-05-02", 1.0, 1.0, 2.0),
            row("M", "2024-05-03", 1.0, 1.0, None)]
    got = cleaning.impute_group_median(frame(spark, rows)).filter("date = '2024-05-03'").first()
    assert got["shipping_delay_days"] == 1.5


def test_region_is_stripped_and_upper_cased(spark):
    rows = [row("T", "2024-05-01", 1.0, 1.0, 0.0, region="\t north america \n", client="  Acme ")]
    got = cleaning.normalize_text(frame(spark, rows)).first()
    assert (got["region"], got["client"]) == ("NORTH AMERICA", "Acme")


def test_copies_of_a_day_are_kept_and_accumulated(spark):
    same = row("D", "2024-05-01", 10.0, 5.0, 0.0)
    rows = [same, same, row("D", "2024-05-02", 10.0, 7.0, 0.0)]
    got = sorted(r["cumulative_actual_usd"] for r in pipeline.clean_master(frame(spark, rows)).collect())
    assert got == [5.0, 10.0, 17.0]


@pytest.mark.parametrize("bad_row", [
    row(None, "2024-05-01", 1.0, 1.0, 0.0),          # no project
    row("N", "2024-05-01", 1.0, None, 0.0),          # a project with no actual spend at all
    row("G", "2024-05-01", 1.0, -5.0, 0.0),          # a lone negative credit
])
def test_validation_fails(spark, bad_row):
    rows = [row("OK", "2024-05-01", 1.0, 1.0, 0.0), bad_row]
    clean = pipeline.clean_master(frame(spark, rows))
    assert quality.validation_report(clean).first()["passed"] is False
    with pytest.raises(quality.ValidationError):
        quality.validate(clean)


def test_symmetric_cap_option_caps_low_values_low(spark):
    rows = [row("L2", f"2024-03-{d:02d}", 100.0, 100.0 if d < 11 else 0.0, 0.0, hw=60.0) for d in range(1, 12)]
    df = cleaning.impute_group_median(cleaning.drop_invalid_dates(frame(spark, rows)))
    low = cleaning.cap_outliers(df, symmetric=True).filter("date = '2024-03-11'").first()
    assert low["actual_daily_spend_usd"] == pytest.approx(15.531255, abs=1e-6)


def test_rollup_matches_enrich_windows(spark):
    rows = [row("Q", "2024-05-03", 5.0, 1.0, 0.0), row("Q", "2024-05-01", 7.0, 1.0, 0.0)]
    valid = cleaning.drop_invalid_dates(frame(spark, rows))
    r = timeline.project_rollup(valid).first()
    e = timeline.enrich_project_meta(valid).select(
        "project_start_date", "project_end_date", "total_planned_usd").distinct().first()
    assert tuple(r)[1:] == tuple(e)
    assert r["total_planned_usd"] == 12.0


def test_cleaning_audit_counts(spark):
    rows = [row("A1", "2024-01-01", 1.0, None, 0.0), row("A1", "2024-01-02", 1.0, 3.0, 0.0),
            row("A1", "bad", 1.0, 3.0, 0.0), row("A2", "2024-01-01", 1.0, None, None)]
    got = quality.cleaning_audit(frame(spark, rows)).first().asDict()
    assert got["rows_in"] == 4 and got["invalid_dates_dropped"] == 1 and got["rows_out"] == 3
    assert got["filled_actual"] == 1 and got["filled_delay"] == 0
    assert got["nulls_left"] == 3  # A2's actual, hardware and delay have nothing to fill from
    assert got["capped_actual"] == 0


def test_null_profile_counts_every_column(spark):
    rows = [row("Z", "", 1.0, None, 0.0)]
    prof = {r["column_name"]: r for r in quality.null_profile(frame(spark, rows)).collect()}
    assert prof["date"]["null_cells"] == 0  # an empty string is a value
    assert prof["actual_daily_spend_usd"]["null_cells"] == 1
    assert prof["*"]["null_cells"] == sum(r["null_cells"] for k, r in prof.items() if k != "*")
    assert {r["columns"] for r in prof.values()} == {16}
