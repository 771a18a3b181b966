"""Average visits per weekday and hour count days without visits as zero."""

from __future__ import annotations

import datetime as dt
import decimal

from shoplens.plans.traffic import hourly_weekday_sessions


def test_every_slot_and_empty_days(spark):
    # Made-up visits over Monday 2024-01-01 .. Monday 2024-01-15: three at 9:xx
    # on the first Monday, one at 9:30 on the last, none on the Monday between,
    # and one without a time.
    rows = [(dt.datetime(2024, 1, 1, 9, m),) for m in (0, 10, 20)]
    rows += [(dt.datetime(2024, 1, 15, 9, 30),), (dt.datetime(2024, 1, 7, 23, 59),), (None,)]
    sessions = spark.createDataFrame(rows, "created_at timestamp_ntz")
    got = hourly_weekday_sessions(sessions).collect()
    assert len(got) == 7 * 24
    slot = {(r.weekday, r.hour): r for r in got}
    monday_nine = slot[(1, 9)]
    assert (monday_nine.days, monday_nine.sessions) == (3, 4)
    assert monday_nine.avg_sessions == decimal.Decimal("1.33")
    assert slot[(7, 23)].days == 2 and slot[(7, 23)].avg_sessions == decimal.Decimal("0.50")
    assert slot[(3, 12)].sessions == 0 and slot[(3, 12)].avg_sessions == decimal.Decimal("0.00")
    assert sum(r.sessions for r in got) == 5
