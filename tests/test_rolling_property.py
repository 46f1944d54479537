"""Property: the baseline in blocks equals an exact one, for readings of any precision."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction
from math import sqrt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger import config
from skyledger.operators import anomalies, silver
from tests.helpers import bronze_frame

temps = st.lists(
    st.one_of(
        st.floats(min_value=-90, max_value=60, allow_nan=False),
        st.integers(min_value=0, max_value=9).map(lambda v: 10 + v * 1e-7),
        st.just(21.5),
    ),
    min_size=1,
    max_size=60,
)


def exact(frame: list[float]) -> tuple[float, float | None, float]:
    """Mean, sample deviation and last z-score of a frame, in whole fractions up to the last step."""
    x = [Fraction(v) for v in frame]
    mean = sum(x) / len(x)
    if len(x) == 1:
        return float(mean), None, 0.0
    variance = sum((v - mean) ** 2 for v in x) / (len(x) - 1)
    deviation = sqrt(variance)
    # The deviation of tiny values can be too small for a double.
    return float(mean), deviation, float(x[-1] - mean) / deviation if deviation else 0.0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=st.lists(temps, min_size=1, max_size=3), frame=st.integers(min_value=0, max_value=12),
       minutes=st.sampled_from([1, 200, 1000]), block=st.sampled_from([1, 7, 30]))
def test_blocks_equal_exact_frames(spark, series, frame, minutes, block):
    start = dt.datetime(2026, 2, 2)
    rows = [
        {"city_id": f"s{k}", "temperature_celsius": t, "event_timestamp": start + dt.timedelta(minutes=i * minutes)}
        for k, ts in enumerate(series)
        for i, t in enumerate(ts)
    ]
    s = silver.silver_rows(silver.validated(bronze_frame(spark, rows)))
    found = anomalies.rolling_stats_blocks(s, config.AnomalyRules(preceding_rows=frame), block)
    found = {(r.city_id, r.event_timestamp): r for r in found.withColumn("z", anomalies.z_score()).collect()}
    assert len(found) == len(rows)
    for k, ts in enumerate(series):
        for i in range(len(ts)):
            r = found[f"s{k}", start + dt.timedelta(minutes=i * minutes)]
            mean, deviation, z = exact(ts[max(0, i - frame):i + 1])
            assert abs(r.rolling_avg_temp - mean) <= 1e-12
            assert (r.rolling_std_temp is None) == (deviation is None)
            if deviation is not None:
                assert abs(r.rolling_std_temp - deviation) <= 1e-9 * deviation + 1e-15
            if deviation is None or deviation == 0 or deviation > 1e-9:
                assert abs(r.z - z) <= 1e-7


def test_a_late_decimal_can_raise_an_alert(spark):
    rows = [{"temperature_celsius": 10.0} for _ in range(8)] + [{"temperature_celsius": 10.0000001}]
    s = silver.silver_rows(silver.validated(bronze_frame(spark, rows)))
    for method in ("blocks", "frame"):
        last = anomalies.flag_anomalies(s, method=method).orderBy("event_timestamp").collect()[-1]
        assert abs(last.temp_z_score - 8 / 3) < 1e-6 and last.anomaly_type == "Unusual Heat"


def test_one_long_history_is_shared_out(spark):
    start = dt.datetime(2026, 2, 2)
    rows = [{"event_timestamp": start + dt.timedelta(hours=i), "temperature_celsius": 10.0 + i % 7} for i in range(480)]
    s = silver.silver_rows(silver.validated(bronze_frame(spark, rows)))
    placed = anomalies._in_blocks(s, 25, 48).groupBy("_block").count().collect()
    assert len(placed) == 10 and max(r["count"] for r in placed) <= 48 + 2 * 24
