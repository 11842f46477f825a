"""Session borders: the exact gap, hours, midnight and repeated times. All rows are made up for the tests."""

from dimfold.operators.sessions import sessions
from test_cases import events


def test_sessions_join_across_hours_and_split_after_the_gap(spark):
    times = ["2023-01-01 23:40:00", "2023-01-01 23:40:00", "2023-01-02 00:10:00", "2023-01-02 00:40:01", "2023-01-02 01:05:00", "2023-01-02 03:00:00"]
    rows = [(1, 10, "Chrome", host, t) for t, host in zip(times, ["a", None, "b", "a", "a", None])]
    odd = [(None, 1, "Chrome", "a", times[0]), (2, 1, "Chrome", "a", None), (3, 1, "Chrome", "a", times[0])]
    got = sorted((r.user_id, str(r.session_start), str(r.session_end), r.hits, r.hosts, r.landing_url)
                 for r in sessions(events(spark, rows + odd), "user_id", "event_time", "host", "url").collect())
    assert got == [(1, times[0], times[2], 3, 2, "/p0"), (1, times[3], times[4], 2, 1, "/p3"), (1, times[5], times[5], 1, 0, "/p5"), (3, times[0], times[0], 1, 1, "/p8")]
    assert sessions(events(spark, rows).limit(0), "user_id", "event_time", "host", "url").count() == 0
