"""Jobs whose result plain SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from tidelog.plans import events, logs

TABLES = ["events", "customer", "committed_offsets", "main_logs", "user_profiles"]

CASES = [
    (events.events_as_logs, events.EVENTS_AS_LOGS_SQL),
    (events.idle_users, events.IDLE_USERS_SQL),
    (events.idle_alerts, events.IDLE_ALERTS_SQL),
    (events.purchases, events.PURCHASE_LOGS_SQL),
    (events.amounts_above, events.AMOUNT_ABOVE_100_LOGS_SQL),
    (events.props_k_at_least, events.PROPS_K_AT_LEAST_50_SQL),
    (events.latest_signup_profiles, events.LATEST_SIGNUP_PROFILE_SQL),
    (events.signup_k_as_of, events.SIGNUP_K_AS_OF_SQL),
    (events.customer_segments, events.CUSTOMER_SEGMENTS_SQL),
    (logs.positions_and_lag, logs.GROUP_POSITIONS_SQL),
    (logs.resume_points, logs.RESUME_POINTS_SQL),
]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = sorted(tuple(_norm(v) for v in r) for r in job(spark, folder).collect())
    assert got == _duck(folder, sql)


def test_signup_as_of_with_small_slices(spark, data_dir):
    """Carrying the last signup across many event-id slices gives the same rows."""
    folder = f"{data_dir}/sf0.001"
    got = sorted(tuple(r) for r in events.signup_k_as_of(spark, folder, slice_width=7).collect())
    assert got == _duck(folder, events.SIGNUP_K_AS_OF_SQL)


def test_alerts_with_small_slices(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = sorted(tuple(r) for r in events.idle_alerts(spark, folder, slice_width=5).collect())
    assert got == _duck(folder, events.IDLE_ALERTS_SQL)
