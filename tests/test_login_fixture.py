"""Login reports on hand-built rows, against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.joins import full_theta_join
from quarry.plans import logins

# Made-up login lines and address blocks covering the awkward cases: addresses
# on a bound, in no block and in two nested blocks; 9.x against 10.x (text order
# differs from numeric order); integer and dotted forms; malformed times and
# addresses; a missing account; a repeated line; tied times.
LOGINS = [
    ("2026-03-01 10:00:00", "1", "10.0.0.5"),
    ("2026-03-01 10:00:00", "1", "10.0.0.5"),
    ("2026-03-01 10:00:00", "2", "167772165"),
    ("2026-03-01 11:00:00", None, "10.0.0.7"),
    ("2026-03-01 12:00:00", "3", "10.0.0.1"),
    ("2026-03-01 12:30:00", "4", "9.255.255.255"),
    ("2026-03-01 13:00:00", " 5 ", "10.0.1.5"),
    ("2026-03-02 09:00:00", "guest", "10.0.0.9"),
    ("2026/03/02 09:00:00", "6", "10.0.0.9"),
    ("2026-02-30 09:00:00", "7", "10.0.0.9"),
    ("2026-03-02 09:00:00", "8", "256.1.2.3"),
    ("2026-03-02 09:00:00", "9", None),
    ("2026-03-03 08:00:00", "10", "20.0.0.1"),
]
BLOCKS = [
    ("10.0.0.1", "10.0.0.255", "C1", "P1"),
    ("10.0.0.4", "10.0.0.8", "C1", "P2"),
    ("9.0.0.0", "9.255.255.255", "C2", "P3"),
    ("167772416", "10.0.1.255", "C3", None),
    ("10.0.0", "10.0.0.9", "C4", "P4"),
    ("10.0.2.0", None, "C5", "P5"),
]


def ip_num(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", t):
        parts = [int(p) for p in t.split(".")]
        return None if any(p > 255 for p in parts) else (parts[0] << 24) + (parts[1] << 16) + (parts[2] << 8) + parts[3]
    if re.fullmatch(r"[0-9]{1,10}", t) and int(t) <= 4294967295:
        return int(t)
    return None


def valid_time(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return False
    try:
        dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def expected_located():
    out = []
    for t, acct, ip in LOGINS:
        n = ip_num(ip)
        if not valid_time(t) or n is None:
            continue
        a = acct.strip(" ") if acct is not None else None
        a = int(a) if a is not None and a.isdigit() else None
        for lo, hi, country, province in BLOCKS:
            lo_n, hi_n = ip_num(lo), ip_num(hi)
            if lo_n is not None and hi_n is not None and lo_n < n < hi_n:
                out.append((t, a, country, province))
    return out


def frames(spark):
    lg = spark.createDataFrame(LOGINS, "logtime STRING, account_id STRING, ip STRING")
    bl = spark.createDataFrame(BLOCKS, "ip_start STRING, ip_end STRING, country STRING, province STRING")
    return lg, bl


def test_geolocation_matches_plain_rules(spark):
    lg, bl = frames(spark)
    got = sorted(map(tuple, logins.geolocate_logins(lg, bl).collect()), key=repr)
    assert got == sorted(expected_located(), key=repr)


def test_daily_counts_and_first_logins(spark):
    lg, bl = frames(spark)
    located = logins.geolocate_logins(lg, bl)
    want = {}
    for t, a, _, p in expected_located():
        want.setdefault((t[:10], p), set()).add(a)
    got = {(r.pt, r.province): r.cnt_login for r in logins.daily_unique_accounts(located).collect()}
    assert got == {k: len(v) for k, v in want.items()}
    wide = {r.province: r for r in logins.first_logins_wide(located).collect()}
    p1 = sorted({(t, a) for t, a, _, p in expected_located() if p == "P1"}, key=lambda x: (x[0], x[1] is None, x[1] or 0))
    assert [(wide["P1"][f"login_time_{i}"], wide["P1"][f"account_id_{i}"]) for i in (1, 2, 3)] == p1[:3]
    p2 = sorted({(t, a) for t, a, _, p in expected_located() if p == "P2"}, key=lambda x: (x[0], x[1] is None, x[1] or 0))
    p2 += [(None, None)] * (3 - len(p2))
    assert [(wide["P2"][f"login_time_{i}"], wide["P2"][f"account_id_{i}"]) for i in (1, 2, 3)] == p2[:3]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), max_size=5),
    st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "d"])), max_size=5),
)
def test_inequality_full_join_equals_definition(spark, left, right):
    ldf = spark.createDataFrame([(x,) for x in left], "l STRING")
    rdf = spark.createDataFrame([(x,) for x in right], "r STRING")
    got = sorted((tuple(r) for r in full_theta_join(ldf, rdf, "l", "r").collect()), key=repr)
    want = [(a, b) for a in left for b in right if a is not None and b is not None and a != b]
    matched_l = {i for i, a in enumerate(left) if any(a is not None and b is not None and a != b for b in right)}
    matched_r = {j for j, b in enumerate(right) if any(a is not None and b is not None and a != b for a in left)}
    want += [(a, None) for i, a in enumerate(left) if i not in matched_l]
    want += [(None, b) for j, b in enumerate(right) if j not in matched_r]
    assert got == sorted(want, key=repr)
