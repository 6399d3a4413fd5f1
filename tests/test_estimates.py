"""Sketches, ranges and curves against exact results and hand-worked tables."""

from __future__ import annotations

import bisect
import datetime as dt
import random

import numpy as np
import pytest

from sessionworks.plans import payments as pay
from sessionworks.plans import periods, ranges, returns, visits
from sessionworks.sources.tables import CHANNEL, PAYMENTS, SESSION_TIMESTAMP, SESSION_TRANSACTION, USER_SESSION_CHANNEL, read_table
from tests.warehouse_helpers import fresh_namespace, multiset

T, D = dt.datetime, dt.date


def payment_rows(spark, rows):
    """Payments ``(userid, shop, amount, paid_at)`` numbered in order."""
    full = [(i, user, shop, None, amount, "approved", at, at, None) for i, (user, shop, amount, at) in enumerate(rows)]
    return spark.createDataFrame(full, PAYMENTS)


# ---------------------------------------------------------------- active users of periods


def exact_period_users(usc, times, ends, length):
    """``{(last_day, channel): users}`` by sets."""
    channels = {}
    for r in usc:
        if r.userid is not None:
            channels.setdefault(r.sessionid, set()).add((r.channel, r.userid))
    active = {}
    for r in times:
        if r.ts is not None:
            for channel, user in channels.get(r.sessionid, ()):
                active.setdefault(r.ts.date(), {}).setdefault(channel, set()).add(user)
    out = {}
    for end in ends:
        for back in range(length):
            for channel, users in active.get(end - dt.timedelta(days=back), {}).items():
                out.setdefault((end, channel), set()).update(users)
    return {k: len(v) for k, v in out.items()}


def test_period_users_are_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.1"
    usc, times = read_table(spark, d, "user_session_channel"), read_table(spark, d, "session_timestamp")
    daily = periods.add_daily_users(usc, times, f"{fresh_namespace(spark)}.daily")
    ends = [D(2019, 1, 3) + dt.timedelta(days=35 * i) for i in range(20)]
    asked = spark.createDataFrame([(e - dt.timedelta(days=27), e) for e in ends], "first_day date, last_day date")
    got = {(r.last_day, r.channel): r.active_users for r in periods.period_active_users(daily, asked).collect()}
    want = exact_period_users(usc.collect(), times.collect(), ends, 28)
    assert got.keys() == want.keys()
    assert max(abs(got[k] / n - 1) for k, n in want.items()) < 0.05


def test_new_days_are_added_without_the_old_ones(spark):
    table = f"{fresh_namespace(spark)}.daily"
    usc = spark.createDataFrame([(1, "a", None), (1, "b", "x"), (2, "c", None), (None, "a", "x")], USER_SESSION_CHANNEL)
    days = [D(2020, 1, 1), D(2020, 1, 2)]
    for rows in ([("a", T(2020, 1, 1, 5)), ("b", T(2020, 1, 1, 6))], [("c", T(2020, 1, 2)), ("a", T(2020, 1, 2, 9)), ("a", None)]):
        daily = periods.add_daily_users(usc, spark.createDataFrame(rows, SESSION_TIMESTAMP), table)
    asked = spark.createDataFrame([(days[0], days[1]), (days[0], days[0]), (D(2021, 1, 1), D(2021, 1, 9))], "first_day date, last_day date")
    want = [(days[0], days[0], None, 1.0), (days[0], days[0], "x", 1.0), (days[0], days[1], None, 2.0), (days[0], days[1], "x", 1.0)]
    assert multiset(periods.period_active_users(daily, asked)) == sorted(want, key=repr)
    assert {(r.first_day, r.last_day) for r in periods.last_days(daily, [2]).collect()} == {(d - dt.timedelta(days=1), d) for d in days}


# ---------------------------------------------------------------- recurring payments and similar names


def test_recurring_payments_by_hand(spark):
    def at(*days):
        return [T(2020, 1, 1, 9) + dt.timedelta(days=d) for d in days]

    weekly, monthly = at(0, 7, 13, 21), at(100, 130, 161, 189, 220)
    rows = [(1, "gym", 10, t) for t in weekly] + [(1, "gym", 11, t) for t in at(0, 7, 14)] + [(2, "tv", None, t) for t in monthly]
    rows += [(3, "gym", 10, t) for t in at(0, 7, 14, 21, 21, 28, 35, 42, 70, 98, 126)]  # ends twice at day 21, turns monthly at day 42
    rows += [(4, "gym", 10, t) for t in at(0, 5, 12, 19, 28)] + [(None, "gym", 10, t) for t in at(0, 8, 16, 24)]
    three = at(0, 21, 42, 126)
    assert multiset(pay.recurring_payments(payment_rows(spark, rows))) == sorted(
        [
            (1, "gym", 10, "weekly", weekly[0], weekly[-1], 4),
            (2, "tv", None, "monthly", monthly[0], monthly[-1], 5),
            (3, "gym", 10, "weekly", three[0], three[1], 4),
            (3, "gym", 10, "weekly", three[1], three[2], 4),
            (3, "gym", 10, "monthly", three[2], three[3], 4),
            (None, "gym", 10, "weekly", *at(0, 24), 4),
        ],
        key=repr,
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(2)
    names = ["", "a", "b", "ab", "ba", "카페", "카패", "𝄞a", "Shop", "shop", " shop", "shop  ", "x" * 60, "x" * 58]
    names += ["".join(rng.choices("abc카", k=rng.randint(1, 6))) for _ in range(120)]
    for name in names[-40:]:
        names.append(name[:2] + rng.choice("abz") + name[3:])
    counts = {n: names.count(n) for n in names}
    want = [(a, b, edit_distance(a, b), counts[a], counts[b]) for a in counts for b in counts if a.encode() < b.encode() and edit_distance(a, b) <= 2]
    found = pay.similar_shop_names(payment_rows(spark, [(1, n, 1, T(2020, 1, 1)) for n in names]))
    assert multiset(found) == sorted(want, key=repr)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


# ---------------------------------------------------------------- lifetimes


def test_lifetimes_by_hand(spark):
    """Six users; the data end on day 200, so those last seen after day 110 may still come back."""
    spans = {1: (0, 0), 2: (10, 20), 3: (50, 60), 4: (100, 110), 5: (190, 200), 6: (150, 190)}
    rows = [(u, f"{u}-{i}", T(2020, 1, 1, 23) + dt.timedelta(days=d)) for u, days in spans.items() for i, d in enumerate(days)]
    usc = spark.createDataFrame([(u, s, "x") for u, s, _ in rows] + [(None, "1-0", "x")], USER_SESSION_CHANNEL)
    times = spark.createDataFrame([(s, t) for _, s, t in rows], SESSION_TIMESTAMP)
    got = sorted(returns.user_lifetime_curve(usc, times).collect())
    assert [tuple(r)[:3] for r in got] == [(0, 6, 1), (10, 5, 3), (40, 1, 0)]
    assert [r.still_active for r in got] == pytest.approx([5 / 6, 5 / 6 * 2 / 5, 5 / 6 * 2 / 5])


# ---------------------------------------------------------------- ranges of revenue


def test_range_holds_the_middle_of_redrawn_revenue(spark):
    """The shares outside are worked out from other draws, user by user."""
    rng = np.random.default_rng(6)
    amounts = {"many": rng.integers(1, 500, 400), "few": np.array([100, 100, 7]), "one": np.array([50]), "refunds": np.array([-20, 30, 30, 0])}
    users = [(i, c, int(a)) for i, (c, a) in enumerate((c, a) for c, rows in amounts.items() for a in rows)]
    channels = spark.createDataFrame([(c,) for c in [*amounts, "none"]], CHANNEL)
    usc = spark.createDataFrame([(u, str(u), c) for u, c, _ in users], USER_SESSION_CHANNEL)
    times = spark.createDataFrame([(str(u), T(2020, 5, 1)) for u, *_ in users], SESSION_TIMESTAMP)
    txns = spark.createDataFrame([(str(u), False, a) for u, _, a in users], SESSION_TRANSACTION)
    found = ranges.revenue_ranges(channels, usc, times, txns)
    got = {r.channel: r for r in found.collect()}
    assert got.keys() == amounts.keys() and {r.month for r in got.values()} == {"2020-05"}
    for channel, parts in amounts.items():
        r, drawn = got[channel], rng.poisson(1, (20_000, len(parts))) @ parts
        assert r.gross_revenue == parts.sum() and r.low <= r.high
        assert (drawn < r.low).mean() <= 0.05 and (drawn <= r.low).mean() >= 0.01
        assert (drawn > r.high).mean() <= 0.05 and (drawn >= r.high).mean() >= 0.01
    assert multiset(found) == multiset(ranges.revenue_ranges(channels, usc.repartition(5), times, txns))


# ---------------------------------------------------------------- drift of amounts


def largest_shift(own, others):
    own, others = sorted(own), sorted(others)
    return max(abs(bisect.bisect_right(own, x) / len(own) - bisect.bisect_right(others, x) / len(others)) for x in {*own, *others})


def test_drift_matches_exact_distributions(spark):
    """Amounts of forty days; on one of them they arrive in another unit, and one day is missing."""
    rng = random.Random(3)
    days = {}
    for i in range(40):
        if i != 20:
            n = 9000 if i in (5, 30) else rng.randint(1, 400)
            days[D(2020, 1, 1) + dt.timedelta(days=i)] = [10 * int(rng.lognormvariate(5, 1)) * (100 if i == 33 else 1) for _ in range(n)]
    rows = [(1, "s", a, T.combine(day, dt.time(rng.randint(0, 23)))) for day, amounts in days.items() for a in [*amounts, None]]
    got = {r.day: r for r in pay.payment_amount_drift(payment_rows(spark, rows)).collect()}
    assert got.keys() == days.keys() - {D(2020, 1, 1)}
    for day, r in got.items():
        before = [a for back in range(1, 29) for a in days.get(day - dt.timedelta(days=back), [])]
        assert (r.amounts, r.amounts_before) == (len(days[day]), len(before))
        assert abs(r.shift - largest_shift(days[day], before)) <= 0.01
        assert r.drifted == (r.shift - 0.01 > 2 * (1 / r.amounts + 1 / r.amounts_before) ** 0.5)
    assert [day for day, r in got.items() if r.drifted] == [D(2020, 2, 3)]


# ---------------------------------------------------------------- channel paths


def subsequences(path):
    found = {()}
    for channel in path:
        found |= {(*s, channel) for s in found}
    return found - {()}


def test_channel_paths_match_enumeration(spark):
    rng = random.Random(4)
    owners, times, txns, counts, paths = [], [], [], {}, 0
    for user in range(60):
        bought = False
        path = []
        for i in range(rng.randint(1, 7)):
            session, channel = f"{user}-{i}", rng.choice(["a", "b", "=", None])
            owners.append((user, session, channel))
            times += [(session, T(2020, 1, 1 + i)), (session, T(2020, 2, 1)), (session, None)]
            path += [] if bought else [channel]
            if rng.random() < 0.3:
                txns += [(session, True, 5), (session, None, None)]
                bought = True
        if bought:
            paths += 1
            for s in subsequences(path):
                counts[s] = counts.get(s, 0) + 1
    owners += [owners[0], (None, "1-0", "a")]
    txns += [("0-0", False, 0), ("nobody", False, 9)]
    frames = [spark.createDataFrame(r, s) for r, s in ((owners, USER_SESSION_CHANNEL), (times, SESSION_TIMESTAMP), (txns, SESSION_TRANSACTION))]
    got = {tuple(r.channels): (r.users, r.share) for r in visits.channel_paths(*frames, min_percent=10).collect()}
    assert got == {s: (n, n / paths) for s, n in counts.items() if n * 10 >= paths}


def test_channel_paths_without_purchases(spark):
    none = [spark.createDataFrame([], s) for s in (USER_SESSION_CHANNEL, SESSION_TIMESTAMP, SESSION_TRANSACTION)]
    assert visits.channel_paths(*none).collect() == []
