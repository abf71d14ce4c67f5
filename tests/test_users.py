"""Active users, retention, usage time and users online, against plain counting.

All rows are made up for the test; one user and one package hold most of them.
"""

import random
from collections import defaultdict

from logtide.plans import app_users as A

DAY = 86_400_000
ITEMS = "user_id long, package_id string, time_ms long, is_new_user long"
BEHAVIOR = "begintime long, data array<struct<activetime: bigint, package: string>>, day string, endtime long, userId long"


def _items():
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, rng.randrange(12)]), rng.choice(["p", "p", "P", "q"]), rng.randrange(-40 * DAY, 60 * DAY), rng.choice([0, 0, 1, None])) for _ in range(600)]
    return rows + [(None, "p", 0, 1), (1, None, 0, 1), (77, "late", 90 * DAY - 1, 1), (77, "late", 97 * DAY, 2), (78, "late", 120 * DAY, 0), (79, "far", 2**63 - 1, 1), (79, "far", -(2**63), 1)] + rows[:50]


def _user_days(rows):
    days = defaultdict(set)
    for user, package, ms, _ in rows:
        if user is not None and package is not None:
            days[package, ms // DAY].add(user)
    return days


def test_active_users_equal_plain_counts(spark):
    days = _user_days(_items())

    def span(package, at, n):
        return len(set().union(*[users for (p, d), users in days.items() if p == package and at - n < d <= at]))

    want = sorted((package, span(package, at, 1), span(package, at, 7), span(package, at, 30)) for package, at in days)
    found = A.active_users(spark.createDataFrame(_items(), ITEMS).repartition(5)).collect()
    assert sorted((r["package_id"], r["daily_users"], r["weekly_users"], r["monthly_users"]) for r in found) == want
    assert {r["day"] for r in found if r["package_id"] == "late"} == {"19700331", "19700408", "19700501"}


def test_retention_equals_plain_counts(spark):
    joined, want = {}, defaultdict(set)
    for user, package, ms, new in _items():
        if new == 1 and None not in (user, package):
            joined[package, user] = min(ms // DAY, joined.get((package, user), ms // DAY))
    for (package, at), users in _user_days(_items()).items():
        for user in users:
            start = joined.get((package, user))
            if start is not None and at >= start:
                want[package, start, at - start].add(user)
    found = A.retention(spark.createDataFrame(_items(), ITEMS).repartition(5)).collect()
    assert sorted((r["package_id"], r["days_later"], r["joined_users"], r["active_users"]) for r in found) == sorted((p, n, len(want[p, d, 0]), len(u)) for (p, d, n), u in want.items())


def _sessions():
    rng = random.Random(6)
    rows = []
    for _ in range(400):
        start = rng.randrange(500)
        data = rng.choice([None, [], [(5, "a"), (7, "a"), (None, "b")], [(1, None), None]])
        rows.append((start, data, rng.choice(["d1", None]), rng.choice([1, None, start, start + rng.randrange(60)]), rng.choice([1, 1, 1, None, rng.randrange(9)])))
    return rows + rows[:100] + [(None, None, None, None, None), (-(2**62), None, "d1", 2**62, 50)]
