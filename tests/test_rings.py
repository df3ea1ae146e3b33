"""Rings and registration bursts against plain Python on small random logs."""

import random
from collections import defaultdict
from datetime import timedelta

from riskweave.operators.rings import account_rings, registration_bursts
from tests.helpers import device, rows, tables, ts

AS_OF = ts("2025-05-01")


def _logins(seed, n):
    rng = random.Random(seed)
    made = [dict(uid=rng.choice(["", None, *map(str, range(40))]), platform="pc_cn", login_time=AS_OF - timedelta(days=rng.randrange(40)),
                 **device(imei=rng.choice(["", None, *(f"i{k}" for k in range(25))]), oaid=rng.choice(["", "o1", "o2 "])))
            for _ in range(n)]
    return made + made[:5]


def test_rings_hold_all_accounts_that_can_be_reached(spark):
    logins = _logins(3, 45)
    denied = [dict(value='{"uid": "%d"}' % k, type="uid", list_type="blacklist") for k in (3, 7, 11, 99)]
    got = {r["uid"]: tuple(r)[1:] for r in account_rings(tables(spark, login_log=logins, blocklist=denied), AS_OF).collect()}

    users = defaultdict(set)
    for r in logins:
        if r["uid"] and r["login_time"] >= AS_OF - timedelta(days=30) and (r["imei"] or r["oaid"]):
            users[r["imei"] or r["oaid"]].add(r["uid"])
    groups = []
    for accounts in users.values():
        touched = [g for g in groups if g & accounts]
        groups = [g for g in groups if not g & accounts] + [accounts.union(*touched)]
    want = {}
    for g in groups:
        hardware = sum(1 for accounts in users.values() if accounts & g)
        want |= {u: (min(g), len(g), hardware, len(g & {"3", "7", "11", "99"})) for u in g if len(g) > 1}
    assert want and got == want


def test_a_long_chain_is_one_ring(spark):
    chain = [dict(uid=f"{100 + k}", platform="pc_cn", login_time=AS_OF - timedelta(hours=1), **device(imei=f"d{k + side}"))
             for k in range(30) for side in (0, 1)]
    got = account_rings(tables(spark, login_log=chain), AS_OF).collect()
    assert {tuple(r)[1:] for r in got} == {("100", 30, 31, 0)} and len(got) == 30


def test_bursts_count_accounts_within_24_hours(spark):
    rng = random.Random(5)
    made = [dict(uid=str(rng.randrange(12)), platform="pc_cn", game_reg_time=AS_OF - timedelta(hours=12 * rng.randrange(1, 20), seconds=rng.choice([0, 0, 1])),
                 **device(ip=rng.choice(["1.1.1.1", "2.2.2.2-fe80", "2.2.2.2", "", None, "-fe80"]))) for _ in range(80)]
    made += made[:9]
    got = {r["ipv4"]: tuple(r)[1:] for r in registration_bursts(tables(spark, registration_log=made), AS_OF).collect()}

    want = {}
    for ip in ("1.1.1.1", "2.2.2.2"):
        here = [(r["game_reg_time"], r["uid"]) for r in made if (r["ip"] or "").split("-")[0] == ip]
        sizes = {t: len({u for s, u in here if t <= s < t + timedelta(hours=24)}) for t, _ in here}
        peak = max(sizes.values())
        want[ip] = (len({u for _, u in here}), peak, min(t for t, n in sizes.items() if n == peak))
    assert got == want


def test_no_logs_no_rows(spark):
    empty = tables(spark)
    assert account_rings(empty, AS_OF).isEmpty() and registration_bursts(empty, AS_OF).isEmpty()
    assert rows(spark, "login_log", []).isEmpty()
