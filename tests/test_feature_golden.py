"""Hand-worked feature values on a tiny, fully known set of logs."""

import pytest

from riskweave.catalog import FEATURE_NAMES
from riskweave.operators.features import feature_matrix
from tests.helpers import device, tables, ts

AS_OF = ts("2024-01-31 00:00:00")
PLATFORMS = ["main"]


@pytest.fixture(scope="module")
def golden(spark):
    reg = [
        dict(uid="u1", platform="main", game_reg_time=ts("2024-01-10 00:00:00"), **device(imei="A", ip="1.1.1.1-::1")),
        dict(uid="u2", platform="main", game_reg_time=ts("2023-12-01 00:00:00"), **device(imei="A", ip="1.1.1.1")),
    ]
    login = [
        dict(uid="u1", platform="main", login_time=ts("2024-01-10 01:00:00"), **device(imei="A", ip="1.1.1.1-::1")),
        dict(uid="u1", platform="main", login_time=ts("2024-01-11 01:30:00"), **device(imei="A", ip="2.2.2.2", sim=1)),
        dict(uid="u1", platform="main", login_time=ts("2024-01-12 06:00:00"),
             **device(imei="", oaid="B", brand="Y", model="Y1", ip="", sim=1)),
        dict(uid="u1", platform="main", login_time=ts("2024-01-12 23:00:00"), **device(imei="A", ip="1.1.1.1")),
        dict(uid="u2", platform="main", login_time=ts("2024-01-20 12:00:00"), **device(imei="A", ip="3.3.3.3")),
        dict(uid="u3", platform="other", login_time=ts("2024-01-20 12:00:00"), **device(imei="A", ip="9.9.9.9")),
    ]
    roles = [dict(uid="u1", platform="main", action_id=a, role_id=r, server_id=s,
                  action_time=ts("2024-01-10 03:00:00")) for r, s, a in [("r1", "s1", 2), ("r2", "s1", 2), ("r3", "s2", 3)]]
    events = [dict(uid=u, platform="main", action_id=4, action_time=ts("2024-01-11 00:00:00"))
              for u in ["u1"] * 4 + ["u5"]]
    from decimal import Decimal
    pays = [dict(uid=u, platform="main", pay_time=ts(t), pay_money=None if m is None else Decimal(m),
                 order_status_id=s, test_order=tst)
            for u, t, m, s, tst in [("u1", "2024-01-10 02:00:00", "10", 11, 0), ("u1", "2024-01-13 02:00:00", "30", 11, 0),
                                    ("u1", "2024-01-13 02:05:00", "30", 1, 0), ("u1", "2024-01-14 00:00:00", "999", 1, 1),
                                    ("u4", "2024-01-15 00:00:00", None, 1, 0)]]
    t = tables(spark, registration_log=reg, login_log=login, role_creation_log=roles, ingame_event_log=events,
               payment_log=pays)
    fm = feature_matrix(t, AS_OF, 30, PLATFORMS)
    return {r["uid"]: [r[n] for n in FEATURE_NAMES] for r in fm.collect()}


EXPECTED = {
    "u1": [2, 1.5, 0.4, 2, 2, 3600, 2, 1.039721, 2, 1, 0.5, 13.333333, 20, 0.666667, 7200, 10, 0.5,
           30, 30, 1, 266700, 7.5, 0.25, 2, 1],
    "u2": [1, 1, 0, 1, 1, 0, 1, 0, 0, 0, 0] + [0] * 12 + [2, 1],
    "u3": [0] * 23 + [2, 1],
    "u4": [0] * 17 + [0, 0, 1, 0, 0, 0] + [0, 0],
}


def test_rows(golden):
    assert set(golden) == {"u1", "u2", "u3", "u4"}  # u5 has only activity events


@pytest.mark.parametrize("uid", sorted(EXPECTED))
def test_values(golden, uid):
    for name, got, want in zip(FEATURE_NAMES, golden[uid], EXPECTED[uid]):
        assert got == pytest.approx(want, abs=1e-6), name
