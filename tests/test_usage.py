"""Handovers of accounts, use of list entries and exposure to fraud, on hand-made rows."""

from riskweave.plans.reports import account_handovers, fraud_exposure, list_entry_usage
from tests.helpers import device, tables, ts

AS_OF = ts("2025-05-01")


def login(uid, time, **fields):
    return dict(uid=uid, platform="p", login_time=ts(time), **device(**fields))


def test_handovers(spark):
    logins = [
        login("sold", "2025-04-10", imei="a", ip="1.1.1.1"), login("sold", "2025-04-11", imei=" a\t", oaid="x", ip="2.2.2.2"),
        login("sold", "2025-04-12", imei="b", ip="1.1.1.1"), login("sold", "2025-04-12", imei="b", ip="1.1.1.1"),
        login("sold", "2025-04-14", imei="c", ip="3.3.3.3"),
        login("back", "2025-04-10", imei="a"), login("back", "2025-04-11", imei="b"), login("back", "2025-04-12", imei="a"),
        login("kept", "2025-04-10", imei="a", oaid="x"), login("kept", "2025-04-11", imei="b", oaid="x"),
        login("twice", "2025-04-10", imei="a"), login("twice", "2025-04-10", imei="b"),
        login("blank", "2025-04-10"), login("blank", "2025-04-11", imei="z"), login("", "2025-04-10", imei="a"), login(None, "2025-04-12", imei="b"),
    ]
    got = {tuple(r) for r in account_handovers(tables(spark, login_log=logins), AS_OF).collect()}
    assert got == {("sold", ts("2025-04-12"), ts("2025-04-11"), True), ("sold", ts("2025-04-14"), ts("2025-04-12"), False)}


def test_list_entry_usage(spark):
    entry = lambda key, kind, which="blacklist": dict(value=f'{{"{kind}":"{key}"}}', type=kind, list_type=which, platform="")
    t = tables(
        spark, blocklist=[entry("u1", "uid"), entry("u1", "uid", "whitelist"), entry("gone", "uid"), entry("1.1.1.1", "ip")],
        login_log=[login("u1", "2025-04-10"), login("u1", "2025-04-10"), login(None, "2025-04-20"), login("u2", "2025-03-01"), login("u3", "2025-04-09")],
        registration_log=[dict(uid="u2", platform="p", game_reg_time=ts("2025-04-08"), **device())],
        payment_log=[dict(uid=u, platform="p", pay_money=None, order_status_id=s, test_order=0, pay_time=ts("2025-04-10")) for u, s in (("u1", 1), ("u2", 11))])
    got = {tuple(r) for r in list_entry_usage(t, AS_OF).collect()}
    hit = (1, 1, 2, ts("2025-04-10"))
    assert got == {("uid", "blacklist", "u1", *hit), ("uid", "whitelist", "u1", *hit), ("uid", "blacklist", "gone", 0, 0, 0, None),
                   ("ip", "blacklist", "1.1.1.1", 3, 1, 4, ts("2025-04-20"))}


def test_fraud_exposure(spark):
    scores = spark.createDataFrame([("a", ["BOT", "FARM", "BULK", "TRADE"], "high"), ("b", ["BOT"], "low"), ("c", [], "medium")],
                                   "uid string, primary_risk_types array<string>, risk_label string")
    totals = spark.createDataFrame([("a", 2.5), ("b", 1.0), ("x", 9.0)], "uid string, success_total_payment double")
    got = {r[0]: tuple(r)[1:] for r in fraud_exposure(scores, totals).collect()}
    assert len(got) == 9 and got["BOT"] == (2, 3.5, 1, 2.5) and got["FARM"] == got["BULK"] == (1, 2.5, 1, 2.5)
    assert got["TRADE"] == got["MULTI"] == (0, 0.0, 0, 0.0)
