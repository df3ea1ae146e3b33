"""One case per documented semantic trap, on small hand-made logs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskweave.functions.columns import days_span, lookup_fingerprint
from riskweave.operators.features import device_features, feature_matrix
from riskweave.operators.scoring import rounded
from riskweave.sources.scans import login_scan
from tests.helpers import device, rows, tables, ts

AS_OF = datetime(2025, 5, 1)


def _login(uid, t, platform="p", **dev):
    return dict(uid=uid, platform=platform, login_time=ts(t), **device(**dev))


def test_days_are_floored_elapsed_spans(spark):
    df = spark.createDataFrame([(ts("2025-04-01 00:00:00"), ts("2025-04-02 23:59:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(days_span("a", "b")).first()[0] == 1.0


def test_window_is_half_open(spark):
    t = tables(spark, login_log=[_login("a", "2025-05-01 00:00:00"), _login("b", "2025-04-30 23:59:59"),
                                 _login("c", "2025-04-29 00:00:00"), _login("d", "2025-04-28 23:59:59")])
    got = {r["uid"] for r in login_scan(t, AS_OF, 2).collect()}
    assert got == {"b", "c"}


def test_empty_platform_list_means_all_and_case_matters(spark):
    t = tables(spark, login_log=[_login("a", "2025-04-30 10:00:00", platform="android_cn"),
                                 _login("b", "2025-04-30 10:00:00", platform="ANDROID_CN"),
                                 _login("c", "2025-04-30 10:00:00", platform=None)])
    assert {r["uid"] for r in login_scan(t, AS_OF, 2, platforms=[]).collect()} == {"a", "b", "c"}
    assert {r["uid"] for r in login_scan(t, AS_OF, 2, platforms=["android_cn"]).collect()} == {"a"}


def test_empty_cohort_keeps_nothing_and_uids_are_exact_text(spark):
    t = tables(spark, login_log=[_login("1", "2025-04-30 10:00:00"), _login("1 ", "2025-04-30 10:00:00"),
                                 _login(None, "2025-04-30 10:00:00")])
    assert login_scan(t, AS_OF, 2, cohort=[]).count() == 0
    assert {r["uid"] for r in login_scan(t, AS_OF, 2).collect()} == {"1", "1 "}
    assert [r["uid"] for r in login_scan(t, AS_OF, 2, cohort=["1"]).collect()] == ["1"]


def test_log_fingerprint_keeps_tabs_lookup_strips_them(spark):
    t = tables(spark, login_log=[_login("a", "2025-04-30 10:00:00", imei="86\t")])
    assert login_scan(t, AS_OF, 2).first()["device_fp"] == "86\t"
    df = spark.createDataFrame([("86\t", "", "", "b", "m", "o", "v", "u")],
                               "imei string, oaid string, idfv string, device_brand string, device_model string, "
                               "os string, system_version string, split_ua string")
    assert df.select(lookup_fingerprint()).first()[0] == "86"


def test_blank_devices_share_one_fingerprint(spark):
    t = tables(spark, login_log=[_login("a", "2025-04-30 10:00:00", imei="", brand=None, model=None, os_=None,
                                        version=None, ua=None),
                                 _login("b", "2025-04-30 11:00:00", imei="", brand=None, model=None, os_=None,
                                        version=None, ua=None)])
    fm = {r["uid"]: r for r in feature_matrix(t, AS_OF, 2).collect()}
    assert fm["a"]["accounts_per_device"] == 2.0 == fm["b"]["accounts_per_device"]


def test_empty_ip_counts_in_daily_ips_but_not_in_accounts_per_ip(spark):
    t = tables(spark, login_log=[_login("a", "2025-04-30 10:00:00", imei="x", ip=""),
                                 _login("b", "2025-04-30 10:00:00", imei="y", ip="")])
    fm = {r["uid"]: r for r in feature_matrix(t, AS_OF, 2).collect()}
    assert fm["a"]["distinct_ip_count_daily"] == 1.0
    assert fm["a"]["accounts_per_ip"] == 1.0


def test_edges_ignore_platforms_counts_do_not(spark):
    t = tables(spark, login_log=[_login("a", "2025-04-30 10:00:00", platform="main", imei="D"),
                                 _login("b", "2025-04-30 10:00:00", platform="other", imei="D")])
    fm = {r["uid"]: r for r in feature_matrix(t, AS_OF, 2, platforms=["main"]).collect()}
    assert set(fm) == {"a", "b"}
    assert fm["b"]["accounts_per_device"] == 1.0 and fm["b"]["distinct_device_count"] == 0.0
    assert fm["a"]["accounts_per_device"] == 1.0


def test_null_uid_rows_are_dropped(spark):
    t = tables(spark, login_log=[_login(None, "2025-04-30 10:00:00", imei="D"),
                                 _login("a", "2025-04-30 10:00:00", imei="D")])
    fm = {r["uid"]: r for r in feature_matrix(t, AS_OF, 2).collect()}
    assert set(fm) == {"a"} and fm["a"]["accounts_per_device"] == 1.0


def test_activity_alone_gives_no_row_payment_alone_does(spark):
    t = tables(spark, ingame_event_log=[dict(uid="a", platform="p", action_id=4, action_time=ts("2025-04-30 10:00:00"))],
               payment_log=[dict(uid="b", platform="p", pay_money=None, order_status_id=11, test_order=0,
                                 pay_time=ts("2025-04-30 10:00:00"))])
    fm = {r["uid"]: r for r in feature_matrix(t, AS_OF, 2).collect()}
    assert set(fm) == {"b"}
    assert fm["b"]["payment_frequency"] == 1.0 and fm["b"]["accounts_per_device"] == 0.0


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.00005,), (0.00015,), (0.12345,)], "x double")
    assert [r[0] for r in df.select(rounded(F.col("x"))).collect()] == [0.0, 0.0002, 0.1234]


def test_simulator_ratio_skips_nulls(spark):
    t = tables(spark, login_log=[_login("a", "2025-04-30 10:00:00", sim=1), _login("a", "2025-04-30 11:00:00", sim=None)])
    assert device_features(t, AS_OF, 2).first()["is_simulator_ratio"] == 1.0


def test_declared_schema_is_enforced(spark):
    from riskweave.sources.tables import LogTables, SchemaMismatch
    bad = spark.createDataFrame([("a", 1)], "uid string, login_time int")
    with pytest.raises(SchemaMismatch):
        LogTables.from_frames(spark, login_log=rows(spark, "login_log", [])).with_table("login_log", bad).login


def test_cross_account_maxima_match_plain_counts(spark, data_dir):
    from riskweave.operators.graph import edge_summary, key_edges
    from riskweave.sources.tables import LogTables
    t = LogTables.from_dir(spark, f"{data_dir}/sf0.01")
    edges = key_edges(t, AS_OF, 30, attributes=True, roles=True)
    rows = edges.collect()
    users = {}
    for r in rows:
        users.setdefault((r["kind"], r["key"]), set()).add(r["uid"])
    want = {}
    for r in rows:
        if r["uid"] and r["kind"] in ("device", "ip") and (r["kind"], r["key"]) != ("ip", ""):
            most = want.setdefault(r["uid"], {"device": 1, "ip": 1})
            most[r["kind"]] = max(most[r["kind"]], len(users[r["kind"], r["key"]]))
    summary = edge_summary(edges)
    got = {r["uid"]: {"device": r["apd"] or 1, "ip": r["api"] or 1} for r in summary.where("has_cross").collect()}
    assert got == want
    cohort = sorted(want)[::50]
    part = {r["uid"]: {"device": r["apd"] or 1, "ip": r["api"] or 1}
            for r in edge_summary(edges, cohort).where("has_cross").collect()}
    assert part == {u: want[u] for u in cohort}
