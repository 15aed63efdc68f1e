"""Host features, clustering and hourly anomaly flags on rows built here.

All addresses and volumes are made up for the test."""

from pyspark.sql import functions as F

from tracestats.operators import profiles, records

HOUR = 3600


def line(t, src, dst, size, direction=">"):
    return f"ADU: {t}.000000 {src}.40000 {direction} {dst}.443 {size} SEQ"


def test_features_match_a_plain_count(lines_df):
    lines = [
        line(0, "10.0.0.1", "198.18.0.10", 100),
        line(10, "10.0.0.1", "198.18.0.10", 200, "<"),
        line(HOUR + 5, "10.0.0.2", "198.18.0.10", 50),
        line(2 * HOUR, "10.0.0.3", "10.0.0.3", 7),
        "SYN: 1.0 10.0.0.9.1 > 198.18.0.10.443",
    ]
    feats = {r.host: r for r in profiles.host_features(records.parse_records(lines_df(lines), with_time=True)).collect()}
    hub = feats["198.18.0.10"]
    assert (hub.bytes_sent, hub.bytes_received, hub.n_records, hub.n_peers, hub.hours_active) == (200, 150, 3, 2, 2)
    self_host = feats["10.0.0.3"]
    assert (self_host.n_records, self_host.n_peers, self_host.bytes_sent, self_host.bytes_received) == (1, 1, 7, 7)
    assert "10.0.0.9" not in feats


def test_clusters_name_servers_clients_and_scanners(lines_df):
    lines = []
    servers = [f"198.18.0.{i}" for i in range(1, 6)]
    clients = [f"10.0.{i // 200}.{i % 200}" for i in range(300)]
    for i, c in enumerate(clients):
        s = servers[i % len(servers)]
        for h in range(6):
            lines.append(line(h * HOUR + i, c, s, 300))
            lines.append(line(h * HOUR + i + 1, c, s, 90000 + i, "<"))
    scanners = [f"203.0.113.{i}" for i in range(60, 66)]
    for s_i, scanner in enumerate(scanners):
        for j in range(200):
            lines.append(line(j * 17 + s_i, scanner, f"192.0.{2 + j % 2}.{j // 2}", 1))
    out = profiles.host_traffic_clusters(records.parse_records(lines_df(lines), with_time=True), k=4)
    rows = {r.host: r for r in out.collect()}
    assert len(rows) == out.select("host").distinct().count()
    assert {r.cluster for r in rows.values()} <= {0, 1, 2, 3}
    assert all(rows[s].profile == "scanner" for s in scanners)
    assert all(rows[s].profile == "server" for s in servers)
    assert sum(rows[c].profile == "client" for c in clients) >= 0.9 * len(clients)


def test_spike_hour_is_flagged(lines_df):
    lines = [line(h * HOUR + 30, "10.0.0.5", "198.18.0.10", 1000 + h) for h in range(24)]
    lines.append(line(7 * HOUR + 40, "10.0.0.5", "198.18.0.10", 50_000_000))
    flagged = profiles.hourly_volume_anomalies(records.parse_records(lines_df(lines), with_time=True))
    rows = flagged.where(F.col("host") == "10.0.0.5").collect()
    assert [(r.hour_start.hour, r.kind) for r in rows] == [(7, "spike")]
    assert rows[0].active_hours == 24


def test_steady_host_and_silent_hours_are_flagged(lines_df):
    # Made-up traffic: exactly 1,000 bytes in every hour but one of 50 MB and one without any.
    lines = [line(h * HOUR + 30, "10.0.0.6", "198.18.0.10", 50_000_000 if h == 9 else 1000) for h in range(24) if h != 15]
    flagged = profiles.hourly_volume_anomalies(records.parse_records(lines_df(lines), with_time=True))
    rows = {(r.hour_start.hour, r.kind, r.n_bytes) for r in flagged.where(F.col("host") == "10.0.0.6").collect()}
    assert rows == {(9, "spike", 50_000_000), (15, "drop", 0)}


def test_features_are_computed_once(lines_df):
    recs = records.parse_records(lines_df([line(i, f"10.0.0.{i}", "198.18.0.10", 100 * i) for i in range(1, 9)]), with_time=True)
    plan = profiles.host_traffic_clusters(recs, k=2)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftOuter" not in plan
