"""The home feed and the comparison of request rules, against plain Python over the same rows."""

import datetime as dt
import json

from maternis.plans.home_feed import weekly_home_feed
from maternis.tables import read_table


def test_home_feed(spark, sf001):
    end = dt.datetime(2026, 7, 1)
    rows = lambda name: read_table(spark, sf001, name).collect()
    latest = {}
    for c in rows("checkins"):
        if c["cluster_id"] is not None and c["response_date"] < end:
            latest[c["pregnancy_id"]] = max(latest.get(c["pregnancy_id"], (dt.datetime.min, "", 0)), (c["response_date"], c["checkin_id"], c["cluster_id"]))
    content = {r["week"]: (r["title"], r["text"]) for r in rows("weekly_content")}
    known = {t["tip_id"] for t in rows("tips")}
    links = {(r["cluster_id"], r["tip_id"]) for r in rows("cluster_tips") if r["tip_id"] in known}
    active = {p["pregnancy_id"] for p in rows("pregnancies") if p["status"] == "ACTIVE" and p["created_at"] < end}
    feed = weekly_home_feed(spark, sf001).collect()
    assert {r["pregnancy_id"] for r in feed} == active and len(feed) == len(active)
    for r in feed:
        cluster = latest.get(r["pregnancy_id"], (None, None, None))[2]
        assert r["cluster_id"] == cluster
        assert (r["content_title"], r["content_text"]) == content.get(r["current_week"], content.get(0, (None, None)))
        assert [t["tip_id"] for t in r["tips"]] == sorted(t for c, t in links if c == cluster)
