"""Rendered notifications: one row per notifiable event and requested language,
English fallback, the generic form for untemplated types, and completeness
decided by the variables each template needs."""

import json

from pitchside.plans.notifications import notification_dead_letters, render_notifications
from pitchside.sources.tables import Tables

NOTIFIABLE = {"GOAL_SCORED", "RED_CARD", "PENALTY_AWARDED", "GOAL_DISALLOWED", "VAR_DECISION", "FULL_TIME", "HALF_TIME"}
TEMPLATED = {"GOAL_SCORED", "RED_CARD", "PENALTY_AWARDED", "FULL_TIME", "HALF_TIME"}


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def _complete(etype, data, known_match):
    try:
        d = json.loads(data) if data is not None else None
    except ValueError:
        d = None
    side = _get(d, "team", "side") if _get(d, "team", "side") in ("HOME", "AWAY") else (
        _get(d, "team_awarded", "side") if _get(d, "team_awarded", "side") in ("HOME", "AWAY") else None)
    minute = _get(d, "match_minute")
    minute_ok = isinstance(minute, int) and not isinstance(minute, bool) and abs(minute) < 2 ** 31
    if etype == "GOAL_SCORED":
        return known_match and side is not None and isinstance(_get(d, "scorer", "name"), str) and minute_ok
    if etype == "RED_CARD":
        return known_match and side is not None and isinstance(_get(d, "player", "name"), str) and minute_ok
    if etype == "PENALTY_AWARDED":
        return known_match and side is not None and minute_ok
    return known_match


def test_rendering_rules(spark, odd_dir):
    t = Tables(spark, odd_dir)
    out = render_notifications(spark, odd_dir).toPandas()
    ev = t.match_events.toPandas().drop_duplicates("event_id")
    ev = ev[ev.event_type.isin(NOTIFIABLE)]
    known = set(t.matches.toPandas().match_id)
    assert len(out) == 4 * len(ev)
    by_id = ev.set_index("event_id")
    for r in out.itertuples():
        e = by_id.loc[r.event_id]
        assert r.template_language == (r.language if r.language in ("fr", "en", "ar") else "en")
        assert r.templated == (e.event_type in TEMPLATED)
        if not r.templated:
            assert r.complete and r.title == e.event_type and r.body == e.data
            continue
        assert r.complete == _complete(e.event_type, e.data, e.match_id in known), (r.event_id, e.data)
        assert (r.title is not None and r.body is not None) == r.complete


def test_dead_letter_counts_match_incomplete_messages(spark, odd_dir):
    rendered = render_notifications(spark, odd_dir).toPandas()
    ev = Tables(spark, odd_dir).match_events.toPandas().drop_duplicates("event_id").set_index("event_id")
    rendered["event_type"] = ev.loc[rendered.event_id, "event_type"].values
    want = rendered[~rendered.complete].groupby(["event_type", "language"]).size().to_dict()
    got = {(r.event_type, r.language): r.messages for r in notification_dead_letters(spark, odd_dir).collect()}
    assert got == want
    assert all(r.missing for r in notification_dead_letters(spark, odd_dir).collect())
