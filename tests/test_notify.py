"""Notification audiences, routing and push counts on users, matches and tokens made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from pitchside.operators.notify import audience_counts, match_audience, route, user_phones
from pitchside.plans.notifications import phone_targets, provider_requests
from pitchside.sources.schemas import MATCH_EVENT, MATCHES, USER_PREFERENCES

AT = datetime(2025, 1, 1, 12)


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def _matches(spark):
    return _rows(spark, MATCHES, dict(match_id="m1", competition_id="c", home_team_id="h", away_team_id="a"),
                 dict(match_id="m2", competition_id="c", home_team_id="x", away_team_id="h"))


def _users(spark):
    return _rows(spark, USER_PREFERENCES,
                 dict(user_id="all three", followed_teams=["a", "h", "h", None], followed_competitions=["c"], language="en"),
                 dict(user_id="league", followed_competitions=["c", None], notification_level="GOALS_ONLY"),
                 dict(user_id="away", followed_teams=["a"], followed_players=["p"], notification_level="CRITICAL_ONLY"),
                 dict(user_id="fan", followed_players=["p", "q"]),
                 dict(user_id="silent", followed_teams=["h"], followed_players=["p"], notification_level="NONE"))


def _goals(spark, n=2):
    data = '{"scorer": {"player_id": "p"}, "player": {"player_id": "q"}}'
    return _rows(spark, MATCH_EVENT, *[dict(event_id=f"e{i:02d}", match_id="m1", event_type="GOAL_SCORED", occurred_at=AT, received_at=AT,
                                             sequence_number=i, data=data) for i in range(n)])


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_each_follower_gets_the_first_events_of_a_match_once(spark):
    sent = route(_goals(spark, 12), _matches(spark), _users(spark))
    got = {r.user_id: (r.n, r.last, r.language) for r in sent.groupBy("user_id").agg(
        F.count("*").alias("n"), F.max("event_id").alias("last"), F.first("language").alias("language")).collect()}
    assert got == {"all three": (10, "e09", "en"), "league": (10, "e09", "fr"), "away": (10, "e09", "fr"), "fan": (10, "e09", "fr")}


def test_a_match_audience_is_not_shuffled(spark):
    """There are far more pairs of matches and followers than of either: only the join's inputs may move."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audience = match_audience(_matches(spark), _users(spark))
        assert _shuffles(audience) == 2
        assert sorted(map(tuple, audience.collect())) == [
            ("m1", "all three", "ALL"), ("m1", "away", "CRITICAL_ONLY"), ("m1", "league", "GOALS_ONLY"), ("m1", "silent", "NONE"),
            ("m2", "all three", "ALL"), ("m2", "league", "GOALS_ONLY"), ("m2", "silent", "NONE")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_audience_counts_look_up_player_followers_without_the_audience(spark):
    """The match audience is built once, to be counted, and not again to leave out its members."""
    counts = audience_counts(_goals(spark), _matches(spark), _users(spark))
    assert "LeftAnti" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.event_id, r.users) for r in counts.collect()) == [("e00", 4), ("e01", 4)]


def test_tokens_of_one_user_are_counted_before_messages_are_shuffled(spark):
    rows = [("u", "fcm", "t1", True), ("u", "FCM ", "t1", True), ("u", "fcm", "t2", True), ("u", "fcm", "both", True), ("u", "fcm", "old", False),
            ("v", "fcm", "both", True), ("v", "apns", "both", True), ("w", "web", "t3", True)]
    devices = spark.createDataFrame(rows, "user_id string, platform string, token string, is_valid boolean")
    phones = user_phones(devices)
    assert {(r.user_id, p.platform, p.own, len(p.shared)) for r in phones.collect() for p in r.phones} == {
        ("u", "fcm", 2, 1), ("v", "fcm", 0, 1), ("v", "apns", 1, 0)}
    messages = phones.select("user_id", "phones", F.lit("e").alias("event_id"), F.lit("fr").alias("language"), F.lit(True).alias("complete"))
    got = provider_requests(phone_targets(messages), summed=True).select("platform", "recipients", "tokens", "rendered", "requests")
    assert sorted(map(tuple, got.collect())) == [("apns", 1, 1, 1, 1), ("fcm", 2, 3, 4, 1)]
