"""Notification routing: who follows an event, what their preferences let
through, the per-user cap, message text and device batches.

The fan-out never joins events with users directly. A match's audience (fans of
either club and followers of its competition) is the same for every event of the
match, so it is built once per match, and each match takes its events to its
followers per preference level. Only followers of a single player are matched event
by event, and a player's followers are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.functions import rules as R
from pitchside.operators.running import Scan, prefix_scan

LEVEL_CLASSES = ("ALL", "GOALS_ONLY", "CRITICAL_ONLY", "NONE")
# Payload paths of the players whose followers hear about an event.
FOLLOWED_PLAYER_PATHS = ("$.scorer.player_id", "$.player.player_id", "$.fouled_player.player_id")


def level_class(level: Column) -> Column:
    """A user's notification level; null and unknown values mean ALL."""
    return F.when(level.isin(*LEVEL_CLASSES), level).otherwise(F.lit("ALL"))


def admitting_levels(event_type: Column) -> Column:
    """Level classes that let an event type through."""
    return (F.when(event_type.isin(*R.CRITICAL_TYPES) & event_type.isin(*R.GOAL_TYPES),
                   F.array(*[F.lit(x) for x in ("ALL", "GOALS_ONLY", "CRITICAL_ONLY")]))
            .when(event_type.isin(*R.CRITICAL_TYPES), F.array(F.lit("ALL"), F.lit("CRITICAL_ONLY")))
            .when(event_type.isin(*R.GOAL_TYPES), F.array(F.lit("ALL"), F.lit("GOALS_ONLY")))
            .otherwise(F.array(F.lit("ALL"))))


def notifiable(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type").isin(*R.NOTIFIABLE_TYPES))


def event_players(v: Column) -> Column:
    """Distinct followed-player ids an event names."""
    return F.array_distinct(F.filter(F.array(*[J.string(v, p) for p in FOLLOWED_PLAYER_PATHS]),
                                     lambda x: x.isNotNull()))


def _held(ids: str, value: Column) -> Column:
    return F.coalesce(F.array_contains(ids, value), F.lit(False))


def match_followers(matches: DataFrame, users: DataFrame, *same: str) -> DataFrame:
    """Each match with each user who follows either club or its competition, once. Both frames
    keep their other columns; those named in ``same`` have to be equal as well.

    A user counts through the first of home club, away club and competition that they follow.
    So repeats are dropped within the join, and the pairs are never shuffled or held.
    """
    def ids(column: str, kind: str) -> Column:
        return F.transform(F.coalesce(column, F.array().cast("array<string>")), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("id")))

    def key(kind: str, column: str, *before: str) -> Column:
        earlier = [F.col(c) for c in before] + [F.lit(None).cast("string")] * (2 - len(before))
        return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"), earlier[0].alias("_first"), earlier[1].alias("_second"))

    follows = (users.withColumn("_f", F.explode(F.array_union(ids("followed_teams", "team"), ids("followed_competitions", "comp"))))
               .select("*", "_f.*").filter("id IS NOT NULL").drop("_f", "followed_competitions", "followed_players"))
    keys = matches.withColumn("_k", F.explode(F.array(
        key("team", "home_team_id"), key("team", "away_team_id", "home_team_id"), key("comp", "competition_id", "home_team_id", "away_team_id"))))
    keys = keys.select("*", "_k.*").filter("id IS NOT NULL").drop("_k", "home_team_id", "away_team_id", "competition_id")
    return (follows.join(keys, ["kind", "id", *same])
            .filter(~_held("followed_teams", F.col("_first")) & ~_held("followed_teams", F.col("_second")))
            .drop("kind", "id", "_first", "_second", "followed_teams"))


MATCH_KEYS = ["match_id", "home_team_id", "away_team_id", "competition_id"]


def followers(users: DataFrame, *kept: str) -> DataFrame:
    """Users with their level class, what they follow and the columns named in ``kept``."""
    return users.select("user_id", level_class(F.col("notification_level")).alias("level"), "followed_teams",
                        "followed_competitions", "followed_players", *kept)


def match_audience(matches: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (match_id, user_id, level) for users following either club or the
    competition of a match."""
    return match_followers(matches.select(*MATCH_KEYS), followers(users)).select("match_id", "user_id", "level")


def player_audience(events: DataFrame, matches: DataFrame, fans: DataFrame) -> DataFrame:
    """``events`` with each of the ``followers`` who follow one of their ``players`` but not the
    match, and whose level lets the event through. Who follows two of the players comes twice."""
    by_player = fans.withColumn("player_id", F.explode(F.array_distinct("followed_players"))).drop("followed_players")
    follows_match = (_held("followed_teams", F.col("home_team_id")) | _held("followed_teams", F.col("away_team_id"))
                     | _held("followed_competitions", F.col("competition_id")))
    return (events.withColumn("player_id", F.explode("players")).join(matches.select(*MATCH_KEYS), "match_id", "left")
            .join(by_player, "player_id")
            .filter(F.array_contains(admitting_levels(F.col("event_type")), F.col("level")) & ~follows_match)
            .drop("players", "player_id", "followed_teams", "followed_competitions", *MATCH_KEYS[1:]))


def audience_counts(events: DataFrame, matches: DataFrame, users: DataFrame) -> DataFrame:
    """Per notifiable event, the number of distinct users who follow it and whose
    level lets it through (no per-match cap)."""
    ev, v = J.with_parsed(notifiable(events).dropDuplicates(["event_id"]), "data")
    ev = ev.select("event_id", "match_id", "event_type", event_players(v).alias("players"))
    per_level = match_audience(matches, users).groupBy("match_id", "level").agg(F.count(F.lit(1)).alias("n"))
    by_match = (ev.select("event_id", "match_id", F.explode(admitting_levels(F.col("event_type"))).alias("level"))
                .join(per_level, ["match_id", "level"])
                .groupBy("event_id").agg(F.sum("n").alias("_m")))
    by_player = player_audience(ev, matches, followers(users)).groupBy("event_id").agg(F.count_distinct("user_id").alias("_p"))
    return (ev.select("event_id", "match_id", "event_type")
            .join(by_match, "event_id", "left").join(by_player, "event_id", "left")
            .select("event_id", "match_id", "event_type",
                    (F.coalesce(F.col("_m"), F.lit(0)) + F.coalesce(F.col("_p"), F.lit(0))).alias("users"))
            .filter(F.col("users") > 0))


def language(lang: Column) -> Column:
    """Message language: trimmed, lower-cased fr, en or ar; others en; null fr."""
    t = F.lower(F.trim(lang))
    return (F.when(lang.isNull(), F.lit(R.DEFAULT_LANGUAGE))
            .when(t.isin(*R.SUPPORTED_LANGUAGES), t).otherwise(F.lit(R.FALLBACK_LANGUAGE)))


def route(events: DataFrame, matches: DataFrame, users: DataFrame,
          cap: int = R.NOTIFICATIONS_PER_USER_MATCH, of_event: tuple = (), of_user: tuple = ()) -> DataFrame:
    """Notifications to send: (user, event) pairs, at most once each and the
    first ``cap`` per user and match in match order, with the columns of
    ``events`` and ``users`` that ``of_event`` and ``of_user`` name.

    Match followers of one level all receive the same first ``cap`` admitted
    events of the match, so each match carries these events to its followers of
    that level and the notifications come straight out of that join;
    player-only followers are capped per (user, match).
    ``events`` are first copies (one row per event of a match).
    """
    ev, v = J.with_parsed(notifiable(events), "data")
    ev = ev.select("event_id", "match_id", "event_type", "sequence_number", "occurred_at", *of_event,
                   event_players(v).alias("players"))
    order = [F.col("sequence_number").asc_nulls_last(), F.col("occurred_at"), F.col("event_id")]
    fans = followers(users.withColumn("language", language(F.col("language"))), "language", *of_user).filter("level != 'NONE'")
    sent = ["user_id", "language", *of_user, "match_id"]
    per_level = ev.withColumn("level", F.explode(admitting_levels(F.col("event_type"))))
    first_per_level = (per_level.withColumn("_rank", F.row_number().over(
        Window.partitionBy("match_id", "level").orderBy(*order))).filter(F.col("_rank") <= cap)
        .groupBy("match_id", "level").agg(F.collect_list(F.struct("event_id", "event_type", *of_event)).alias("_events")))
    from_match = (match_followers(matches.select(*MATCH_KEYS).join(first_per_level, "match_id"), fans, "level")
                  .select(*sent, F.inline("_events")))

    from_player = player_audience(ev, matches, fans).dropDuplicates(["user_id", "event_id"])
    from_player = (from_player.withColumn("_rank", F.row_number().over(
        Window.partitionBy("user_id", "match_id").orderBy(*order))).filter(F.col("_rank") <= cap)
        .select(*sent, "event_id", "event_type", *of_event))
    return (from_match.unionByName(from_player)
            .withColumn("priority", R.push_priority(F.col("event_type")))
            .select("user_id", "event_id", "match_id", "event_type", "priority", "language", *of_event, *of_user))


# ---------------------------------------------------------------- message text
# Message templates per language: (title, body). The title carries the score line or
# the club, so that a locked phone shows what matters; the body has the details.
_SCORE = "{home_team} {home_score} : {away_score} {away_team}"
TEMPLATES = {
    "GOAL_SCORED": {
        "en": (_SCORE, "Minute {minute}: {scorer_name} finds the net, and {team_name} fans can cheer."),
        "fr": (_SCORE, "Minute {minute} : {scorer_name} trouve le chemin des filets, {team_name} peut exulter."),
        "ar": (_SCORE, "الدقيقة {minute}: {scorer_name} يهز الشباك وجماهير {team_name} تحتفل."),
    },
    "RED_CARD": {
        "en": ("{team_name} down a player", "{player_name} saw red in minute {minute}."),
        "fr": ("{team_name} en infériorité", "{player_name} a vu rouge à la minute {minute}."),
        "ar": ("{team_name} بنقص لاعب", "غادر {player_name} الملعب بعد بطاقة حمراء، الدقيقة {minute}."),
    },
    "PENALTY_AWARDED": {
        "en": ("Spot kick coming up", "The referee points to the spot in minute {minute}: {team_name} to shoot."),
        "fr": ("Tir au but imminent", "L'arbitre montre le point à la minute {minute} : {team_name} va tirer."),
        "ar": ("تسديدة من نقطة الجزاء", "الحكم يشير إلى النقطة في الدقيقة {minute} و{team_name} يستعد للتسديد."),
    },
    "FULL_TIME": {"en": ("Full time", _SCORE), "fr": ("Score final", _SCORE), "ar": ("النتيجة النهائية", _SCORE)},
    "HALF_TIME": {"en": ("Half time", _SCORE), "fr": ("Mi-temps", _SCORE), "ar": ("استراحة", _SCORE)},
}
REQUESTED_LANGUAGES = ("fr", "en", "ar", "de")


def _parts(template: str):
    out, i = [], 0
    while i < len(template):
        j = template.find("{", i)
        if j < 0:
            out.append(("text", template[i:]))
            break
        if j > i:
            out.append(("text", template[i:j]))
        k = template.index("}", j)
        out.append(("var", template[j + 1:k]))
        i = k + 1
    return out


def _fill(template: str, variables: dict) -> Column:
    """Template text with variables; ``concat`` yields null when any is null."""
    return F.concat(*[F.lit(t) if kind == "text" else variables[t].cast("string") for kind, t in _parts(template)])


def needed_variables(event_type: str) -> set:
    """Template variables a type's messages use, over all languages."""
    names = set()
    for title, body in TEMPLATES[event_type].values():
        names |= {t for kind, t in _parts(title) + _parts(body) if kind == "var"}
    return names


def render(events: DataFrame, variables: dict) -> DataFrame:
    """Title and body of each event in each requested language.

    ``variables`` maps template variable names to Columns of ``events``. A
    requested language without templates falls back to English; a type without
    templates gets its type as title and its payload JSON as body. A templated
    message missing a variable is incomplete and carries no text.
    """
    ev = events.select("*", F.explode(F.array(*[F.lit(x) for x in REQUESTED_LANGUAGES])).alias("language"))
    tl = F.when(F.col("language").isin(*R.SUPPORTED_LANGUAGES), F.col("language")).otherwise(F.lit(R.FALLBACK_LANGUAGE))
    ev = ev.withColumn("template_language", tl)
    et = F.col("event_type")
    templated = et.isin(*TEMPLATES)
    complete = F.lit(True)
    title = F.col("event_type")
    body = F.col("data")
    for etype in TEMPLATES:
        need = F.lit(True)
        for name in sorted(needed_variables(etype)):
            need = need & variables[name].isNotNull()
        complete = F.when(et == etype, need).otherwise(complete)
        for lang, (t, b) in TEMPLATES[etype].items():
            hit = (et == etype) & (F.col("template_language") == lang)
            title = F.when(hit, _fill(t, variables)).otherwise(title)
            body = F.when(hit, _fill(b, variables)).otherwise(body)
    return ev.select("*", templated.alias("templated"), complete.alias("complete"),
                     F.when(complete, title).alias("title"), F.when(complete, body).alias("body"))


# ---------------------------------------------------------------- device batches
def rank_tokens(tokens: DataFrame) -> DataFrame:
    """Rank tokens in ascending order per platform, without one task per
    platform: the chunked scan cuts the order by the tokens' first characters."""
    return prefix_scan(tokens, ["platform"], [F.col("token")], F.substring(F.col("token"), 1, 2),
                       Scan(row_number="_rank"))


def valid_tokens(devices: DataFrame) -> DataFrame:
    """(user_id, platform, token) of the devices that a provider still serves; repeats are kept."""
    plat = F.lower(F.trim(F.col("platform")))
    return (devices.filter(F.col("is_valid") == F.lit(True)).withColumn("platform", plat)
            .filter(F.col("platform").isin("fcm", "apns")).select("user_id", "platform", "token"))


def user_phones(devices: DataFrame) -> DataFrame:
    """Per user with a valid token, ``phones``: for each platform the number of tokens that only
    this user has (``own``), and the ranks of those that other users have as well (``shared``).

    Nearly all tokens have one user, so a count stands for them wherever recipients are summed up."""
    valid = valid_tokens(devices)
    holders = valid.groupBy("platform", "token").agg(F.min("user_id").alias("user_id"), F.max("user_id").alias("_last"))
    alone = holders.filter("user_id = _last").select("user_id", "platform", F.lit(None).cast("long").alias("_rank"))
    ranked = rank_tokens(holders.filter("user_id != _last").select("platform", "token"))
    shared = valid.join(ranked, ["platform", "token"]).select("user_id", "platform", F.col("_rank").cast("long"))
    per_platform = alone.union(shared).groupBy("user_id", "platform").agg(
        F.count_if(F.col("_rank").isNull()).alias("own"), F.collect_set("_rank").alias("shared"))
    return per_platform.groupBy("user_id").agg(F.collect_list(F.struct("platform", "own", "shared")).alias("phones"))


def device_requests(user_ids: DataFrame, devices: DataFrame, fcm_batch: int = R.FCM_BATCH_SIZE) -> DataFrame:
    """Valid tokens of the given users packed into provider requests: FCM tokens
    in ascending order, ``fcm_batch`` per request; one APNs token per request.
    One row per (platform, batch_no, token)."""
    toks = valid_tokens(devices).join(user_ids, "user_id", "left_semi").select("platform", "token").distinct()
    ranked = rank_tokens(toks)
    batch = F.when(F.col("platform") == "fcm", F.floor((F.col("_rank") - 1) / F.lit(fcm_batch))).otherwise(F.col("_rank") - 1)
    return ranked.select("platform", batch.cast("int").alias("batch_no"), "token")


def batch_summary(requests: DataFrame) -> DataFrame:
    return (requests.groupBy("platform", "batch_no")
            .agg(F.count(F.lit(1)).cast("int").alias("token_count"), F.min("token").alias("first_token"),
                 F.max("token").alias("last_token")))
