"""Live-score socket sessions: subscription intervals, broadcast fan-out and
replay of missed events on reconnect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import rules as R
from pitchside.operators.running import Scan, prefix_scan, time_order_chunk

# Order of socket actions that share a timestamp.
ACTION_RANK = {"connect": 0, "subscribe": 1, "unsubscribe": 2, "disconnect": 3}


def intervals(log: DataFrame) -> DataFrame:
    """Intervals during which a client follows a match.

    Per client in order of time (ties: connect, subscribe, unsubscribe,
    disconnect): connect and subscribe open an interval for their match unless
    one is open; unsubscribe closes it; disconnect closes all of the client's
    intervals. Exact repeats count once; other actions do nothing.

    Each (client, match) becomes a sequence of opens and closes (a disconnect
    is a close for every match the client opened). An open that follows a close
    (or nothing) starts an interval; a close that follows an open ends it. Both
    come from ``lag`` over that client's rows for one match, so no state is
    carried from row to row.
    """
    log = log.dropDuplicates()
    rank = R.mapping(F.col("action"), ACTION_RANK)
    rows = log.withColumn("_rank", rank).filter(F.col("_rank").isNotNull())
    opens = (rows.filter(F.col("_rank") <= 1).filter(F.col("match_id").isNotNull())
             .select("client_id", "match_id", "at", "_rank", F.lit(1).alias("_open")))
    closes = (rows.filter((F.col("_rank") == 2) & F.col("match_id").isNotNull())
              .select("client_id", "match_id", "at", "_rank", F.lit(0).alias("_open")))
    touched = opens.select("client_id", "match_id").distinct()
    disconnects = (rows.filter(F.col("_rank") == 3).select("client_id", "at", "_rank").distinct()
                   .join(touched, "client_id").select("client_id", "match_id", "at", "_rank", F.lit(0).alias("_open")))
    seq = opens.unionByName(closes).unionByName(disconnects)
    w = Window.partitionBy("client_id", "match_id").orderBy("at", "_rank", F.col("_open").desc())
    seq = seq.withColumn("_prev", F.lag("_open").over(w))
    marks = seq.filter(((F.col("_open") == 1) & (F.col("_prev").isNull() | (F.col("_prev") == 0)))
                       | ((F.col("_open") == 0) & (F.col("_prev") == 1)))
    marks = marks.withColumn("_n", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    starts = marks.filter(F.col("_open") == 1).select("client_id", "match_id", "_n", F.col("at").alias("start_at"))
    ends = marks.filter(F.col("_open") == 0).select("client_id", "match_id", "_n", F.col("at").alias("end_at"))
    return starts.join(ends, ["client_id", "match_id", "_n"], "left").select("client_id", "match_id", "start_at", "end_at")


def recipients_per_event(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Number of clients subscribed to an event's match at its publish time.

    Intervals of one client and match never overlap, so the subscribers at time t
    are (starts at or before t) - (ends at or before t). This is a running sum
    over the match's starts, ends and publish times in time order (starts and
    ends before publications at equal times), computed with the chunked scan:
    no pairs of events and clients are formed.
    """
    starts = spans.select("match_id", F.col("start_at").alias("_t"), F.lit(1).alias("_d"), F.lit(0).alias("_k"),
                          F.lit(None).cast("string").alias("event_id"))
    ends = (spans.filter(F.col("end_at").isNotNull())
            .select("match_id", F.col("end_at").alias("_t"), F.lit(-1).alias("_d"), F.lit(0).alias("_k"),
                    F.lit(None).cast("string").alias("event_id")))
    pubs = events.select("match_id", F.col("published_at").alias("_t"), F.lit(0).alias("_d"), F.lit(1).alias("_k"),
                         "event_id")
    allrows = starts.unionByName(ends).unionByName(pubs)
    scanned = prefix_scan(allrows, ["match_id"], [F.col("_t"), F.col("_k"), F.col("event_id")],
                          time_order_chunk(F.col("_t")), Scan(sums={"recipients": F.col("_d").cast("long")}))
    return scanned.filter(F.col("_k") == 1).select("event_id", "match_id", F.col("_t").alias("published_at"), "recipients")


def deliveries(events: DataFrame, spans: DataFrame) -> DataFrame:
    """One broadcast message per (event, subscribed client) in a ``match_event``
    envelope. This is the fan-out itself, so its size is the delivery count."""
    j = events.join(spans, "match_id").filter(
        (F.col("start_at") <= F.col("published_at"))
        & (F.col("end_at").isNull() | (F.col("published_at") < F.col("end_at"))))
    return j.select("client_id", "event_id", "match_id",
                    F.to_json(F.struct(F.lit("match_event").alias("type"), "match_id",
                                       F.struct("event_id", "event_type", "sequence_number", "published_at").alias("event")))
                    .alias("message"))


def _reconnects(log: DataFrame) -> DataFrame:
    return (log.dropDuplicates()
            .filter((F.col("action") == "connect") & F.col("last_sequence").isNotNull() & F.col("match_id").isNotNull())
            .select("client_id", "match_id", "at", "last_sequence").distinct())


def _replayable(events: DataFrame) -> DataFrame:
    return (events.filter(F.col("sequence_number").isNotNull() & F.col("published_at").isNotNull())
            .dropDuplicates(["event_id"]).select("match_id", "event_id", "sequence_number", "published_at"))


RC_KEY = ["client_id", "match_id", "at", "last_sequence"]
SEQ_CHUNK = 1 << 16


def _missed_exact(rc: DataFrame, ev: DataFrame) -> DataFrame:
    cand = rc.join(ev, "match_id").filter(
        (F.col("sequence_number") > F.col("last_sequence")) & (F.col("published_at") <= F.col("at")))
    return cand.groupBy(*RC_KEY).agg(F.count(F.lit(1)).alias("missed"), F.min("sequence_number").alias("first_seq"),
                                     F.max("sequence_number").alias("last_seq"))


def missed_on_reconnect(log: DataFrame, events: DataFrame) -> DataFrame:
    """Per reconnect (a connect carrying the last sequence L the client saw, at
    time T), the events of its match with sequence above L published by T.

    Counting pairs (sequence > L, published <= T) is two-dimensional, so it is
    split into one-dimensional running scans over events and reconnects merged
    per match (chunked, so no task holds a whole match):

    - in publish order: events published by T, and the largest sequence among them;
    - in sequence order: events with sequence <= L, and their latest publish time;
    - in descending sequence order: the first event after L and its publish time.

    When every event up to L was published by T, missed = published-by-T minus
    up-to-L, the last missed sequence is the largest published by T, and the
    first is the next sequence after L if published by T. Reconnects where the
    data break those conditions are answered by the exact join, which then
    touches only them.
    """
    rc = _reconnects(log)
    ev = _replayable(events)
    none_s = F.lit(None).cast("string")
    ev_rows = ev.select("match_id", F.lit(0).alias("_k"), F.col("sequence_number").alias("_seq"),
                        F.col("published_at").alias("_t"), F.lit(1).alias("_one"), none_s.alias("client_id"),
                        F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("int").alias("last_sequence"))
    rc_rows = rc.select("match_id", F.lit(1).alias("_k"), F.col("last_sequence").alias("_seq"),
                        F.col("at").alias("_t"), F.lit(0).alias("_one"), "client_id", "at", "last_sequence")
    both = ev_rows.unionByName(rc_rows)
    is_ev = F.col("_k") == 0

    by_time = prefix_scan(both, ["match_id"], [F.col("_t"), F.col("_k")], time_order_chunk(F.col("_t")),
                          Scan(sums={"_n_pub": F.col("_one").cast("long")},
                               maxes={"_max_seq_pub": F.when(is_ev, F.col("_seq"))}))
    by_time = by_time.filter(~is_ev).select(*RC_KEY, "_n_pub", "_max_seq_pub")

    seq_chunk = F.floor(F.col("_seq") / F.lit(SEQ_CHUNK))
    by_seq = prefix_scan(both, ["match_id"], [F.col("_seq"), F.col("_k")], seq_chunk,
                         Scan(sums={"_n_upto": F.col("_one").cast("long")},
                              maxes={"_max_pub_upto": F.when(is_ev, F.unix_micros("_t"))}))
    by_seq = by_seq.filter(~is_ev).select(*RC_KEY, "_n_upto", "_max_pub_upto")

    nxt = prefix_scan(both, ["match_id"], [F.col("_seq").desc(), F.col("_k").desc()], -seq_chunk,
                      Scan(lasts={"_next": F.when(is_ev, F.struct(F.col("_seq").alias("seq"),
                                                                   F.unix_micros("_t").alias("pub")))}))
    nxt = nxt.filter(~is_ev).select(*RC_KEY, "_next")

    j = rc.join(by_time, RC_KEY).join(by_seq, RC_KEY).join(nxt, RC_KEY)
    t_us = F.unix_micros("at")
    upto_published = F.col("_max_pub_upto").isNull() | (F.col("_max_pub_upto") <= t_us)
    missed = F.col("_n_pub") - F.col("_n_upto")
    next_ok = F.col("_next").isNotNull() & (F.col("_next.pub") <= t_us)
    fast = upto_published & ((missed == 0) | next_ok)
    quick = j.filter(fast).select(
        *RC_KEY, missed.alias("missed"),
        F.when(missed > 0, F.col("_next.seq")).cast("int").alias("first_seq"),
        F.when(missed > 0, F.col("_max_seq_pub")).cast("int").alias("last_seq"))
    rest = j.filter(~fast).select(*RC_KEY)
    exact = rest.join(_missed_exact(rest, ev), RC_KEY, "left")
    return (quick.unionByName(exact.select(*RC_KEY, "missed", "first_seq", "last_seq"))
            .select("client_id", "match_id", "at", "last_sequence", F.coalesce(F.col("missed"), F.lit(0)).alias("missed"),
                    "first_seq", "last_seq"))
