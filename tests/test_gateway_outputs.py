"""Free-form gateway outputs: violation lists and the published records of a
whole gateway run."""

import datetime as dt
import json
from pitchside.plans.notifications import provider_requests

T0 = dt.datetime(2025, 10, 18, 19, 0, tzinfo=dt.timezone.utc)


def _row(etype, data, version=1, conf=0.9, system="OPTA"):
    return ("e1", etype, version, "M1", None, T0, T0, T0, 1, (system, None, conf, None, None),
            data if data is None or isinstance(data, str) else json.dumps(data), (None, None, None, 300))


def test_each_language_fills_its_own_requests(spark):
    # Made-up users and tokens: 501 French and 2 English FCM messages, one APNs message.
    rows = [("e", "fcm", "fr", f"u{i}", f"t{i}", True) for i in range(501)]
    rows += [("e", "fcm", "en", "v1", "t1", True), ("e", "fcm", "en", "v2", "x", None), ("e", "apns", "en", "v2", "y", True)]
    targets = spark.createDataFrame(rows, "event_id string, platform string, language string, user_id string, token string, complete boolean")
    got = provider_requests(targets).select("platform", "recipients", "tokens", "rendered", "requests").collect()
    assert sorted(map(tuple, got)) == [("apns", 1, 1, 1, 1), ("fcm", 503, 503, 502, 3)]
