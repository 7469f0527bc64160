"""Learned models are checked on matches they were not trained on."""

import numpy as np
from pyspark.sql import functions as F

from pitchside.plans.models import expected_goals, expected_goals_model, fit_expected_goals, match_states, win_probability
from pitchside.sources.tables import Tables


def test_win_probability_beats_base_rates_on_held_out_matches(spark, small_dir):
    pdf = win_probability(spark, small_dir).filter("finished").toPandas()
    train, test = pdf[pdf.split == "train"], pdf[pdf.split == "test"]
    assert len(test) > 0
    probs = test[["p_home", "p_draw", "p_away"]].to_numpy()
    assert np.allclose(probs.sum(axis=1), 1.0)
    y = test["result"].astype(int).to_numpy()
    model_loss = -np.mean(np.log(np.clip(probs[np.arange(len(y)), y], 1e-9, 1)))
    base = np.bincount(train["result"].astype(int), minlength=3) / len(train)
    base_loss = -np.mean(np.log(np.clip(base[y], 1e-9, 1)))
    assert model_loss < base_loss


def _log_loss(goal, xg):
    return -F.avg(F.log(F.when(goal, xg).otherwise(1 - xg)))


def test_expected_goals_beat_the_overall_share(spark, small_dir):
    rows = expected_goals_model(spark, small_dir)
    history = Tables(spark, small_dir).shot_history.select(F.col("shot_id").cast("string"), (F.col("outcome") == "GOAL").alias("goal"))
    scored = rows.filter("origin = 'history'").join(history, "shot_id")
    n, share = scored.agg(F.count("*"), F.avg(F.col("goal").cast("int"))).first()
    assert n == history.count() >= 1000
    loss, base = scored.agg(_log_loss(F.col("goal"), F.col("xg")), _log_loss(F.col("goal"), F.lit(share))).first()
    assert loss <= 0.9 * base
    assert rows.filter("xg > 0 AND xg < 1").count() == rows.count() == rows.select("origin", "shot_id").distinct().count()
    events = Tables(spark, small_dir).match_events.filter("event_type IN ('GOAL_SCORED', 'PENALTY_MISSED')")
    assert rows.filter("origin = 'event'").count() == events.select("event_id").distinct().count()


def test_expected_goals_of_odd_shots(spark):
    """Made-up shots: missing and unknown values, and a history without any goal."""
    schema = "shot_id long, x double, y double, body_part string, goal_type string, outcome string"
    shots = spark.createDataFrame([(1, None, None, None, None, "SAVED"), (2, 100.0, 50.0, "Knee", "?", "SAVED")], schema)
    for history in (shots, shots.limit(0)):
        scored = expected_goals(shots, fit_expected_goals(history)).collect()
        assert len(scored) == 2 and all(0 < r.xg < 1 for r in scored)


def test_match_states_are_computed_once(spark, tiny_dir):
    """Training and scoring read the stored states, not the events with their payloads."""
    plan = match_states(Tables(spark, tiny_dir).match_events)._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "Window" not in plan and "parquet" not in plan.lower()
