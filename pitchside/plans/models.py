"""Learned models over match events, trained and applied with Spark ML.

Training is distributed (gradient aggregation over partitions) and the fitted
coefficients are small, so scoring is a plain projection. Rows are split into
training and held-out sets by a hash of the match, so no match contributes to
both and held-out accuracy measures generalisation to unseen matches.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import json as J
from pitchside.operators.events import first_copy, running_match_state
from pitchside.operators.running import Scan
from pitchside.session import checkpoint_root, cut_lineage
from pitchside.sources.tables import Tables

HELD_OUT_PERCENT = 20


def split_by_match(df: DataFrame) -> DataFrame:
    return df.withColumn("split", F.when(F.abs(F.xxhash64("match_id")) % 100 < HELD_OUT_PERCENT, "test")
                         .otherwise("train"))


# ---------------------------------------------------------------- win probability
def match_states(events: DataFrame) -> DataFrame:
    """State after each event (score, minute, red cards per side) and the match's
    final result (0 home win, 1 draw, 2 away win) from its last state.

    The states are computed once and kept below ``spark.checkpoint.dir``, as the final
    results, each pass of the training and the scoring read them."""
    ev = first_copy(events)
    red = F.col("event_type") == "RED_CARD"
    side = F.col("side")  # comes with the state
    scan = Scan(sums={"red_home": (red & (side == "HOME")).cast("long"), "red_away": (red & (side == "AWAY")).cast("long")},
                row_number="_pos")
    st = cut_lineage(running_match_state(ev, scan).select(
        "event_id", "match_id", "match_minute", "home_score", "away_score", "red_home", "red_away", "period", "_pos"))
    final = st.groupBy("match_id").agg(F.max_by(F.struct("home_score", "away_score", "period"), "_pos").alias("_f"))
    result = (F.when(F.col("_f.home_score") > F.col("_f.away_score"), 0)
              .when(F.col("_f.home_score") == F.col("_f.away_score"), 1).otherwise(2))
    return (st.join(final.select("match_id", result.cast("double").alias("result"),
                                 (F.col("_f.period") == "POST_MATCH").alias("finished")), "match_id")
            .withColumn("score_diff", (F.col("home_score") - F.col("away_score")).cast("double"))
            .withColumn("red_diff", (F.col("red_home") - F.col("red_away")).cast("double"))
            .withColumn("minute_frac", F.col("match_minute") / F.lit(95.0))
            .withColumn("diff_x_time", F.col("score_diff") * F.col("minute_frac")))


def fit_win_probability(states: DataFrame):
    features = VectorAssembler(inputCols=["score_diff", "red_diff", "minute_frac", "diff_x_time"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="result", family="multinomial", maxIter=100, regParam=0.001)
    train = states.filter(F.col("finished") & (F.col("split") == "train"))
    return Pipeline(stages=[features, lr]).fit(train)


def win_probabilities(events: DataFrame) -> DataFrame:
    """Home, draw and away win probabilities after every event."""
    states = split_by_match(match_states(events))
    model = fit_win_probability(states)
    p = vector_to_array(F.col("probability"))
    return (model.transform(states)
            .select("event_id", "match_id", "match_minute", "home_score", "away_score", "red_home", "red_away",
                    p[0].alias("p_home"), p[1].alias("p_draw"), p[2].alias("p_away"), "result", "finished", "split"))


def win_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return win_probabilities(Tables(spark, tables_dir).match_events)


# ---------------------------------------------------------------- expected goals
SHOT_TYPES = ("GOAL_SCORED", "PENALTY_MISSED")
FOLDS = 4
GOAL_WIDTH = 11.0  # of the pitch's 100 units
BODY_PARTS = ("head", "other")
GOAL_TYPES = ("penalty", "free_kick", "corner", "header")
SURE = 1e-6


def event_shots(events: DataFrame) -> DataFrame:
    """(shot_id, x, y, body_part, goal_type) of every goal and missed penalty. Events do not
    say which way a side plays, so a shot counts towards the nearer goal."""
    ev, v = J.with_parsed(events.filter(F.col("event_type").isin(*SHOT_TYPES)).select("event_id", "event_type", "data")
                          .dropDuplicates(["event_id"]), "data", "_payload")
    x = J.number(v, "$.coordinates.x")
    return ev.select(F.col("event_id").alias("shot_id"), F.greatest(x, 100 - x).alias("x"), J.number(v, "$.coordinates.y").alias("y"),
                     J.string(v, "$.body_part").alias("body_part"),
                     F.when(F.col("event_type") == "PENALTY_MISSED", "PENALTY").otherwise(J.string(v, "$.goal_type")).alias("goal_type"))


def shot_features(shots: DataFrame) -> DataFrame:
    """Add what the model looks at: distance and visible angle of the goal, body part and kind
    of shot. Missing or unknown values have a mark of their own or none at all."""
    known = F.col("x").isNotNull() & F.col("y").isNotNull()
    dx, dy = 100 - F.col("x"), F.abs(F.col("y") - 50)
    distance = F.sqrt(dx * dx + dy * dy)
    angle = F.atan2(GOAL_WIDTH * dx, dx * dx + dy * dy - GOAL_WIDTH ** 2 / 4)
    out = shots.withColumns({"_distance": F.when(known, distance / 10).otherwise(0.0), "_log": F.when(known, F.log1p(distance)).otherwise(0.0),
                             "_angle": F.when(known, angle).otherwise(0.0), "_nowhere": (~known).cast("double")})
    kinds = {f"_{column}_{value}": F.coalesce((F.lower(column) == value).cast("double"), F.lit(0.0))
             for column, values in (("body_part", BODY_PARTS), ("goal_type", GOAL_TYPES)) for value in values}
    names = ["_distance", "_log", "_angle", "_nowhere", *kinds]
    return VectorAssembler(inputCols=names, outputCol="features").transform(out.withColumns(kinds)).drop(*names)


def fit_expected_goals(history: DataFrame) -> LogisticRegressionModel:
    """The chance of a goal, learned from past shots with their outcome. Save it with
    ``model.write().save(path)`` and score new shots with ``expected_goals`` after loading it."""
    labelled = shot_features(history).select("features", (F.col("outcome") == "GOAL").cast("double").alias("label"))
    # One made-up goal and miss from nowhere keep the model defined for a history without either.
    anchor = shot_features(history.sparkSession.createDataFrame([(0.0,), (1.0,)], "label double").select(
        "label", *[F.lit(None).cast(t).alias(c) for c, t in (("x", "double"), ("y", "double"), ("body_part", "string"), ("goal_type", "string"))]))
    return LogisticRegression(maxIter=50, regParam=1e-4).fit(labelled.union(anchor.select("features", "label")))


def expected_goals(shots: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """``shots`` with ``xg``, strictly between 0 and 1."""
    chance = vector_to_array(F.col("probability"))[1]
    scored = model.transform(shot_features(shots))
    return scored.select(*shots.columns, F.greatest(F.lit(SURE), F.least(F.lit(1 - SURE), chance)).alias("xg"))


def expected_goals_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected goals of every past shot and of every shot in the match events.

    Past shots fall into ``FOLDS`` parts by a hash of their id, and each part is scored by a
    model fitted to the others. Match shots are scored by a model of the whole history, which
    is stored below ``spark.checkpoint.dir``."""
    t = Tables(spark, tables_dir)
    history = t.shot_history.dropDuplicates(["shot_id"]).withColumn("fold", F.pmod(F.xxhash64("shot_id"), F.lit(FOLDS)))
    parts = [expected_goals(history.filter(F.col("fold") == k), fit_expected_goals(history.filter(F.col("fold") != k)))
             .select(F.lit("history").alias("origin"), F.col("shot_id").cast("string").alias("shot_id"), "xg") for k in range(FOLDS)]
    path = f"{checkpoint_root(spark)}/expected-goals-{uuid.uuid4().hex}"
    fit_expected_goals(history).write().save(path)
    played = expected_goals(event_shots(t.match_events), LogisticRegressionModel.load(path))
    result = played.select(F.lit("event").alias("origin"), "shot_id", "xg")
    for part in parts:
        result = part.union(result)
    return result
