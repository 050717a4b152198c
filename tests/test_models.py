"""Learned scores: held-out accuracy on the model features."""

import math
import random
from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from liveviews.functions.time import to_micros
from liveviews.operators.scoring import engagement_score, score
from liveviews.plans import commerce, models, recommendations, sensors
from liveviews.plans.recommendations import product_recommendations
from liveviews.sources.tables import read_table


def _split(df, key):
    h = F.abs(F.hash(key)) % 5
    return df.filter(h != 0), df.filter(h == 0)


def test_purchase_propensity_beats_chance_on_held_out_sessions(spark, data_root):
    src = str(data_root / "sf0.01")
    labelled, _ = models.session_model_data(commerce._events(spark, src), read_table(spark, src, "users"))
    train, test = _split(labelled, "session_id")
    model = models._classifier(models.SESSION_FEATURES, ["device", "country"]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.7, auc


def test_propensity_scores_only_open_sessions(spark, data_root):
    src = str(data_root / "sf0.01")
    out = models.purchase_propensity_query(spark, src)
    bought = commerce._events(spark, src).filter("event_type = 'purchase'").select("session_id")
    assert out.join(bought, "session_id", "left_semi").count() == 0
    assert out.filter((F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1)).count() == 0


def test_failure_model_trains_and_scores_every_sensor(spark, data_root):
    src = str(data_root / "sf0.01")
    readings = sensors._readings(spark, src)
    maint = read_table(spark, src, "maintenance_events")
    devices = read_table(spark, src, "sensors")
    train, current = models.sensor_day_model_data(readings, devices, maint)
    assert train.filter("label = 1").count() > 0
    out = models.sensor_failure_prediction(readings, devices, maint)
    assert out.count() == readings.select("sensor_id").distinct().count()
    fit_train, held = _split(train, "sensor_id")
    model = models._classifier(models.FAILURE_FEATURES, models.FAILURE_KINDS).fit(fit_train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held))
    assert auc >= 0.5, auc


def test_failure_model_learns_what_ages_and_weak_batteries_foretell(spark):
    # Made-up sensors: old ones with a weak battery are repaired every five days, the others never.
    readings, devices, repairs, frail = [], [], [], set()
    for i in range(60):
        name, old, weak = f"s{i}", i % 2 == 0, i % 3 == 0
        devices.append((name, datetime(2018 if old else 2025, 1, 1), "probe", None))
        readings += [(name, datetime(2025, 3, day), 20.0, 12.0 if weak else 80.0, 50) for day in range(1, 29)]
        if old and weak:
            frail.add(name)
            repairs += [(name, datetime(2025, 3, day), " Repair") for day in range(4, 29, 5)]
    found = models.sensor_failure_prediction(
        spark.createDataFrame(readings, "sensor_id string, reading_time timestamp_ntz, reading_value double, battery_level double, signal_strength int"),
        spark.createDataFrame(devices * 2, "sensor_id string, installation_date timestamp_ntz, sensor_type string, battery_type string"),
        spark.createDataFrame(repairs, "sensor_id string, event_time timestamp_ntz, event_type string"),
    ).collect()
    ranked = [r.sensor_id for r in sorted(found, key=lambda r: -r.repair_probability)]
    assert len(ranked) == 60 and set(ranked[: len(frail)]) == frail


def test_forecast_beats_last_value_on_held_out_hours(spark, data_root):
    src = str(data_root / "sf0.01")
    data = models.hourly_forecast_data(sensors._readings(spark, src)).cache()
    micros = to_micros("hour")
    cutoff = data.agg(F.percentile_approx(micros, 0.8)).first()[0]
    train, test = data.filter(micros <= cutoff), data.filter(micros > cutoff)
    model = Pipeline(
        stages=[VectorAssembler(inputCols=models.FORECAST_FEATURES, outputCol="features"), LinearRegression(featuresCol="features", labelCol="y")]
    ).fit(train)
    scored = model.transform(test)
    mae = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("y")))).first()[0]
    naive = scored.agg(F.avg(F.abs(F.col("lag1") - F.col("y")))).first()[0]
    assert mae < naive * 0.95, (mae, naive)


def test_open_sessions_are_recent_and_teach_nothing(spark, data_root):
    src = str(data_root / "sf0.01")
    events = commerce._events(spark, src)
    finished, open_ = models.session_model_data(events, read_table(spark, src, "users"), idle="6 hours")
    assert open_.count() > 0 and finished.join(open_, "session_id", "left_semi").count() == 0
    newest = events.agg(F.max("event_time")).first()[0]
    assert all((newest - r.last_event_time).total_seconds() <= 6 * 3600 for r in open_.collect())


def test_training_reads_stored_examples(spark, data_root):
    src = str(data_root / "sf0.001")
    readings = sensors._readings(spark, src)
    people, devices, visits = (read_table(spark, src, t) for t in ("users", "sensors", "maintenance_events"))
    sessions = models.session_model_data(commerce._events(spark, src), people)
    days = models.sensor_day_model_data(readings, devices, visits)
    for examples in (*sessions, days[0]):
        assert examples.count() >= 0 and not any(src in file for file in examples.inputFiles())


def test_more_products_are_weighed_in_more_tasks(spark, data_root, monkeypatch):
    src = str(data_root / "sf0.001")
    events, offered = commerce._events(spark, src), read_table(spark, src, "products").select("product_id")
    whole = recommendations.chances(events, offered, 10)
    monkeypatch.setattr(recommendations, "WEIGHED_AT_ONCE", 1000)
    split = recommendations.chances(events, offered, 10)
    assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 8
    keys = ["user_id", "product_id"]
    assert whole.select(keys).exceptAll(split.select(keys)).count() == 0 < whole.count() == split.count()


def test_recommendations_find_later_purchases(spark):
    # Made-up shoppers of two tastes; each looks at most products of one taste and buys another of it later.
    rows, later = [], {}
    rnd = random.Random(1)
    for user in range(120):
        liked = [f"{'AB'[user % 2]}{i}" for i in range(15)]
        rnd.shuffle(liked)
        later[f"U{user}"] = liked[0]
        for i, product in enumerate(liked[1:8]):
            time = datetime(2025, 3, 3, 10, i)
            rows.append((f"E{user}-{i}", f"U{user}", f"S{user}", "purchase" if i == 0 else "product_view", product, time))
    columns = "event_id string, user_id string, session_id string, event_type string, product_id string, event_time timestamp_ntz"
    events = spark.createDataFrame(rows, columns)
    goods = spark.createDataFrame([(f"{t}{i}", i != 14) for t in "AB" for i in range(15)], "product_id string, is_active boolean")
    found = {}
    for r in product_recommendations(events, goods, k=13).collect():
        found.setdefault(r.user_id, []).append(r.product_id)
    bought = {(r[1], r[4]) for r in rows if r[3] == "purchase"}
    assert not any((u, p) in bought or p.endswith("14") for u, ps in found.items() for p in ps)
    hits = [later[u] in found[u] for u in later if not later[u].endswith("14")]
    assert sum(hits) / len(hits) > 0.95  # by chance it would be about half


def test_recommendations_find_what_best_sellers_find(spark, data_root):
    """Purchases in these tables hardly depend on what a user did before, so best
    sellers are the mark to reach; the blend must notice that by itself."""
    src = str(data_root / "sf0.1")
    events, goods = commerce._events(spark, src).cache(), read_table(spark, src, "products")
    past, future = (events.filter(f"event_time {op} timestamp_ntz'2025-03-22 12:00:00'") for op in ("<", ">="))
    offered = goods.filter("coalesce(is_active, true)").select("product_id")
    sold = past.filter("event_type = 'purchase' and product_id is not null").join(offered, "product_id")
    shoppers = past.filter("product_id is not null").select("user_id").distinct()
    later = future.filter("event_type = 'purchase'").select("user_id", "product_id").distinct().join(offered, "product_id")
    later = later.join(shoppers, "user_id").join(sold, ["user_id", "product_id"], "left_anti").cache()
    found = later.join(product_recommendations(past, goods, k=10), ["user_id", "product_id"]).count()
    best = sold.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(10)
    assert found >= 0.9 * later.join(best, "product_id").count() > 0


def test_custom_scoring_matches_python(spark):
    # Made-up events for the test.
    df = spark.createDataFrame([("purchase", 99.0), ("pageview", None), ("odd", -5.0)], "event_type string, amount double")
    got = [r.score for r in score(df, engagement_score, ["event_type", "amount"]).collect()]
    assert got == [10.0 + math.log1p(99.0), 1.0, 0.0]


def test_custom_scoring_covers_whole_tables(spark, data_root):
    src = str(data_root / "sf0.001")
    out = models.custom_scoring_query(spark, src)
    n_events = commerce._events(spark, src).count()
    assert out.filter("table_name = 'user_events'").count() == n_events
    n_readings = models.load_current_readings(spark, src).count()
    assert out.filter("table_name = 'sensor_readings'").count() == n_readings
