import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from culturelake.operators import forecast


def test_harvest_time_matches_least_squares(spark):
    start = dt.date(2024, 8, 1)
    series = {(1, 1): [0.8 + 0.05 * i for i in range(10)], (1, 2): [1.6 - 0.01 * i for i in range(10)],
              (2, 1): [1.0 - 0.02 * i for i in range(10)], (2, 2): [1.0, 1.1]}
    rows = [(start + dt.timedelta(days=i), t, r, v) for (t, r), vals in series.items() for i, v in enumerate(vals)]
    fact = spark.createDataFrame(rows, "measurement_date date, tpu_id int, reactor_id int, avg_algae_density double")
    got = {(r.tpu_id, r.reactor_id): r for r in forecast.harvest_time(fact, F.lit("2024-08-10").cast("date"), days=14).collect()}
    slope = np.polyfit(np.arange(10), series[(1, 1)], 1)[0]
    rising = got[(1, 1)]
    assert abs(rising.slope_per_day - slope) < 1e-9
    # 0.8 + 0.05 x reaches 1.5 at x = 14, four days after the last day (x = 9 on 2024-08-10)
    assert rising.predicted_harvest_date == dt.date(2024, 8, 15)
    assert got[(1, 2)].predicted_harvest_date == dt.date(2024, 8, 10)
    assert got[(2, 1)].predicted_harvest_date is None
    assert got[(2, 2)].predicted_harvest_date is None and got[(2, 2)].n_days == 2


def test_density_model_generalizes_on_a_known_relation(spark):
    rng = random.Random(3)
    rows, start = [], dt.date(2024, 3, 1)
    for tpu in range(1, 6):
        prev = 1.0
        for day in range(150):
            temp, solar = 20 + 5 * rng.random(), 500 * rng.random()
            density = 0.6 * prev + 0.02 * (temp - 20) + 0.0004 * solar + rng.gauss(0, 0.01)
            rows.append((start + dt.timedelta(days=day), tpu, density, prev, temp, solar))
            prev = density
    features = spark.createDataFrame(
        rows, "measurement_date date, tpu_id int, density double, prev_density double, sensor_temp double, weather_solar double"
    )
    for model in ("gbt", "forest"):
        predictions = forecast.predict_density(features, F.lit(dt.date(2024, 7, 1)), model=model, num_trees=30, max_depth=5)
        score = forecast.r2_score(predictions).first()
        assert score.n == 5 * 28  # 2024-07-01 to 2024-07-28
        assert score.r2 > 0.8, model


def test_features_use_earlier_days_only(spark):
    day = lambda n: dt.date(2024, 5, n)
    density = spark.createDataFrame([(day(n), t, 1.0 + n / 10) for n in (1, 2, 4) for t in (1, 2)], "measurement_date date, tpu_id int, avg_density_tpu double")
    growth = spark.createDataFrame([(day(n), 1, float(n), 1.0) for n in range(1, 6)], "measurement_date date, tpu_id int, daily_growth_rate double, biomass_density double")
    sensors = spark.createDataFrame([(day(n), 1, "tpu_1_reactor_01_temp", 20.0 + n) for n in range(1, 6)], "measurement_date date, tpu_id int, parameter_name string, avg_value double")
    weather = spark.createDataFrame([(day(n), 1.0 * n, 2.0, 3.0) for n in range(1, 6)], "weather_date date, temperature_celsius double, humidity_percentage double, solar_radiation double")
    rows = sorted(forecast.density_features(density, sensors, weather, growth).where("tpu_id = 1").collect(), key=lambda r: r.measurement_date)
    assert [(r.measurement_date.day, r.density, r.last_density, r.sensor_temp, r.weather_temperature, r.growth_rate, r.gap_days) for r in rows] == [
        (2, 1.2, 1.1, 21.0, 1.0, 1.0, 1), (4, 1.4, 1.2, 22.0, 2.0, 2.0, 2), (5, None, 1.4, 24.0, 4.0, 4.0, 1)
    ]
