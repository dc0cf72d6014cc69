"""The live monitor ends with the same result for any order of arrival; all readings are made up."""

import csv
import itertools
import random

from culturelake.session import fresh_dir
from culturelake.streaming import live

HEADERS = (["reading_id", "measured_at", "date", "tpu", "reactor", "algae_density", "note"], ["algae_density", "reactor", "tpu", "date", "measured_at", "reading_id"])


def made_up_readings():
    rows = []
    for i in range(60):
        minute = f"2024-05-0{1 + i % 3}T10:{i % 20:02}:00.000000"
        rows.append({"reading_id": i, "measured_at": minute, "date": minute[:10], "tpu": 1 + i % 2, "reactor": i % 4, "algae_density": round(0.05 * i, 2), "note": 'a, "b"'})
    rows += [rows[5], rows[50], {**rows[59], "algae_density": 2.99}, {**rows[58], "algae_density": ""}, {**rows[57], "tpu": 11}]
    return rows


def expected(rows):
    valid = [r for r in rows if r["algae_density"] != "" and r["tpu"] <= 10 and r["reactor"] >= 1 and r["algae_density"] <= 3]
    out = {}
    for r in sorted(valid, key=lambda r: (r["measured_at"], r["reading_id"], r["algae_density"])):
        ids = out.get((r["tpu"], r["reactor"]), (None, None, set()))[2] | {r["reading_id"]}
        out[r["tpu"], r["reactor"]] = (r["measured_at"][:19], r["algae_density"], ids)
    return {key: (at, density, len(ids)) for key, (at, density, ids) in out.items()}


def land(folder, rows, number):
    header = HEADERS[number % 2]
    with open(folder / f"batch_{number}.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, header, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_order_of_arrival_and_restarts_do_not_matter(spark, tmp_path):
    rows = made_up_readings()
    for attempt, files_at_once in ((0, None), (1, 2)):
        random.Random(attempt).shuffle(rows)
        landing = tmp_path / f"landing{attempt}"
        landing.mkdir()
        root = fresh_dir(spark, "live")
        for number, batch in enumerate(itertools.batched(rows, 16)):
            land(landing, batch, number)
            if number % 2:  # a stop and a restart
                live.monitor_density(spark, str(landing), f"{root}/result", f"{root}/checkpoint", max_files_per_trigger=files_at_once)
        live.monitor_density(spark, str(landing), f"{root}/result", f"{root}/checkpoint")
        got = {(r.tpu_id, r.reactor_id): (r.last_measured_at.isoformat(), r.current_density, r.reading_count) for r in live.stored_densities(spark, f"{root}/result").collect()}
        assert got == expected(rows)
