"""Jobs without reference SQL, checked against plain Python over the collected small tables."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from culturelake.operators.sheets import GROWTH_HEADERS, GROWTH_NUMERIC
from culturelake.plans import ingest, refresh, reports, warehouse
from culturelake.session import fresh_dir
from culturelake.tables import LANDED_FILES, SHEET_ROWS, read_table


def test_dim_reactor(spark, small_dir):
    fact = warehouse.fact_density_daily(spark, small_dir).collect()
    spans = defaultdict(list)
    for r in fact:
        spans[(r.tpu_id, r.reactor_id)].append(r.measurement_date)
    got = {(r.tpu_id, r.reactor_id): r for r in warehouse.dim_reactor(spark, small_dir).collect()}
    assert got.keys() == spans.keys()
    for key, days in spans.items():
        row = got[key]
        assert (row.first_measurement_date, row.last_measurement_date, row.measured_days) == (min(days), max(days), len(days))
        assert row.reactor_name == f"TPU-{key[0]}/R{key[1]:02d}"


def test_partition_health_counts(spark, small_dir):
    listing = read_table(spark, small_dir, LANDED_FILES).collect()
    folders = defaultdict(list)
    for r in listing:
        folders[r.path.rsplit("/", 1)[0]].append(r)
    got = {r.folder: r for r in reports.partition_health(spark, small_dir).collect()}
    for folder, files in folders.items():
        row = got[folder]
        assert row.n_files == len(files)
        assert row.n_empty == sum(f.size_bytes == 0 for f in files)
        assert row.total_bytes == sum(f.size_bytes for f in files)
        assert (row.min_bytes, row.max_bytes) == (min(f.size_bytes for f in files), max(f.size_bytes for f in files))
    missing = {k for k, r in got.items() if r.status == "missing"}
    assert not (missing & folders.keys())


def test_browse_readings_page(spark, small_dir):
    fact = [tuple(r) for r in warehouse.fact_density_daily(spark, small_dir).collect()]
    # Descending density with NULLs first, then date, TPU and reactor ascending.
    ordered = sorted(fact, key=lambda r: (r[3] is not None, -(r[3] or 0.0), r[0], r[1], r[2]))
    page = [tuple(r) for r in reports.browse_readings(spark, small_dir, sort_by="avg_algae_density", sort_order="desc",
                                                      page_no=2, limit=50).collect()]
    assert page == ordered[50:100]


def test_browse_sensor_readings_page(spark, small_dir):
    rows = reports.browse_sensor_readings(spark, small_dir, limit=1000, parameter_name="tpu1_do").collect()
    values = [(r.timestamp, r.value) for r in rows]
    assert values == sorted(values, key=lambda v: v[0])
    assert {r.tpu_id for r in rows} == {1}


def test_sql_query_equals_dataframe_form(spark, small_dir):
    got = sorted(tuple(r) for r in reports.sql_query(spark, small_dir, params={"since": dt.date(2024, 5, 1)}).collect())
    fact = warehouse.fact_density_daily(spark, small_dir).where(F.col("measurement_date") >= dt.date(2024, 5, 1))
    want = sorted(
        (r.tpu_id, f"TPU-{r.tpu_id}", r.n, r.m)
        for r in fact.groupBy("tpu_id").agg(F.count(F.lit(1)).alias("n"), F.avg("avg_algae_density").alias("m")).collect()
    )
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all((a[3] is None and b[3] is None) or math.isclose(a[3], b[3]) for a, b in zip(got, want))


def test_declared_not_null_counts(spark, small_dir):
    results = {r.test_name: r.failing_rows for r in refresh.run_declared_tests(spark, small_dir, fresh_dir(spark, "m")).collect()}
    from culturelake.plans.marts import qualified

    fact = spark.table(qualified(spark, "fact_density_daily"))
    assert results["not_null:fact_density_daily.avg_algae_density"] == fact.where(F.col("avg_algae_density").isNull()).count()
    assert results["unique:dim_tpu.tpu_id"] == 0
    assert all(results[f"relationships:{n}.tpu_id"] == 0 for n in ("fact_density_daily", "fact_sensor_daily", "fact_growth", "fact_harvest"))


def _python_date(text):
    if text is None:
        return None
    s = text.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?", s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S" if len(s) > 10 else "%Y-%m-%d").date()
        except ValueError:
            return None
    if re.fullmatch(r"\d{2}/\d{2}/\d{4}", s):
        try:
            return dt.datetime.strptime(s, "%d/%m/%Y").date()
        except ValueError:
            return None
    if re.fullmatch(r"\d{1,7}", s) and int(s) <= 2958465:
        return dt.date(1899, 12, 30) + dt.timedelta(days=int(s))
    return None


def _python_number(text):
    if text is None:
        return None
    s = text.strip()
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", s):
        return float(s)
    return None


@pytest.mark.parametrize("column", ["date", "total_count", "growth_rate", "reactor_growth_days", "comments"])
def test_growth_snapshot_columns(spark, small_dir, column):
    rows = read_table(spark, small_dir, SHEET_ROWS).where(
        F.col("path").startswith("drive/growth/") & F.col("sheet").isin("TPU2", "TPU3", "TPU4", "TPU5")
    ).collect()
    headers = {(r.path, r.sheet): [GROWTH_HEADERS.get((h or "").strip()) for h in r.cells] for r in rows if r.row_no == 1}
    expected = []
    for r in rows:
        if r.row_no == 1 or (r.path, r.sheet) not in headers:
            continue
        names = headers[(r.path, r.sheet)]
        texts = [v for n, v in zip(names, r.cells) if n == column and v is not None]
        text = texts[0] if texts else None
        if column == "date":
            d = _python_date(text)
            value = dt.datetime.combine(d, dt.time()) if d else None
        elif column in GROWTH_NUMERIC:
            value = _python_number(text)
        else:
            value = text
        expected.append((r.path, r.sheet, value))
    got = ingest.ingest_growth_workbooks(spark, small_dir, out_dir=fresh_dir(spark, "growth")).select(
        "source_file", "tpu", column
    ).collect()
    def key(t):
        return t[0], t[1], str(t[2])

    assert sorted((tuple(r) for r in got), key=key) == sorted(expected, key=key)
