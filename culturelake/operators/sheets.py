"""Growth and harvest workbooks, decoded to rows of cell texts.

Each workbook sheet arrives as rows of ``cells`` (texts, left to right) with
row 1 holding the headers.  Columns are located by header: the header row of
every sheet is reduced to the 1-based positions of the wanted columns, joined
back to the sheet's data rows (one small row per sheet, so adaptive execution
broadcasts it once its size is known) and read with ``try_element_at``.  A
missing column or a short row gives NULL; a bad cell never drops a row unless
the model requires that value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culturelake.functions.values import first_int, strip_text, text_to_date, text_to_double

GROWTH_PREFIX = "drive/growth/"
GROWTH_SHEETS = ("TPU2", "TPU3", "TPU4", "TPU5")
HARVEST_ROOM = "drive/harvest_room/"

# Harvest-log headers (Hebrew and English as written in the workbooks) and the
# column each one becomes.
HARVEST_HEADERS = {
    "תאריך": "date",
    "TPU": "tpu",
    "ראקטור": "reactor",
    "סוג אצה": "algae_type",
    "נפח קציר (L)": "harvest_volume_l",
    "צפיפות קציר": "harvest_density",
    "איכות": "quality",
    "מבצע": "operator",
    "הערות": "comments",
    "משקל (kg)": "weight_kg",
    "pH": "ph",
    "טמפרטורה (°C)": "temperature_c",
    "מוליכות": "conductivity",
    "חמצן מומס (mg/L)": "dissolved_oxygen",
    "חנקן (ppm)": "nitrogen_ppm",
    "זרחן (ppm)": "phosphorus_ppm",
}
HARVEST_NUMERIC = (
    "harvest_volume_l", "harvest_density", "weight_kg", "ph", "temperature_c",
    "conductivity", "dissolved_oxygen", "nitrogen_ppm", "phosphorus_ppm",
)

# Growth-tracking headers and the column each one becomes; several spellings
# map to one column.
GROWTH_HEADERS = {
    "Active": "active",
    "area": "area",
    "Reactor": "reactor",
    "Date": "date",
    "Algae specie": "algae_species",
    "Culture ID": "culture_id",
    "inoculation (out door)": "inoculation_outdoor",
    "Culture age (days)": "culture_age_days",
    "Sampler": "sampler",
    "total count": "total_count",
    "filter count (cell/ml)": "filter_count_cell_ml",
    "Dia (ESD)": "dia_esd",
    "NO3 (ppm)": "no3_ppm",
    "NO2 (ppm)": "no2_ppm",
    "נפח מקס' להשקייה": "max_irrigation_volume",
    "נפח מינ' לקציר": "min_harvest_volume",
    "נפח בתחילת יום (L)": "start_day_volume_l",
    "נפח לאחר השקיה (L)": "post_irrigation_volume_l",
    "נקצר לצפיפות": "harvest_density",
    "נקצר לנפח": "harvest_volume",
    "ירד בקציר": "decrease_in_harvest",
    "דשן (mL)": "fertilizer_ml",
    "MgSO4 (g)": "mgso4_g",
    "ויטמינים (mL)": "vitamins_ml",
    "מצב תרבית": "culture_status",
    "מקור/סיבה": "source_reason",
    "פעולה": "action",
    "הערות": "comments",
    "מבצע המשימה": "task_operator",
    "ראקטור בגידול": "reactor_growth_days",
    "ימי גידול של הראקטור": "reactor_growth_days",
    "דילול": "dilution",
    "צפיפות לאחר דילול total": "post_dilution_density_total",
    "Growth rate": "growth_rate",
    "DUBELIN TIME": "doubling_time",
    "% גדילה ביום רגיל": "daily_growth_percentage",
    "prodaction": "production",
    "וויטמינים": "vitamins",
    "סיליקה": "silica",
    "תאריך זריעת ראקטור": "reactor_seeding_date",
    "תאריך זריעת הראקטור": "reactor_seeding_date",
    "תאריך זריעת ריאקטור": "reactor_seeding_date",
    "תאריך_זריעת_ראקטור": "reactor_seeding_date",
    "תאריך_זריעת_הראקטור": "reactor_seeding_date",
    "תאריך_זריעת_ריאקטור": "reactor_seeding_date",
}
GROWTH_NUMERIC = (
    "culture_age_days", "total_count", "filter_count_cell_ml", "dia_esd", "no3_ppm", "no2_ppm",
    "max_irrigation_volume", "min_harvest_volume", "start_day_volume_l", "post_irrigation_volume_l",
    "harvest_density", "harvest_volume", "decrease_in_harvest", "fertilizer_ml", "mgso4_g",
    "vitamins_ml", "reactor_growth_days", "dilution", "post_dilution_density_total", "growth_rate",
    "doubling_time", "daily_growth_percentage", "production",
)


def normalize_header(c: Column, dictionary: Mapping[str, str]) -> Column:
    """Column form of header translation: trimmed dictionary lookup, else normalized text."""
    trimmed = strip_text(c)
    lookup = F.create_map(*[x for k, v in dictionary.items() for x in (F.lit(k), F.lit(v))])
    s = F.regexp_replace(F.lower(trimmed), r"(?U)[\s\W]+", "_")
    s = F.regexp_replace(F.regexp_replace(s, "_+", "_"), "^_|_$", "")
    return F.coalesce(F.try_element_at(lookup, trimmed), s)


def _first_position(headers_col: str, pred) -> Column:
    matches = F.filter(
        F.transform(headers_col, lambda h, i: F.when(pred(h), i + 1)), lambda x: x.isNotNull()
    )
    return F.coalesce(F.try_element_at(matches, F.lit(1)), F.lit(0)).cast("int")


def locate_columns(rows: DataFrame, keys: Sequence[str], wanted: Mapping[str, object]) -> DataFrame:
    """Data rows of each sheet with the cell text of every wanted column.

    ``wanted`` maps output names to a header text (matched after trimming) or a
    predicate over the trimmed header column.
    """
    headers = rows.where(F.col("row_no") == 1).select(
        *keys, F.transform("cells", lambda h: strip_text(h)).alias("_h")
    )

    def position(want) -> Column:
        if callable(want):
            return _first_position("_h", want)
        return F.array_position("_h", F.lit(want)).cast("int")

    positions = headers.select(*keys, *[position(w).alias(f"_pos_{n}") for n, w in wanted.items()])
    data = rows.where(F.col("row_no") > 1)
    joined = data.join(positions, on=list(keys), how="left")
    return joined.withColumns(
        {
            name: F.when(F.coalesce(F.col(f"_pos_{name}"), F.lit(0)) > 0, F.try_element_at("cells", F.col(f"_pos_{name}")))
            for name in wanted
        }
    ).drop(*[f"_pos_{n}" for n in wanted])


def growth_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows of the TPU2-TPU5 sheets of growth workbooks."""
    return sheet_rows.where(F.col("path").startswith(GROWTH_PREFIX) & F.col("sheet").isin(*GROWTH_SHEETS))


def typed_growth_rows(sheet_rows: DataFrame) -> DataFrame:
    """Every data row of the growth sheets as measurement_date, tpu_id (from the sheet
    name), daily_growth_rate and biomass_density (the total count)."""
    cells = locate_columns(
        growth_rows(sheet_rows),
        ["path", "sheet"],
        {"_date": "Date", "_rate": "Growth rate", "_count": "total count"},
    )
    return cells.select(
        text_to_date(F.col("_date")).alias("measurement_date"),
        first_int(F.col("sheet")).alias("tpu_id"),
        text_to_double(F.col("_rate")).alias("daily_growth_rate"),
        text_to_double(F.col("_count")).alias("biomass_density"),
    )


def fact_growth(sheet_rows: DataFrame) -> DataFrame:
    """Growth fact: the typed growth rows that have a date."""
    return typed_growth_rows(sheet_rows).where(F.col("measurement_date").isNotNull())


def harvest_workbooks(landed_files: DataFrame) -> DataFrame:
    """Paths of harvest workbooks: non-empty ``.xlsx`` files (any case) lying
    directly in the harvest room or named with 'harvest' (any case)."""
    path = F.col("path")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    direct = path.startswith(HARVEST_ROOM) & ~F.substring(path, len(HARVEST_ROOM) + 1, 1 << 20).contains("/")
    return (
        landed_files.where(
            (F.col("size_bytes") > 0)
            & F.lower(path).endswith(".xlsx")
            & (direct | F.lower(name).contains("harvest"))
        )
        .select("path", "modified_at")
        .dropDuplicates(["path"])
    )


def harvest_rows(sheet_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """First-sheet rows of the discovered harvest workbooks, with the file's modified_at.

    Only the first sheet is read, so ``path`` alone identifies a sheet and every
    later join on it reuses this join's partitioning.
    """
    books = harvest_workbooks(landed_files)
    first = sheet_rows.where(F.col("sheet_index") == 1)
    return first.join(books, on="path", how="inner")


def typed_harvest_rows(sheet_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every data row of the harvest workbooks as harvest_date, tpu_id, volume_harvested_liters and quality_grade."""
    cells = locate_columns(
        harvest_rows(sheet_rows, landed_files),
        ["path"],
        {"_date": "תאריך", "_tpu": "TPU", "_volume": "נפח קציר (L)", "_grade": "איכות"},
    )
    return cells.select(
        text_to_date(F.col("_date")).alias("harvest_date"),
        first_int(F.col("_tpu")).alias("tpu_id"),
        text_to_double(F.col("_volume")).alias("volume_harvested_liters"),
        F.col("_grade").alias("quality_grade"),
    )


def fact_harvest(sheet_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Harvest fact: the typed harvest rows that have a date and a TPU."""
    rows = typed_harvest_rows(sheet_rows, landed_files)
    return rows.where(F.col("harvest_date").isNotNull() & F.col("tpu_id").isNotNull())


def harvest_scores(sheet_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Dated harvest rows with total_biomass (kg) and a numeric quality_score."""
    cells = locate_columns(
        harvest_rows(sheet_rows, landed_files),
        ["path"],
        {"_date": "תאריך", "_weight": "משקל (kg)", "_quality": "איכות"},
    )
    return cells.select(
        text_to_date(F.col("_date")).alias("harvest_date"),
        text_to_double(F.col("_weight")).alias("total_biomass"),
        text_to_double(F.col("_quality")).alias("quality_score"),
    ).where(F.col("harvest_date").isNotNull())


def harvest_records(sheet_rows: DataFrame, landed_files: DataFrame, run_date: Column) -> DataFrame:
    """Every data row of the harvest workbooks with the full, translated column set.

    Dates become midnight timestamps, the nine numeric columns doubles; other
    cells stay as written.  Lineage: source_file, file_modification_time and
    processing_date (the run date).
    """
    cells = locate_columns(
        harvest_rows(sheet_rows, landed_files), ["path"], {v: k for k, v in HARVEST_HEADERS.items()}
    )
    cols = []
    for name in HARVEST_HEADERS.values():
        if name == "date":
            cols.append(text_to_date(F.col(name)).cast("timestamp_ntz").alias(name))
        elif name in HARVEST_NUMERIC:
            cols.append(text_to_double(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return cells.select(
        *cols,
        F.col("path").alias("source_file"),
        F.col("modified_at").alias("file_modification_time"),
        run_date.cast("date").alias("processing_date"),
    )


def growth_records(sheet_rows: DataFrame, run_date: Column) -> DataFrame:
    """Every data row of the growth sheets with translated, typed columns.

    Headers are translated through the growth dictionary and otherwise
    normalized; colliding headers fill one column left to right.  Known
    columns become typed columns, other headers go to ``extra_columns``.
    """
    rows = growth_rows(sheet_rows)
    headers = rows.where(F.col("row_no") == 1).select(
        "path", "sheet", F.transform("cells", lambda h: normalize_header(h, GROWTH_HEADERS)).alias("_names")
    )
    data = rows.where(F.col("row_no") > 1).join(headers, on=["path", "sheet"], how="left")
    n = F.least(F.size("_names"), F.size("cells"))
    pairs = F.filter(
        F.arrays_zip(F.slice("_names", 1, n).alias("k"), F.slice("cells", 1, n).alias("v")),
        lambda p: p["k"].isNotNull() & (p["k"] != "") & p["v"].isNotNull(),
    )
    keyed = data.withColumn("_pairs", pairs)
    targets = list(dict.fromkeys(GROWTH_HEADERS.values()))

    def first_value(name: str) -> Column:
        hits = F.filter("_pairs", lambda p: p["k"] == F.lit(name))
        return F.try_element_at(hits, F.lit(1))["v"]

    cols = []
    for name in targets:
        v = first_value(name)
        if name == "date":
            cols.append(text_to_date(v).cast("timestamp_ntz").alias(name))
        elif name in GROWTH_NUMERIC:
            cols.append(text_to_double(v).alias(name))
        else:
            cols.append(v.alias(name))
    extras = F.filter("_pairs", lambda p: ~p["k"].isin(*targets))
    return keyed.select(
        F.col("sheet").alias("tpu"),
        *cols,
        F.map_from_entries(
            F.transform(F.array_distinct(F.transform(extras, lambda p: p["k"])),
                        lambda k: F.struct(k, F.try_element_at(F.filter(extras, lambda p: p["k"] == k), F.lit(1))["v"]))
        ).alias("extra_columns"),
        F.col("path").alias("source_file"),
        run_date.cast("date").alias("processing_date"),
    )


def missing_required_columns(sheet_rows: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Harvest workbooks whose first-sheet headers lack tpu or reactor (a warning)."""
    headers = harvest_rows(sheet_rows, landed_files).where(F.col("row_no") == 1).select(
        "path", F.transform("cells", lambda h: F.coalesce(strip_text(h), F.lit(""))).alias("_h")
    )
    has_tpu = F.exists("_h", lambda h: F.upper(h) == F.lit("TPU"))
    has_reactor = F.exists("_h", lambda h: h == F.lit("ראקטור"))
    missing = F.array_compact(F.array(F.when(~has_tpu, F.lit("tpu")), F.when(~has_reactor, F.lit("reactor"))))
    return (
        headers.select("path", missing.alias("missing"))
        .where(F.size("missing") > 0)
        .withColumn("severity", F.lit("warning"))
    )


# Reference SQL (DuckDB).  ``_TRIM``, ``_DATE`` and ``_NUM`` expand over one cell text.
def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _date_sql(x: str) -> str:
    s = _trim_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN CAST(try_strptime({s}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE) "
        f"WHEN regexp_full_match({s}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) "
        f"WHEN regexp_full_match({s}, '[0-9]{{1,7}}') AND CAST({s} AS INTEGER) <= 2958465 "
        f"THEN CAST(DATE '1899-12-30' + CAST({s} AS INTEGER) AS DATE) END)"
    )


def _num_sql(x: str) -> str:
    s = _trim_sql(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) END)"
    )


HARVEST_WORKBOOKS_SQL = """
SELECT DISTINCT path, modified_at FROM landed_files
WHERE size_bytes > 0 AND lower(path) LIKE '%.xlsx'
  AND ((path LIKE 'drive/harvest_room/%' AND position('/' IN substr(path, 20)) = 0)
       OR contains(lower(regexp_extract(path, '([^/]*)$', 1)), 'harvest'))
"""

_HARVEST_ROWS_SQL = f"""
WITH b AS ({HARVEST_WORKBOOKS_SQL}),
s AS (SELECT r.*, b.modified_at FROM sheet_rows r JOIN b USING (path) WHERE r.sheet_index = 1),
h AS (SELECT path, sheet, cells FROM s WHERE row_no = 1),
d AS (SELECT s.path, s.sheet, s.cells, s.modified_at, h.cells AS hcells FROM s LEFT JOIN h USING (path, sheet) WHERE s.row_no > 1)
"""


def _hcell_sql(header: str) -> str:
    return f"d.cells[list_position(list_transform(d.hcells, lambda x: {_trim_sql('x')}), '{header}')]"


FACT_HARVEST_SQL = _HARVEST_ROWS_SQL + f"""
SELECT * FROM (
  SELECT {_date_sql(_hcell_sql('תאריך'))} AS harvest_date,
         TRY_CAST(nullif(regexp_extract({_hcell_sql('TPU')}, '([0-9]+)', 1), '') AS INTEGER) AS tpu_id,
         {_num_sql(_hcell_sql('נפח קציר (L)'))} AS volume_harvested_liters,
         {_hcell_sql('איכות')} AS quality_grade
  FROM d
) WHERE harvest_date IS NOT NULL AND tpu_id IS NOT NULL
"""

HARVEST_QUALITY_SQL = _HARVEST_ROWS_SQL + f"""
, q AS (
  SELECT {_date_sql(_hcell_sql('תאריך'))} AS harvest_date,
         {_num_sql(_hcell_sql('משקל (kg)'))} AS total_biomass,
         {_num_sql(_hcell_sql('איכות'))} AS quality_score
  FROM d
)
SELECT harvest_date, total_biomass, quality_score,
       CASE WHEN quality_score >= 8 THEN 'Excellent' WHEN quality_score >= 6 THEN 'Good'
            WHEN quality_score >= 4 THEN 'Fair' ELSE 'Poor' END AS quality_grade
FROM q WHERE harvest_date >= DATE '{{as_of_date}}' - INTERVAL {{days}} DAY
"""

_GROWTH_ROWS_SQL = """
WITH s AS (SELECT * FROM sheet_rows WHERE path LIKE 'drive/growth/%' AND sheet IN ('TPU2', 'TPU3', 'TPU4', 'TPU5')),
h AS (SELECT path, sheet, cells FROM s WHERE row_no = 1),
d AS (SELECT s.path, s.sheet, s.cells, h.cells AS hcells FROM s LEFT JOIN h USING (path, sheet) WHERE s.row_no > 1)
"""

FACT_GROWTH_SQL = _GROWTH_ROWS_SQL + f"""
SELECT * FROM (
  SELECT {_date_sql(_hcell_sql('Date'))} AS measurement_date,
         CAST(regexp_extract(sheet, '([0-9]+)', 1) AS INTEGER) AS tpu_id,
         {_num_sql(_hcell_sql('Growth rate'))} AS daily_growth_rate,
         {_num_sql(_hcell_sql('total count'))} AS biomass_density
  FROM d
) WHERE measurement_date IS NOT NULL
"""

CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH b AS ({HARVEST_WORKBOOKS_SQL}),
h AS (SELECT r.path, list_transform(r.cells, lambda x: {_trim_sql('x')}) AS hs
      FROM sheet_rows r JOIN b USING (path) WHERE r.sheet_index = 1 AND r.row_no = 1),
m AS (SELECT path, list_filter([CASE WHEN NOT list_bool_or(list_transform(hs, lambda x: upper(x) = 'TPU')) THEN 'tpu' END,
                                CASE WHEN NOT list_bool_or(list_transform(hs, lambda x: x = 'ראקטור')) THEN 'reactor' END],
                               lambda x: x IS NOT NULL) AS missing FROM h)
SELECT path, missing, 'warning' AS severity FROM m WHERE len(missing) > 0
"""


def _ingest_harvest_sql() -> str:
    cols = []
    for header, name in HARVEST_HEADERS.items():
        cell = _hcell_sql(header)
        if name == "date":
            cols.append(f"CAST({_date_sql(cell)} AS TIMESTAMP) AS date")
        elif name in HARVEST_NUMERIC:
            cols.append(f"{_num_sql(cell)} AS {name}")
        else:
            cols.append(f"{cell} AS {name}")
    return (
        _HARVEST_ROWS_SQL
        + "SELECT "
        + ", ".join(cols)
        + ", d.path AS source_file, d.modified_at AS file_modification_time, DATE '{run_date}' AS processing_date FROM d"
    )


INGEST_HARVEST_WORKBOOKS_SQL = _ingest_harvest_sql()
