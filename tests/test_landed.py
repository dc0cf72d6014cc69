"""Sources over landing folders, on small files the tests write themselves."""

import datetime as dt
import os
import zipfile

from culturelake.operators import particles
from culturelake.sources.landed import list_landed_files, read_particle_files, read_workbooks, workbook_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_workbook(path, sheets, shared):
    """A minimal .xlsx: ``sheets`` maps names to sheet XML rows; cells refer to ``shared`` strings."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
            + "</Relationships>",
        )
        for i, rows in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>')


def test_workbook_rows_decode_strings_numbers_and_gaps(tmp_path):
    # Made-up harvest log: shared strings, an inline string, a cached formula value and a gap.
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>45352</v></c><c r="B2" t="inlineStr"><is><t>TPU3</t></is></c>'
        '<c r="C2"><f>1+1</f><v>2</v></c><c r="D2" t="b"><v>1</v></c><c r="E2"/></row>'
    )
    path = tmp_path / "drive" / "harvest_room"
    path.mkdir(parents=True)
    make_workbook(path / "log.xlsx", {"גיליון1": rows, "Pivot": '<row r="1"><c r="A1" t="s"><v>1</v></c></row>'},
                  ["תאריך", "TPU", "ok"])
    got = list(workbook_rows("drive/harvest_room/log.xlsx", (path / "log.xlsx").read_bytes()))
    assert got == [
        ("drive/harvest_room/log.xlsx", "גיליון1", 1, 1, ["תאריך", "TPU", None, "ok"]),
        ("drive/harvest_room/log.xlsx", "גיליון1", 1, 2, ["45352", "TPU3", "2", "TRUE"]),
        ("drive/harvest_room/log.xlsx", "Pivot", 2, 1, ["TPU"]),
    ]


def test_read_workbooks_and_listing(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "drive" / "harvest_room").mkdir(parents=True)
    make_workbook(root / "drive" / "harvest_room" / "a.xlsx", {"Sheet1": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'}, ["TPU"])
    (root / "drive" / "harvest_room" / "empty.xlsx").write_bytes(b"")
    (root / "drive" / "harvest_room" / "_SUCCESS").write_bytes(b"")
    got = [tuple(r) for r in read_workbooks(spark, str(root)).collect()]
    assert got == [("drive/harvest_room/a.xlsx", "Sheet1", 1, 1, ["TPU"])]
    listing = {r.path: r.size_bytes for r in list_landed_files(spark, str(root)).collect()}
    assert listing == {"drive/harvest_room/a.xlsx": (root / "drive" / "harvest_room" / "a.xlsx").stat().st_size}


def test_read_particle_files_numbers_lines(spark, tmp_path):
    folder = tmp_path / "landing" / "flowcam" / "algae health" / "1.02"
    folder.mkdir(parents=True)
    (folder / "run+1.lst").write_bytes(b"# export\r\nt P1 2.5\n\n\xff t P2 3\n")
    lines = read_particle_files(spark, str(tmp_path / "landing"))
    got = [tuple(r) for r in lines.orderBy("line_no").collect()]
    assert [g[1:] for g in got] == [(1, "# export"), (2, "t P1 2.5"), (3, ""), (4, "� t P2 3")]
    assert {g[0] for g in got} == {"flowcam/algae health/1.02/run+1.lst"}
    parsed = particles.parse_particle_lines(lines).orderBy("line_no").collect()
    assert [(r.line_no, r.particle_id, r.area) for r in parsed] == [(2, "P1", 2.5), (4, "P2", 3.0)]
    modified = dt.datetime.fromtimestamp(os.path.getmtime(folder / "run+1.lst"))
    assert modified.year >= 2024


def test_stage_landing_feeds_the_jobs(spark, tmp_path):
    import json

    from culturelake.plans import landing, warehouse
    from culturelake.session import fresh_dir

    root = tmp_path / "farm"
    (root / "landing" / "density" / "2024-03-01").mkdir(parents=True)
    # Made-up landed files for the test.
    (root / "landing" / "density" / "2024-03-01" / "cam00_batch_00.csv").write_text(
        "reading_id,source_file,measured_at,date,tpu,reactor,algae_density,ingested_at\n"
        "1,landing/density/2024-03-01/cam00_batch_00.csv,2024-03-01T06:00:00.000,2024-03-01,2,7,1.2,2024-03-01T07:00:00.000Z\n"
        "2,landing/density/2024-03-01/cam00_batch_00.csv,2024-03-01T06:05:00.000,2024-03-01,2,7,1.4,2024-03-01T07:00:00.000Z\n"
    )
    (root / "landing" / "weather" / "tel_arvona").mkdir(parents=True)
    (root / "landing" / "weather" / "tel_arvona" / "historical_1.json").write_text(json.dumps({
        "payload_id": 1, "city": "Tel Arvona", "latitude": 30.9, "longitude": 34.8, "data_type": "historical",
        "fetch_timestamp": "2024-03-02T02:00:00Z",
        "hourly": {"time": ["2024-03-01T00:00"], "shortwave_radiation": [0.0], "direct_normal_irradiance": [0.0],
                   "temperature_2m": [14.5], "relative_humidity_2m": [70.0], "windspeed_10m": [3.0], "cloudcover": [10.0]},
    }))
    (root / "flowcam" / "pt" / "2.07").mkdir(parents=True)
    (root / "flowcam" / "pt" / "2.07" / "a.lst").write_text("# x\nt P1 2.5\n")
    (root / "drive" / "harvest_room").mkdir(parents=True)
    make_workbook(root / "drive" / "harvest_room" / "h.xlsx",
                  {"Sheet1": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'}, ["TPU"])
    out = fresh_dir(spark, "staged")
    landing.stage_landing(spark, str(root), out)
    assert [tuple(r) for r in warehouse.tpu_daily_density(spark, out).collect()] == [(dt.date(2024, 3, 1), 2, 1.4)]
    assert warehouse.fact_weather_daily(spark, out).first().temperature_celsius == 14.5
    staged = {r.path for r in spark.read.parquet(f"{out}/landed_files.parquet").collect()}
    assert "flowcam/pt/2.07/a.lst" in staged and "drive/harvest_room/h.xlsx" in staged
    lines = spark.read.parquet(f"{out}/particle_lines.parquet").collect()
    assert {(r.file_path, r.line_no) for r in lines} == {("flowcam/pt/2.07/a.lst", 1), ("flowcam/pt/2.07/a.lst", 2)}
    sheets = spark.read.parquet(f"{out}/sheet_rows.parquet").collect()
    assert [(r.path, r.cells) for r in sheets] == [("drive/harvest_room/h.xlsx", ["TPU"])]
