"""Sources over landed files: listings, particle exports and workbooks.

These turn a landing folder into the tables the jobs read: ``landed_files``
(path, size, modification time; file contents are never read), ``particle_lines``
(one row per line with its 1-based number) and ``sheet_rows`` (one row per
workbook row with its cell texts).  Paths are made relative to the landing
root, so they match the paths the jobs expect (``flowcam/...``, ``drive/...``).
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ROW_SCHEMA = "path string, sheet string, sheet_index int, row_no int, cells array<string>"


def relative_path(file_path: Column, root: str) -> Column:
    """``_metadata.file_path`` decoded and made relative to ``root`` (a literal ``+`` is kept)."""
    decoded = F.url_decode(F.regexp_replace(file_path, "[+]", "%2B"))
    prefix = "^(file:)?/*" + re.escape(root.rstrip("/").lstrip("/").removeprefix("file:").lstrip("/")) + "/"
    return F.regexp_replace(decoded, prefix, "")


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with size_bytes and modified_at; contents are not read.

    Spark's listing skips empty files and names starting with ``_`` or ``.``, so
    such files and markers never appear.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        relative_path(F.col("path"), root).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def read_particle_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Lines of the particle export files under ``root`` with 1-based line numbers.

    Each file is read whole (exports are small) and split into lines inside the
    JVM; a final line break ends the last line rather than starting an empty
    one.  Bytes that are not valid UTF-8 become U+FFFD, which the parser removes.
    """
    text = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
    body = F.regexp_replace("value", "\r\n", "\n")
    parts = F.split(body, "\n")
    lines = F.when(body.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    exploded = text.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.posexplode(lines).alias("_i", "line"),
    )
    return exploded.select("file_path", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
    value = cell.find("m:v", _NS)
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text == "1" else "FALSE"
    return value.text


def workbook_rows(path: str, content: bytes) -> Iterator[tuple]:
    """(path, sheet, sheet_index, row_no, cells) for every row of every sheet.

    Shared and inline strings, cached formula values and sparse cells are
    handled; trailing empty cells are cut.  Numbers and serial dates stay text.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        for index, sheet in enumerate(workbook.find("m:sheets", _NS), start=1):
            target = targets[sheet.get(_REL_NS)].lstrip("/")
            target = target if target.startswith("xl/") else f"xl/{target}"
            data = ElementTree.fromstring(book.read(target)).find("m:sheetData", _NS)
            for row in data.findall("m:row", _NS):
                cells: dict[int, str | None] = {}
                for position, cell in enumerate(row.findall("m:c", _NS)):
                    ref = cell.get("r")
                    cells[_column_index(ref) if ref else position] = _cell_text(cell, shared)
                filled = [i for i, v in cells.items() if v not in (None, "")]
                width = max(filled) + 1 if filled else 0
                yield (path, sheet.get("name"), index, int(row.get("r")), [cells.get(i) or None for i in range(width)])


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [r for path, content in zip(batch["path"], batch["content"]) for r in workbook_rows(path, content)]
        yield pd.DataFrame(rows, columns=["path", "sheet", "sheet_index", "row_no", "cells"])


def read_workbooks(spark: SparkSession, root: str, glob: str = "*.[xX][lL][sS][xX]") -> DataFrame:
    """Rows of every ``.xlsx`` workbook under ``root`` as ``sheet_rows``.

    A workbook cannot be split, so each one is decoded whole in one task
    (``mapInPandas`` over ``binaryFile`` rows); many workbooks spread over many
    tasks.  Empty files are skipped by the listing.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
        .where(F.col("length") > 0)
        .select(relative_path(F.col("path"), root).alias("path"), "content")
    )
    return files.mapInPandas(_decode_batches, SHEET_ROW_SCHEMA)
