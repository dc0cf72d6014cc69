"""Particle export files: discovery by folder time and parsing of their lines.

Files live at ``flowcam/<algae type>/<tpu>.<reactor>/<name>.lst``.  A folder's
time is the newest modification time of any file in it, computed with one
aggregate over the file listing.  Lines are tokenized at white space with a
regular expression inside the JVM; comment, blank and short lines are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culturelake.functions.calendar import utc_date
from culturelake.functions.values import regex_group_or

ALGAE_TYPES = ("pt", "nano", "algae health", "TS", "TW")
PATH_PATTERN = r"^flowcam/([^/]+)/([^/]+)/([^/]+)$"
# White space as Python's str.split() sees it, including the ASCII separators 0x1c-0x1f.
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"
REPLACEMENT_CHAR = "�"


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def particle_files(landed_files: DataFrame, types: Sequence[str] = ALGAE_TYPES) -> DataFrame:
    """Qualifying particle files with their type, folder, file time and folder time.

    A file qualifies when its path is ``flowcam/TYPE/FOLDER/NAME`` with TYPE in
    ``types``, NAME ends in ``.lst`` in any case and it is not empty.
    """
    folders = landed_files.groupBy(folder_of(F.col("path")).alias("folder_path")).agg(
        F.max("modified_at").alias("folder_time")
    )
    path = F.col("path")
    files = landed_files.where(
        path.rlike(PATH_PATTERN)
        & F.regexp_extract(path, PATH_PATTERN, 1).isin(*types)
        & F.lower(F.regexp_extract(path, PATH_PATTERN, 3)).endswith(".lst")
        & (F.col("size_bytes") > 0)
    ).select(
        F.col("path").alias("file_path"),
        F.regexp_extract(path, PATH_PATTERN, 1).alias("algae_type"),
        F.regexp_extract(path, PATH_PATTERN, 2).alias("folder"),
        folder_of(path).alias("folder_path"),
        F.col("modified_at").alias("file_time"),
    )
    return files.join(folders, on="folder_path", how="inner").drop("folder_path")


def files_in_window(files: DataFrame, as_of: Column, days_back: int) -> DataFrame:
    """Files whose folder time lies in [as_of - days_back days, as_of]."""
    lo = as_of - F.make_dt_interval(F.lit(days_back))
    return files.where(F.col("folder_time").between(lo, as_of))


def folder_ids() -> dict[str, Column]:
    """TPU and reactor named by a file's folder."""
    return {
        "tpu_id": regex_group_or(F.col("folder"), r"(\d+)\.", "unknown"),
        "reactor_id": regex_group_or(F.col("folder"), r"\.(\d{2})", "unknown"),
    }


def files_sharing_partitions(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """All ``files`` whose rows lie in the same bronze partitions as those of the ``chosen`` files."""
    tags = {**folder_ids(), "processing_date": utc_date(F.col("folder_time"))}
    keys = ["algae_type", *tags]
    touched = chosen.withColumns(tags).select(*keys).distinct()
    return files.withColumns(tags).join(touched, keys, "left_semi").select(*files.columns)


def parse_particle_lines(lines: DataFrame) -> DataFrame:
    """Particle rows from (file_path, line_no, line, ...) rows.

    U+FFFD is removed first; blank lines, lines starting with ``#`` and lines
    with fewer than 3 tokens are skipped.  Tokens 1-3 are timestamp,
    particle_id and area; area is 0.0 unless its token is only digits and dots
    and reads as a number.
    """
    clean = F.regexp_replace(F.col("line"), REPLACEMENT_CHAR, "")
    tokens = F.regexp_extract_all(clean, F.lit(TOKEN_PATTERN), 0)
    with_tokens = lines.withColumn("_clean", clean).withColumn("_tok", tokens)
    kept = with_tokens.where(~F.col("_clean").startswith("#") & (F.size("_tok") >= 3))
    area_text = F.col("_tok")[2]
    area_value = area_text.try_cast("double")
    area = F.when(area_text.rlike(r"^[0-9.]+$") & area_value.isNotNull(), area_value).otherwise(F.lit(0.0))
    return kept.withColumns(
        {"timestamp": F.col("_tok")[0], "particle_id": F.col("_tok")[1], "area": area}
    ).drop("_clean", "_tok")


def particle_rows(lines: DataFrame, files: DataFrame, date_of: str = "folder_time") -> DataFrame:
    """Parsed particle rows of the given files, tagged with type, ids and processing date."""
    joined = lines.join(files, on="file_path", how="inner")
    parsed = parse_particle_lines(joined)
    return parsed.select(
        "file_path",
        "line_no",
        "timestamp",
        "particle_id",
        "area",
        "algae_type",
        *[c.alias(name) for name, c in folder_ids().items()],
        utc_date(F.col(date_of)).alias("processing_date"),
    )


def particle_partitions(rows: DataFrame) -> DataFrame:
    """Add the bronze partition columns: algae (spaces as _), year, month, day, tpu, reactor."""
    return rows.withColumns(
        {
            "algae": F.regexp_replace("algae_type", " ", "_"),
            "year": F.date_format("processing_date", "yyyy"),
            "month": F.date_format("processing_date", "MM"),
            "day": F.date_format("processing_date", "dd"),
            "tpu": F.col("tpu_id"),
            "reactor": F.col("reactor_id"),
        }
    )


_PARTICLE_SQL = """
WITH folders AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder_path, max(modified_at) AS folder_time
  FROM landed_files GROUP BY 1
), files AS (
  SELECT path AS file_path, regexp_extract(path, '^flowcam/([^/]+)/([^/]+)/([^/]+)$', 1) AS algae_type,
         regexp_extract(path, '^flowcam/([^/]+)/([^/]+)/([^/]+)$', 2) AS folder, f.folder_time,
         l.modified_at AS file_time
  FROM landed_files l JOIN folders f ON f.folder_path = regexp_extract(l.path, '^(.*)/[^/]*$', 1)
  WHERE regexp_matches(path, '^flowcam/([^/]+)/([^/]+)/([^/]+)$')
    AND regexp_extract(path, '^flowcam/([^/]+)/([^/]+)/([^/]+)$', 1) IN ('pt', 'nano', 'algae health', 'TS', 'TW')
    AND lower(path) LIKE '%.lst' AND size_bytes > 0 {window}
), t AS (
  SELECT p.file_path, p.line_no, replace(p.line, chr(65533), '') AS clean,
         regexp_extract_all(replace(p.line, chr(65533), ''), '[^\\s\\x1c-\\x1f\\x{85}\\x{a0}]+') AS tok,
         f.algae_type, f.folder, f.{date_col} AS date_time
  FROM particle_lines p JOIN files f USING (file_path)
)
SELECT file_path, line_no, tok[1] AS timestamp, tok[2] AS particle_id,
       CASE WHEN regexp_full_match(tok[3], '[0-9.]+') AND TRY_CAST(tok[3] AS DOUBLE) IS NOT NULL
            THEN TRY_CAST(tok[3] AS DOUBLE) ELSE 0.0 END AS area,
       algae_type,
       coalesce(nullif(regexp_extract(folder, '(\\d+)\\.', 1), ''), 'unknown') AS tpu_id,
       coalesce(nullif(regexp_extract(folder, '\\.(\\d{2})', 1), ''), 'unknown') AS reactor_id,
       CAST(timezone('UTC', date_time) AS DATE) AS processing_date
FROM t WHERE NOT starts_with(clean, '#') AND len(tok) >= 3
"""

# Reference SQL of the look-back ingest; fill {as_of} (UTC) and {days_back}.
INGEST_PARTICLE_FILES_SQL = _PARTICLE_SQL.replace(
    "{window}",
    "AND f.folder_time BETWEEN TIMESTAMPTZ '{as_of}+00' - INTERVAL {days_back} DAY AND TIMESTAMPTZ '{as_of}+00'",
).replace("{date_col}", "folder_time")
# Reference SQL of the incremental ingest: every qualifying file, dated by its own time.
INGEST_PARTICLE_INCREMENTAL_SQL = _PARTICLE_SQL.replace("{window}", "").replace("{date_col}", "file_time")
