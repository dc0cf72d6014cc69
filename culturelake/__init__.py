"""culturelake: cultivation analytics for microalgae farms on Apache Spark.

The library turns the landed feeds of a farm (microscope density readings and
particle exports, process-controller sensor scans, hourly weather payloads,
growth and harvest workbooks) into cleaned, deduplicated daily facts and
dimensions, answers trend and quality questions over them, and guards every
refresh with data-quality checks.  Every transform is a plain function from
DataFrames to a DataFrame; only sinks, gates and pipelines trigger Spark jobs.
"""

__version__ = "0.1.0"
