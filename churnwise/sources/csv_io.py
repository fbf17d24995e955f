"""Headed CSV in and out.

Reading takes a declared schema and finds its columns by their header names, in
any order; other columns are left out, and a missing column fails the read, as
do files whose headers differ. Every cell is read as text first, missing tokens
become nulls, and numeric columns are then cast under ANSI rules, so
a cell that is not a number fails the read instead of turning into a silent
null. Text keeps its surrounding spaces and Unicode form.

Writing produces a folder of part files named with the run time, one header
line per part and no index column; doubles are written in their shortest
round-tripping form, so a read-back gives the same values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing in numeric columns.
NUMERIC_NULL_TOKENS = ("", "NA", "NaN")

_TEXT_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST", multi_line: bool = True) -> DataFrame:
    """Read a headed CSV with ``schema``; missing numeric tokens become null.

    With ``multi_line`` off, for files without line breaks inside cells, many
    tasks share a large file; otherwise each file is read by one task.
    """
    options = _TEXT_OPTIONS | {"mode": mode, "multiLine": multi_line, "enforceSchema": False}
    raw = spark.read.options(**options).csv(path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            missing = c.isNull() | F.trim(c).isin(list(NUMERIC_NULL_TOKENS))
            cols.append(F.when(missing, F.lit(None)).otherwise(F.trim(c)).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV part files under ``path`` (replacing it)."""
    df.write.mode("overwrite").options(**_TEXT_OPTIONS).csv(path)
    return path


def export_csv(df: DataFrame, root: str, name: str, run_time: dt.datetime | None = None) -> str:
    """Write ``df`` to ``<root>/<name>_<YYYYmmdd_HHMMSS>`` and return the folder."""
    stamp = (run_time or dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
    return write_csv(df, f"{root.rstrip('/')}/{name}_{stamp}")
