"""JSON Lines and CSV export files, written by one distributed job per format.

Layout: every run's output is a folder of ordered part files under the export
root, as a Hive-style partition ``<root>/output=<escaped output path>``.
Writes use dynamic partition overwrite, so a write replaces exactly the
outputs it writes and leaves all other outputs unchanged.  Rows are range
partitioned on (output, record_no): a long run spreads over many tasks and
part files, and part file names follow record order.

CSV headers differ per run; a small per-partition step puts the header line
of the run at the start of every part file, so each part file can be read on
its own.  Cells are quoted only when needed (a delimiter, quote, CR or LF
inside) with quotes doubled; lines end with LF.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "output string, record_no bigint, header_first int, value string"


def csv_cell(cell):
    """A CSV field: null as empty, quoted when it holds a comma, quote, CR or LF."""
    c = F.coalesce(cell, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def csv_line(cells_in_order):
    """One CSV line from an array of cell strings in column order.

    A row of one empty cell is written as ``""``: a blank line would be
    skipped by CSV readers and the row lost.
    """
    line = F.array_join(F.transform(cells_in_order, lambda c: csv_cell(c)), ",", "")
    lone_empty = (F.size(cells_in_order) == 1) & (F.coalesce(cells_in_order[0], F.lit("")) == "")
    return F.when(lone_empty, F.lit('""')).otherwise(line)


def escaped(spark: SparkSession, value: str) -> str:
    """The partition folder name Spark uses for an output path."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(value)


def output_folder(spark: SparkSession, root: str, output: str) -> str:
    return f"{root.rstrip('/')}/output={escaped(spark, output)}"


def _write_partitioned(lines: DataFrame, root: str) -> None:
    spark = lines.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (lines.select("output", "value").write.mode("overwrite").partitionBy("output")
         .option("lineSep", "\n").text(root))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def _write_empty(spark: SparkSession, root: str, outputs: list[str]) -> None:
    """Runs without records get an empty output folder (no bytes, no header)."""
    for output in outputs:
        spark.createDataFrame([], "value string").write.mode("overwrite").text(output_folder(spark, root, output))


def _ordered(lines: DataFrame) -> DataFrame:
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartitionByRange(n, "output", "record_no").sortWithinPartitions("output", "record_no", "header_first")


def write_jsonl(lines: DataFrame, root: str, empty_outputs: list[str] | None = None) -> None:
    """``lines``: output, record_no, line.  One JSON document per line, in record order."""
    df = lines.select("output", "record_no", F.lit(0).alias("header_first"), F.col("line").alias("value"))
    _write_partitioned(_ordered(df), root)
    _write_empty(lines.sparkSession, root, empty_outputs or [])


def _headers_at_file_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Insert the run's header line before the first row of each output in the partition."""
    current = None
    for pdf in batches:
        if pdf.empty:
            continue
        starts = pdf["output"].ne(pdf["output"].shift())
        if current is not None and pdf["output"].iloc[0] == current:
            starts.iloc[0] = False
        heads = pdf.loc[starts, ["output", "record_no", "header"]].rename(columns={"header": "value"})
        heads["header_first"] = -1
        body = pdf[["output", "record_no", "value"]].assign(header_first=0)
        current = pdf["output"].iloc[-1]
        out = pd.concat([heads, body]).sort_values(["output", "record_no", "header_first"], kind="stable")
        yield out[["output", "record_no", "header_first", "value"]]


def write_csv(rows: DataFrame, root: str, empty_outputs: list[str] | None = None) -> None:
    """``rows``: output, record_no, line, header.  Header line first in every part file."""
    df = _ordered(rows.select("output", "record_no", F.lit(0).alias("header_first"),
                              F.col("line").alias("value"), "header"))
    with_heads = df.mapInPandas(_headers_at_file_starts, LINE_SCHEMA)
    _write_partitioned(with_heads.sortWithinPartitions("output", "record_no", "header_first"), root)
    _write_empty(rows.sparkSession, root, empty_outputs or [])


def written_records(spark: SparkSession, root: str, formats: DataFrame) -> DataFrame:
    """Records in the written files of each output (``formats``: output, format); headers are not counted."""
    by_output = formats.select("output", "format")
    lines = (spark.read.schema("value string, output string").option("lineSep", "\n").text(root)
             .join(by_output.where("format = 'jsonl'"), "output", "left_semi"))
    # quoted CSV cells may hold line ends, so CSV files are read as CSV
    rows = (spark.read.schema("first string, output string").option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').csv(root)
            .join(by_output.where("format = 'csv'"), "output", "left_semi"))
    return (lines.select("output").unionByName(rows.select("output"))
            .groupBy("output").agg(F.count(F.lit(1)).cast("bigint").alias("written")))
