"""Export and load text dumps of broker records in ``topic,epoch_ms,payload`` format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.functions.times import utc_date
from airloom.operators import parsing
from airloom.sources.broker import RECORD_ID
from airloom.sources.folders import output_folder, stage_as_parquet
from airloom.sources.sinks import DATE_COLUMN, write_by_date, write_table
from airloom.sources.tables import read_table


class LoadError(RuntimeError):
    """Raised when a dump file contains an invalid line and ``fail_run`` is set."""


def record_envelope(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each distinct broker record as a text line in the format the line parsers expect.

    Lines go to ``lines/readable=true``, as Parquet because payloads may contain newlines. Records
    with a null or non-UTF-8 payload get a null line and go to ``lines/readable=false``.
    """
    output_path = output_folder(spark, out_dir, "record_envelope")
    lines = (
        read_table(spark, data_dir, "kafka_records")
        .distinct()
        .select(
            *RECORD_ID,
            parsing.format_envelope_line().alias("line"),
            utc_date("ts").alias(DATE_COLUMN),
        )
        .withColumn("readable", F.col("line").isNotNull())
    )
    return write_table(lines, f"{output_path}/lines", "readable", DATE_COLUMN).select(
        *RECORD_ID, "line"
    )


def parse_lines_strict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fail_run: bool = False,
) -> DataFrame:
    """Parse dump files into typed readings, rejecting a whole file if any line is invalid.

    Writes ``readings``, and ``failed_loads`` with each rejected file's first invalid line. With
    ``fail_run``, any rejection raises ``LoadError`` after writing only ``failed_loads``.
    """
    output_path = output_folder(spark, out_dir, "parse_lines_strict")
    lines = read_table(spark, data_dir, "envelope_lines")
    failed_files = stage_as_parquet(
        parsing.get_invalid_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_bad"),
            F.min(F.struct("seq", "error", "line")).alias("first"),
        )
        .select("file_id", "n_bad", "first.*")
    )
    write_table(failed_files, f"{output_path}/failed_loads", "error")
    if fail_run and not failed_files.isEmpty():
        raise LoadError(
            f"{failed_files.count()} dump files hold bad lines; see {output_path}/failed_loads"
        )
    readings = parsing.parse_readings_unchecked(
        lines.join(failed_files, "file_id", "left_anti")
    )
    columns = ["seq", "file_id", *parsing.READING_COLUMNS]
    return write_by_date(readings.select(*columns), f"{output_path}/readings")


def parse_lines_lenient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each line into a reading or a validation error, without failing the job.

    Writes valid rows to ``readings`` and invalid lines, with their original text, to ``rejects``.
    """
    output_path = output_folder(spark, out_dir, "parse_lines_lenient")
    lines = read_table(spark, data_dir, "envelope_lines")
    readings = write_by_date(
        parsing.get_valid_readings(lines), f"{output_path}/readings"
    )
    rejects = write_table(
        parsing.get_invalid_lines(lines), f"{output_path}/rejects", "error"
    )
    combined = readings.unionByName(rejects, allowMissingColumns=True)
    return combined.select("seq", *parsing.READING_COLUMNS, "error")
