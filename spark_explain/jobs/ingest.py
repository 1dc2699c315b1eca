"""Ingest raw export lines into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_explain.functions.columns import col, cols
from spark_explain.plans.layout import cached, run_concurrently
from spark_explain.sources.delimited import OK, parse_lines
from spark_explain.sources.published import JobOutput
from spark_explain.sources.tables import TARGET, read_fields, read_table

LINE_ID_COLUMN = "line_id"


def wage_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the exported wage lines against their declared schema and return each line's status and values.

    Valid lines are appended to ``answers``; invalid lines go to ``quarantine`` with their file name and line number.
    Both appends skip existing line IDs, so reruns are idempotent even if only one of the writes completed.
    """
    job_output = JobOutput(spark, output, "wage_file_ingest")
    fields = read_fields(spark, data_dir)["wage_survey"]
    value_cols = cols(
        field.name for field in sorted(fields, key=lambda field: field.role == TARGET)
    )
    lines_df = (
        read_table(spark, data_dir, "wage_lines")
        .select(LINE_ID_COLUMN, "file_name", "line_no", "line_text")
        .distinct()
    )
    with cached(parse_lines(lines_df, "line_text", fields)) as parsed_df:
        valid_df = parsed_df.filter(col("status") == OK).select(
            LINE_ID_COLUMN, *value_cols
        )
        invalid_df = parsed_df.filter(col("status") != OK).select(
            LINE_ID_COLUMN, "file_name", "line_no", "status", "line_text"
        )
        answers_df, quarantine_df = run_concurrently(
            spark,
            lambda: job_output.table("answers").append_new(valid_df, LINE_ID_COLUMN),
            lambda: job_output.table("quarantine").append_new(
                invalid_df, LINE_ID_COLUMN
            ),
        )
    accepted_df = answers_df.select(
        LINE_ID_COLUMN, F.lit(OK).alias("status"), *value_cols
    )
    return accepted_df.unionByName(
        quarantine_df.select(LINE_ID_COLUMN, "status"), allowMissingColumns=True
    )
