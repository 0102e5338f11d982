"""Jobs that load uploaded CSV files into a typed table and score them."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewatch.functions.csv_fields import drop_fields
from gradewatch.models.catalog import RegisteredModel
from gradewatch.operators.scoring import score
from gradewatch.operators.uploads import (
    LINE_KEY,
    VALUE_COLUMNS,
    get_data_lines,
    parse_file_headers,
    parse_lines,
    read_records,
)
from gradewatch.schema import PREDICTION, PROBABILITY, UPLOAD_LINES
from gradewatch.session import checkpoint, run_concurrently
from gradewatch.sources.csv_files import MAX_FILE_ROWS, part_number, write_lines
from gradewatch.sources.publication import Publication, write_tables

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
SCORED_FILES = "scored"
REJECTED_FILES = "rejected_files"
_PREVIEW_ROWS = 5


def load_uploads(lines_df: DataFrame, output: Publication) -> DataFrame:
    """Write valid lines to the ``typed`` table and quarantine the rest; return one row per data line."""
    records_df = read_records(lines_df, parse_file_headers(lines_df)).drop(
        "missing_columns"
    )
    parsed_df = checkpoint(
        records_df.withColumn(
            "line_text", F.when(~F.col("readable"), F.col("line_text"))
        )
    )
    published_tables = output.publish(
        typed=parsed_df.filter("readable").select(*LINE_KEY, *VALUE_COLUMNS),
        quarantine=parsed_df.filter(~F.col("readable")).select(*UPLOAD_LINES.names),
    )
    typed_df = published_tables["typed"].select(
        *LINE_KEY, F.lit(True).alias("readable"), *VALUE_COLUMNS
    )
    malformed_df = published_tables[QUARANTINE].select(
        *LINE_KEY, F.lit(False).alias("readable")
    )
    return typed_df.unionByName(malformed_df, allowMissingColumns=True)


def score_uploads(
    lines_df: DataFrame,
    model: RegisteredModel,
    output: Publication | None = None,
    max_file_rows: int = MAX_FILE_ROWS,
) -> DataFrame:
    """Return each data line's ``status`` (``scored``, ``bad_line`` or ``rejected_file``) and its score, if any.

    If ``output`` is given, each accepted file is written under ``scored`` as CSV, with its original columns followed
    by the two score columns; existing score columns are dropped. Malformed lines go to ``quarantine``, and each
    rejected file's missing columns to ``rejected_files``. The data in a rejected file is neither parsed nor stored.
    """
    old_score_positions = F.transform(
        "header",
        lambda name, position: F.when(name.isin(PROBABILITY, PREDICTION), position),
    )
    headers_df = checkpoint(
        parse_file_headers(lines_df).withColumn(
            "old_scores", F.array_compact(old_score_positions)
        )
    )
    data_lines_df = get_data_lines(lines_df, headers_df, "n_data_lines").withColumn(
        "part", part_number(max_file_rows)
    )
    records_df = parse_lines(data_lines_df.filter("accepted"), "part", "old_scores")
    is_valid = F.col("readable")
    rejected_files_df = headers_df.filter(~F.col("accepted"))
    results_df = checkpoint(
        score(records_df, model).select(
            *LINE_KEY,
            F.when(is_valid, "scored").otherwise("bad_line").alias("status"),
            "model_version",
            *(
                F.when(is_valid, F.col(name)).alias(name)
                for name in (PROBABILITY, PREDICTION)
            ),
            "part",
            F.when(
                is_valid,
                _with_new_scores("line_text", F.col(PROBABILITY), F.col(PREDICTION)),
            )
            .otherwise(F.col("line_text"))
            .alias("line_text"),
        )
    )

    tasks = [
        lambda: _log_scoring_summary(
            model, results_df.filter(F.col("status") == "scored"), rejected_files_df
        )
    ]
    if output is not None:
        tasks.append(
            lambda: _write_outcomes(
                results_df, headers_df.filter("accepted"), rejected_files_df, output
            )
        )
    run_concurrently(lines_df.sparkSession, tasks)
    rejected_lines_df = data_lines_df.filter(~F.col("accepted")).select(
        *LINE_KEY,
        F.lit("rejected_file").alias("status"),
        F.lit(model.version).cast("long").alias("model_version"),
    )
    return results_df.drop("part", "line_text").unionByName(
        rejected_lines_df, allowMissingColumns=True
    )


def _with_new_scores(
    text_column: str, probability: Column, prediction: Column
) -> Column:
    # Append the new fields to the raw line, so that every other column is preserved exactly as uploaded.
    return F.concat_ws(
        ",",
        drop_fields(F.col(text_column), F.col("old_scores")),
        probability,
        prediction,
    )


def _write_outcomes(
    results_df: DataFrame,
    accepted_files_df: DataFrame,
    rejected_files_df: DataFrame,
    output: Publication,
) -> None:
    headers_df = accepted_files_df.withColumn(
        "header_text",
        _with_new_scores("header_text", F.lit(PROBABILITY), F.lit(PREDICTION)),
    )
    scored_df, malformed_df = (
        results_df.filter(F.col("status") == status)
        for status in ("scored", "bad_line")
    )
    error_tables = {
        QUARANTINE: malformed_df.select(*UPLOAD_LINES.names),
        REJECTED_FILES: rejected_files_df.select("file_name", "missing_columns"),
    }
    with output.replacement("scored_uploads") as staging_dir:
        run_concurrently(
            output.spark,
            [
                lambda: write_lines(
                    scored_df, headers_df, f"{staging_dir}/{SCORED_FILES}"
                ),
                lambda: write_tables(error_tables, staging_dir),
            ],
        )


def _log_scoring_summary(
    model: RegisteredModel, scored_df: DataFrame, rejected_files_df: DataFrame
) -> None:
    log.info("Scored with model version %d", model.version)
    for row in (
        scored_df.select(*LINE_KEY, PROBABILITY, PREDICTION)
        .orderBy(*LINE_KEY)
        .take(_PREVIEW_ROWS)
    ):
        log.info("%s line %d: probability %.4f, prediction %d", *row)
    missing_counts_df = (
        rejected_files_df.select(F.explode("missing_columns").alias("column"))
        .groupBy("column")
        .count()
    )
    for column, n_files in sorted(missing_counts_df.collect()):
        log.warning("%d file(s) rejected for lack of the column %s", n_files, column)
