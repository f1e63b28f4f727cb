"""Import a legacy archive with one file per day, each containing only a JSON array of API responses.

The responses have no ID, so they are keyed by date (available only from the file path) and array position.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.documents import parse_array
from tallymill.functions.text import first_matching_label
from tallymill.plans.reviews.responses import parse_responses, review_columns
from tallymill.sources.archive import read_file_lines, read_whole_files
from tallymill.sources.warehouse import Outputs
from tallymill.sources.workspace import materialize

RESPONSE_KEY = ["run_date", "position"]
_REVIEW_COLUMNS = ["review_id", "review_body", "review_date"]


def import_responses(folder: str, outputs: Outputs) -> DataFrame:
    """Append the responses in ``folder`` that have not been imported yet, and return all imported responses.

    Invalid files are skipped without failing the import and are listed in ``unreadable_files``.
    """
    raw_df = _read_array_elements(outputs.spark, str(folder))
    error_conditions = {
        "no date in its path": F.col("day").isNull(),
        "not a JSON array": F.col("broken"),
        "not the only file of its day": F.count("*").over(Window.partitionBy("day"))
        > 1,
    }
    validation_df = (
        raw_df.select("path", "day", "broken")
        .distinct()
        .select("path", first_matching_label(error_conditions).alias("problem"))
    )
    error_table = outputs.table("unreadable_files")
    if skipped_count := error_table.replace(validation_df.dropna()).count():
        logging.getLogger(__name__).warning(
            "%d files were not imported; see %s", skipped_count, error_table.path
        )

    table = outputs.table("imported_answers")
    new_df = (
        raw_df.dropna(subset="position")
        .join(error_table.read(), "path", "left_anti")
        .withColumnRenamed("day", "run_date")
    )
    if table.exists():
        new_df = new_df.join(table.read(), RESPONSE_KEY, "left_anti")
    return table.append(summarize_responses(new_df.repartition(*RESPONSE_KEY)))


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Extract the outcome and earliest review from each ``payload``. Ties go to the last review in the array."""
    default_cols = {
        "http_status": F.lit(200),
        "product_id": F.lit(None).cast("string"),
        "page_num": F.lit(None).cast("int"),
    }
    earliest_review_cols = review_columns(
        F.array_min(F.transform("reviews", _review_sort_key))["review"], _REVIEW_COLUMNS
    )
    parsed = parse_responses(responses.withColumns(default_cols), _REVIEW_COLUMNS)
    return parsed.select(
        *RESPONSE_KEY,
        "outcome",
        "review_count",
        "product_id",
        *earliest_review_cols,
        "payload",
    )


def _read_array_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Read array elements as ``position`` and ``payload``. Empty or ``broken`` files yield a null position.

    Files with one element per line can be any size. Only arrays in other layouts are read as a single value.
    """
    lines = _read_numbered_lines(spark, folder)
    line_number = F.col("number")
    shape = F.col("shape")
    is_boundary = (line_number == 0) | (line_number >= F.col("lines") - 2)
    boundary_shape = F.array_join(
        F.sort_array(F.collect_list(F.when(is_boundary, F.struct(line_number, shape))))[
            "shape"
        ],
        "",
    )
    layouts = lines.groupBy("path").agg(
        (
            F.every(is_boundary | (shape == "v,"))
            & boundary_shape.rlike(r"^\[(v(,v)*)?\]$")
        ).alias("by_line"),
        (~F.max_by("closes", line_number)).alias("broken"),
        F.min(F.when(shape.contains("v"), line_number)).alias("first_element"),
    )
    classified_files = materialize(layouts.filter("by_line OR broken"), "layouts")
    position = F.when(
        F.col("by_line") & shape.contains("v"), line_number - F.col("first_element")
    ).cast("int")
    by_line_df = lines.join(F.broadcast(classified_files), "path").withColumn(
        "position", position
    )

    classified_paths = [row.path for row in classified_files.select("path").collect()]
    remaining_files = read_whole_files(spark.read, folder).filter(
        ~F.col("path").isin(classified_paths)
    )
    arrays = remaining_files.select(
        "path", "day", F.explode(F.array(parse_array(F.col("text")))).alias("answers")
    )
    elements = F.posexplode_outer("answers").alias("position", "payload")
    whole_file_df = materialize(
        arrays.select(
            "path", "day", F.col("answers").isNull().alias("broken"), elements
        ),
        "answers",
    )
    return whole_file_df.unionByName(by_line_df.select(whole_file_df.columns))


def _read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line with its zero-based ``number``, its file's line count (``lines``) and its ``shape``.

    ``shape`` is the line's token pattern, where "v" stands for one JSON value.
    """
    text, prefix, suffix, body, parsed = map(
        F.col, ["text", "opening", "ending", "body", "parsed"]
    )
    first_char = F.substring(text, 1, 1)
    last_char = F.substring(text, -1, 1)
    token = (
        F.when(F.size(parsed) == 1, "v")
        .when((F.size(parsed) == 0) & (suffix != ","), "")
        .otherwise("?")
    )
    parsed_lines = (
        read_file_lines(spark.read, folder)
        .withColumn("text", F.btrim(text, F.lit(" \t")))
        .withColumn("opening", F.when(first_char == "[", first_char).otherwise(""))
        .withColumn("ending", F.when(last_char.isin(",", "]"), last_char).otherwise(""))
        .withColumn(
            "body",
            text.substr(
                F.length(prefix) + 1,
                F.length(text) - F.length(prefix) - F.length(suffix),
            ),
        )
        .withColumn(
            "parsed",
            F.explode(F.array(parse_array(F.concat(F.lit("["), body, F.lit("]"))))),
        )
        .withColumns(
            {
                "shape": F.concat(prefix, token, suffix),
                "closes": suffix == "]",
                "payload": F.get(parsed, 0),
            }
        )
    )
    lines = materialize(
        parsed_lines.select(
            "path", "day", "block", "line", "shape", "closes", "payload"
        ),
        "lines",
    )
    blocks = lines.groupBy("path", "block").agg(
        F.count("*").alias("size"), F.max("line").alias("last")
    )
    file_window = Window.partitionBy("path")
    offset = F.sum("size").over(file_window.orderBy("block")) - 1 - F.col("last")
    offsets = blocks.select(
        "path",
        "block",
        offset.alias("shift"),
        F.sum("size").over(file_window).alias("lines"),
    )
    lines_with_offsets = lines.join(
        F.broadcast(materialize(offsets, "blocks")), ["path", "block"]
    )
    return lines_with_offsets.withColumn("number", F.col("line") + F.col("shift"))


def _review_sort_key(review: Column, position: Column) -> Column:
    return F.struct(
        review["feedbackDate"].isNull(),
        review["feedbackDate"],
        -position,
        review.alias("review"),
    )
