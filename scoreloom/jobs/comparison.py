"""Compare two runs of the user report using their published text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    isnotnull,
    left,
    lit,
    raise_error,
    when,
)

from scoreloom.functions.formats import USER_REPORT
from scoreloom.jobs.reports import read_report
from scoreloom.sources.publish import publishing


def write_report_changes(
    spark: SparkSession, old_path: str, new_path: str, output_path: str
) -> DataFrame:
    """Write `(user_name, old_score, new_score, change_kind)` for each `added`, `removed` or `changed` user.

    `old_path` and `new_path` are the files or directories of two user reports, and `output_path` is a new
    directory. A malformed line or a duplicate user within a report fails the job without publishing anything.
    """
    scores_df = _read_user_scores(spark, old_path, "old_score").unionByName(
        _read_user_scores(spark, new_path, "new_score"), allowMissingColumns=True
    )
    is_duplicate = (count("old_score") > 1) | (count("new_score") > 1)
    old_score = F.max("old_score")
    new_score = F.max("new_score")
    change_kind = (
        when(
            is_duplicate,
            raise_error(concat(lit("a report lists a user twice: "), "user_name")),
        )
        .when(old_score.isNull(), "added")
        .when(new_score.isNull(), "removed")
        .when(old_score != new_score, "changed")
    )
    comparison_df = scores_df.groupBy("user_name").agg(
        old_score.alias("old_score"),
        new_score.alias("new_score"),
        change_kind.alias("change_kind"),
    )
    with publishing(spark, output_path) as staging_dir:
        comparison_df.filter(isnotnull("change_kind")).write.parquet(
            f"{staging_dir}/changes"
        )
    return spark.read.schema(comparison_df.schema).parquet(f"{output_path}/changes")


def _read_user_scores(spark: SparkSession, path: str, score_alias: str) -> DataFrame:
    parse_error = raise_error(
        concat(lit(f"{path} has a malformed line: "), left("report_line", lit(200)))
    )
    return read_report(spark, path, USER_REPORT).select(
        "user_name", coalesce("total_score", parse_error).alias(score_alias)
    )
