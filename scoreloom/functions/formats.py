"""Text formats for reports and traces."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_extract

# Downstream consumers depend on these line formats. Placeholders are column names.
USER_REPORT = "user: {user_name}, total_score: {total_score}"
TEAM_REPORT = "start: {window_start_ms}, team: {team_name}, total_score: {total_score}"
EVENT = "{{User:{user_name} Team:{team_name} Score:{score} Timestamp:{timestamp_ms}}}"
EVENT_TRACES = {"parsed": EVENT, "timestamped": "ts--- " + EVENT, "windowed": EVENT}
TOTAL_TRACES = {
    "summed": "teamscore++++ ({team_name},{total_score})",
    "formatted": "formatted==== " + TEAM_REPORT,
}

_NAME_COLUMNS = ("user_name", "team_name")


def render_template(template: str) -> Column:
    """Render a template, replacing each placeholder with the value of the named column."""
    parts = []
    for literal_text, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)


def parse_report_line(template: str, line: Column) -> list[Column]:
    """Parse a report line into typed columns. This is the inverse of `render_template`."""
    pattern, columns = "", []
    for literal_text, column, _, _ in Formatter().parse(template):
        pattern += re.escape(literal_text)
        if column:
            pattern += "(.*)" if column in _NAME_COLUMNS else "(-?[0-9]+)"
            columns.append(column)
    return [
        regexp_extract(line, rf"(?s)\A{pattern}\z", group_index)
        .try_cast("string" if column in _NAME_COLUMNS else "bigint")
        .alias(column)
        for group_index, column in enumerate(columns, start=1)
    ]
