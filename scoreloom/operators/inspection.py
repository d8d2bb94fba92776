"""Debugging helpers for the team job: an input preview and a per-stage trace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from scoreloom.functions.clock import MINUTE_MS
from scoreloom.functions.formats import EVENT_TRACES, TOTAL_TRACES, render_template
from scoreloom.operators.event_time import DEFAULT_START_MS, is_in_time_range
from scoreloom.operators.totals import team_window_totals
from scoreloom.sources.scratch import materialize
from scoreloom.sources.tables import EVENT_COLUMNS


def preview(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` arbitrary events that the team job would score. The scan stops at the limit."""
    return events.filter(is_in_time_range()).select(*EVENT_COLUMNS).limit(limit)


def trace_team_score(
    events: DataFrame,
    window_ms: int = MINUTE_MS,
    start_ms: int = DEFAULT_START_MS,
    stop_ms: int | None = None,
) -> DataFrame:
    """Run the team job and return its `trace`. `events` is materialized to avoid recomputation."""
    events = materialize(events.select(*EVENT_COLUMNS))
    in_time_range = is_in_time_range(start_ms, stop_ms)
    return trace(
        events,
        in_time_range,
        team_window_totals(events.filter(in_time_range), window_ms),
    )


def trace(events: DataFrame, in_time_range: Column, totals: DataFrame) -> DataFrame:
    """Return `(stage, line)` for every record at each stage: parsed, timestamped, windowed, summed, formatted.

    `totals` must be aggregated from the events that satisfy `in_time_range`.
    """

    def render_stages(df: DataFrame, templates: dict[str, str]) -> DataFrame:
        lines = (
            struct(lit(stage).alias("stage"), render_template(text).alias("line"))
            for stage, text in templates.items()
        )
        return df.select("*", inline(array(*lines)))

    event_traces = render_stages(events.select(*EVENT_COLUMNS), EVENT_TRACES).filter(
        (col("stage") == "parsed") | in_time_range
    )
    return event_traces.select("stage", "line").unionByName(
        render_stages(totals, TOTAL_TRACES).select("stage", "line")
    )
