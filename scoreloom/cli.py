"""The command line. A command that fails ends with a non-zero exit status."""

import argparse
import datetime as dt
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scoreloom.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, date_literal
from scoreloom.functions.sums import finalize_sum_columns
from scoreloom.jobs import (
    corrections,
    incremental,
    ingest,
    retention,
    team_tables,
    warehouse,
)
from scoreloom.jobs.comparison import write_report_changes
from scoreloom.jobs.daily_reports import backfill_daily_reports
from scoreloom.jobs.reconciliation import write_reconciled_reports
from scoreloom.jobs.reports import Logs, write_team_report, write_user_report
from scoreloom.operators.event_time import DEFAULT_START_MS
from scoreloom.operators.parsing import LOG_LAYOUT, Layout
from scoreloom.plans import (
    analyses,
    live,
    names,
    parsing,
    predictions,
    scoring,
    stored_totals,
)
from scoreloom.session import build_session
from scoreloom.sources.publish import checked_output
from scoreloom.sources.store import Store
from scoreloom.sources.tables import load, read_table_stream
from scoreloom.sources.text import lines_from_list, read_lines_stream
from scoreloom.streaming import (
    lapses,
    logs,
    milestones,
    players,
    resends,
    robots,
    sessions,
    team_hours,
)
from scoreloom.streaming.job import LiveJob
from scoreloom.streaming.replay import backfill_history, replay

QUERIES = {
    name: function
    for module in (parsing, scoring, stored_totals, analyses, names, live, predictions)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

LIVE_JOBS = {
    "ingest": logs.LiveIngest,
    "user-totals": logs.LiveUserTotals,
    "team-minutes": logs.LiveTeamMinutes,
    "totals-after-backfill": players.LiveTotalsAfterBackfill,
    "leaderboard": players.LiveLeaderboard,
    "activity": players.LiveActivity,
    "repaired-totals": team_hours.LiveRepairedTotals,
    "final-totals": team_hours.LiveFinalTotals,
    "update-feed": team_hours.LiveUpdateFeed,
    "resend-filter": resends.LiveResendFilter,
    "sessions": sessions.LiveSessions,
    "lapses": lapses.LiveLapses,
    "milestones": milestones.LiveMilestones,
    "withhold-robots": robots.LiveRobotWithholding,
}

_UNITS_MS = {"ms": 1, "s": 1000, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}

Args = argparse.Namespace


def user_score(spark: SparkSession, args: Args) -> dict:
    """Write each user's total score as a text report."""
    return write_user_report(
        spark,
        _resolve_log_input(spark, args),
        args.output,
        Layout(args.sep, args.num_fields),
    ).counts


def team_score(spark: SparkSession, args: Args) -> dict:
    """Write each team's score per time window as a text report."""
    settings = (
        args.window,
        args.start,
        args.stop,
        Layout(args.sep, args.num_fields),
        args.trace,
    )
    return write_team_report(
        spark, _resolve_log_input(spark, args), args.output, *settings
    ).counts


def reconcile(spark: SparkSession, args: Args) -> dict:
    """Write both reports and the quarantine, and publish them only if they add up."""
    return (
        write_reconciled_reports(spark, _resolve_log_input(spark, args), args.output)
        .first()
        .asDict()
    )


def compare_reports(spark: SparkSession, args: Args) -> dict:
    """List the users whose total differs between two published user reports."""
    return dict(
        write_report_changes(spark, args.old, args.new, args.output)
        .groupBy("change_kind")
        .count()
        .collect()
    )


def daily_reports(spark: SparkSession, args: Args) -> dict:
    """Store the hourly team report of each unfinished day."""
    lines = load(spark, args.tables, "game_lines")
    days = backfill_daily_reports(
        Store(spark, args.store), lines, *args.days, rerun=args.rerun
    )
    return {"reported_days": list(map(str, days))}


def load_events(spark: SparkSession, args: Args) -> dict:
    """Load daily batches into the event table and the quarantine."""
    return {
        "parse_errors": ingest.ingest(
            Store(spark, args.store), _load_batch_lines(spark, args)
        )
    }


def load_good_files(spark: SparkSession, args: Args) -> dict:
    """Load daily batches, but hold back files with too many invalid lines."""
    verdicts = ingest.ingest_good_files(
        Store(spark, args.store), _load_batch_lines(spark, args), args.max_invalid_share
    )
    return {"held_files": verdicts.filter(~col("accepted")).count()}


def replay_quarantine(spark: SparkSession, args: Args) -> None:
    """Recover quarantined lines that fit the layout of another feed."""
    ingest.replay_quarantine(
        Store(spark, args.store), load(spark, args.tables, "feed_layouts")
    )


def merge_user_totals(spark: SparkSession, args: Args) -> dict:
    """Add new daily batches to the all-time user totals."""
    errors = incremental.merge_user_totals(
        Store(spark, args.store), _load_batch_lines(spark, args)
    )
    return {"parse_errors": {str(batch): count for batch, count in errors.items()}}


def merge_hourly_totals(spark: SparkSession, args: Args) -> dict:
    """Add new daily batches to the hourly team totals, and log each revision."""
    errors = incremental.merge_hourly_totals(
        Store(spark, args.store), _load_batch_lines(spark, args)
    )
    return {"parse_errors": {str(batch): count for batch, count in errors.items()}}


def load_warehouse(spark: SparkSession, args: Args) -> dict:
    """Load new daily batches into user, team and event tables linked by ids."""
    errors = warehouse.load_batches(
        Store(spark, args.store), _load_batch_lines(spark, args)
    )
    return {"parse_errors": {str(batch): count for batch, count in errors.items()}}


def add_events(spark: SparkSession, args: Args) -> dict:
    """Append a delivery of live events, once, to the table that `expire-events` keeps bounded."""
    events = load(spark, args.tables, "game_events")
    return {
        "added": retention.add_events(
            Store(spark, args.store), events, args.delivery_id
        )
    }


def expire_events(spark: SparkSession, args: Args) -> dict:
    """Fold events past their retention into daily sums, and list the files that may be deleted."""
    return asdict(
        retention.expire_events(Store(spark, args.store), args.as_of, args.keep_days)
    )


def load_totals(spark: SparkSession, args: Args) -> None:
    """Store the live events, user balances and team totals that bonuses and purges then change."""
    store = Store(spark, args.store)
    events = load(spark, args.tables, "game_events")
    corrections.load_user_balances(store, events)
    corrections.load_team_totals(store, events)


def merge_bonuses(spark: SparkSession, args: Args) -> dict:
    """Add a delivery of bonuses and penalties to the user balances, once."""
    bonuses = load(spark, args.tables, "bonus_scores")
    return {
        "merged": corrections.merge_bonuses(
            Store(spark, args.store), bonuses, args.delivery_id
        )
    }


def purge_robots(spark: SparkSession, args: Args) -> dict:
    """Delete the stored events of confirmed robots, and correct the team totals."""
    losses = corrections.purge_robots(
        Store(spark, args.store), load(spark, args.tables, "player_reviews")
    )
    return {"corrected_teams": losses.count()}


def rollup(spark: SparkSession, args: Args) -> None:
    """Store team totals per minute, hour and day."""
    team_tables.store_rollup(
        Store(spark, args.store), load(spark, args.tables, "game_events")
    )


def flag_outliers(spark: SparkSession, args: Args) -> None:
    """Store each hour's outlying users, and the team totals without them."""
    team_tables.store_fair_totals(
        Store(spark, args.store), load(spark, args.tables, "game_events")
    )


def feed_totals(spark: SparkSession, args: Args) -> None:
    """Store hourly team totals over the main logs and all other feeds."""
    sources = (
        load(spark, args.tables, name)
        for name in ("game_lines", "feed_lines", "feed_layouts")
    )
    team_tables.store_feed_totals(Store(spark, args.store), *sources)


def stream(spark: SparkSession, args: Args) -> dict:
    """Start or resume a live job on the files that arrive in its inboxes."""
    job = _build_live_job(spark, args)
    if len(args.inbox) != len(job.inputs):
        raise ValueError(
            f"{args.job} needs one inbox for each of: {', '.join(job.inputs)}"
        )
    if args.text and job.inputs != ("game_lines",):
        raise ValueError(f"{args.job} reads typed events, not text")
    streams = [
        (
            read_lines_stream(spark, inbox, args.max_files)
            if args.text
            else read_table_stream(spark, inbox, name, args.max_files)
        )
        for name, inbox in zip(job.inputs, args.inbox)
    ]
    job.start(*streams, every=args.every).awaitTermination()
    if args.finish:
        job.finish()
    return job.store.progress


def replay_stream(spark: SparkSession, args: Args) -> dict:
    """Run a live job over the archived tables, into a new store."""
    job = _build_live_job(spark, args)
    if args.inbox:
        backfill_history(job, args.tables, args.inbox, args.batches)
    else:
        replay(job, args.tables, args.batches)
    return job.store.progress


def query(spark: SparkSession, args: Args) -> None:
    """Run a ready-made query."""
    _write_or_show(
        QUERIES[args.name](spark, args.tables, **dict(args.set)), args.output
    )


def export(spark: SparkSession, args: Args) -> dict | None:
    """Read the current rows of a stored table, or describe the store if no table is named."""
    store = Store(spark, args.store)
    if args.table is None:
        return {
            "tables": list(store.tables),
            "progress": store.progress,
            "unused_paths": store.unused_paths(),
        }
    if args.table not in store.tables:
        raise ValueError(
            f"{args.store} has no table {args.table}, only: {', '.join(store.tables)}"
        )
    return _write_or_show(
        finalize_sum_columns(store.read(store.tables[args.table])), args.output
    )


def compact(spark: SparkSession, args: Args) -> None:
    """Rewrite each stored partition that many commits have added to as a single folder."""
    with Store(spark, args.store).commit() as commit:
        for table in commit.tables.values():
            commit.compact(table)


def _resolve_log_input(spark: SparkSession, args: Args) -> Logs:
    return args.input or lines_from_list(spark, args.line)


def _load_batch_lines(spark: SparkSession, args: Args) -> DataFrame:
    return load(spark, args.tables, "game_lines").filter(
        col("batch_date").between(*map(date_literal, args.days))
    )


def _build_live_job(spark: SparkSession, args: Args) -> LiveJob:
    job = LIVE_JOBS[args.job](spark, args.store, **dict(args.set))
    if isinstance(job, players.LiveTotalsAfterBackfill) and args.tables:
        job.backfill(load(spark, args.tables, "game_lines"))
    return job


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=60)


def duration(text: str) -> int:
    """Milliseconds in a positive length of time such as `90s`, `1m` or `1h`."""
    match = re.fullmatch(rf"([1-9][0-9]*)({'|'.join(_UNITS_MS)})", text)
    if not match:
        raise ValueError(text)
    return int(match[1]) * _UNITS_MS[match[2]]


def instant(text: str) -> int:
    """Epoch milliseconds, given as such or as an ISO date or time, which is UTC unless it names a zone."""
    if re.fullmatch(r"-?[0-9]+", text):
        return int(text)
    moment = dt.datetime.fromisoformat(text)
    since_epoch = moment.replace(
        tzinfo=moment.tzinfo or dt.UTC
    ) - dt.datetime.fromtimestamp(0, dt.UTC)
    return since_epoch // dt.timedelta(milliseconds=1)


def day_range(text: str) -> tuple[dt.date, dt.date]:
    """The first and the last day of `DAY` or `FIRST..LAST`."""
    first, dots, last = text.partition("..")
    return dt.date.fromisoformat(first), dt.date.fromisoformat(last if dots else first)


def setting(text: str) -> tuple[str, int | dt.date | str]:
    """The two sides of `NAME=VALUE`; a whole number or an ISO date is converted."""
    name, value = text.split("=", 1)
    for convert in (int, dt.date.fromisoformat):
        with suppress(ValueError):
            return name, convert(value)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoreloom", description="Score the events of an online team game."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_sets: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for add_options in option_sets:
            add_options(sub)
        return sub

    command(user_score, _report_options, _layout_options)
    sub = command(team_score, _report_options, _layout_options)
    sub.add_argument(
        "--window",
        type=duration,
        default="1m",
        help="window length, such as 1h (default: 1m)",
    )
    sub.add_argument(
        "--start",
        type=instant,
        default=DEFAULT_START_MS,
        help="exclusive; epoch ms or ISO time",
    )
    sub.add_argument("--stop", type=instant, help="exclusive; epoch ms or ISO time")
    sub.add_argument(
        "--trace", action="store_true", help="also write every element at each stage"
    )
    command(reconcile, _report_options)
    sub = command(compare_reports)
    for side in ("old", "new"):
        sub.add_argument(side, help=f"the text files or folder of the {side} report")
    sub.add_argument(
        "--output",
        type=checked_output,
        required=True,
        help="a folder that does not exist yet",
    )

    in_batches = (_tables_option, _store_option, _days_option)
    command(daily_reports, *in_batches).add_argument(
        "--rerun", action="store_true", help="replace finished days too"
    )
    command(load_events, *in_batches)
    sub = command(load_good_files, *in_batches)
    sub.add_argument(
        "--max-invalid-share",
        type=Fraction,
        default=ingest.MAX_INVALID_SHARE,
        help="default: 1/10",
    )
    command(merge_user_totals, *in_batches)
    command(merge_hourly_totals, *in_batches)
    command(load_warehouse, *in_batches)
    for run in (
        replay_quarantine,
        rollup,
        flag_outliers,
        feed_totals,
        load_totals,
        purge_robots,
    ):
        command(run, _tables_option, _store_option)
    for run in (merge_bonuses, add_events):
        sub = command(run, _tables_option, _store_option)
        sub.add_argument(
            "--delivery-id", required=True, help="a delivery with a known id is skipped"
        )
    sub = command(expire_events, _store_option)
    sub.add_argument(
        "--as-of", type=dt.date.fromisoformat, required=True, help="the date of the run"
    )
    sub.add_argument(
        "--keep-days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="default: %(default)s",
    )

    sub = command(stream, _live_job_options, _store_option)
    sub.add_argument(
        "--inbox", nargs="+", required=True, help="one folder per input of the job"
    )
    sub.add_argument(
        "--text",
        action="store_true",
        help="log lines arrive as text files instead of Parquet",
    )
    sub.add_argument(
        "--every",
        help="time between micro-batches, such as '1 minute'; without it, catch up and stop",
    )
    sub.add_argument("--max-files", type=int, help="most files per micro-batch")
    sub.add_argument(
        "--finish",
        action="store_true",
        help="no more input will come: release waiting rows",
    )
    sub.add_argument(
        "--tables", help="folder of input tables, for a job that starts from a backfill"
    )
    sub = command(replay_stream, _live_job_options, _tables_option, _store_option)
    sub.add_argument(
        "--batches",
        type=int,
        help="number of micro-batches (default: by size, and at least three)",
    )
    sub.add_argument(
        "--inbox",
        nargs="+",
        help="deliver into these new folders, so that `stream` can go on from them",
    )

    sub = command(query, _set_option, _tables_option, _parquet_option)
    sub.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    command(export, _store_option, _parquet_option).add_argument("table", nargs="?")
    command(compact, _store_option)
    return parser


def _report_options(sub: argparse.ArgumentParser) -> None:
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", nargs="+", help="log files, folders or globs")
    source.add_argument(
        "--line", action="append", help="a literal log line; may be repeated"
    )
    sub.add_argument(
        "--output",
        type=checked_output,
        required=True,
        help="a folder that does not exist yet",
    )


def _layout_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--sep",
        default=LOG_LAYOUT.sep,
        help="literal field separator (default: %(default)s)",
    )
    sub.add_argument(
        "--num-fields",
        type=int,
        default=LOG_LAYOUT.num_fields,
        help="default: %(default)s",
    )


def _live_job_options(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("job", choices=LIVE_JOBS)
    _set_option(sub)


def _set_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--set",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter",
    )


def _tables_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument("--tables", required=True, help="folder of input tables")


def _store_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--store",
        type=checked_output,
        required=True,
        help="folder of the stored tables",
    )


def _days_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--days",
        type=day_range,
        default=(dt.date.min, dt.date.max),
        help="DAY or FIRST..LAST",
    )


def _parquet_option(sub: argparse.ArgumentParser) -> None:
    sub.add_argument(
        "--output",
        type=checked_output,
        help="new Parquet folder; without it, the first rows are shown",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its summary, if it has one, as a line of JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    summary = args.run(SparkSession.getActiveSession() or build_session(), args)
    if summary is not None:
        print(json.dumps(summary))
