"""Command-line interface: ``tickflow stream JOB`` and ``tickflow batch JOB``.

Each job's options are generated from its function signature, so the two stay in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from enum import Enum
from typing import Any, get_args

from tickflow.plans import feeds, learning, markets, replays, shocks, tables
from tickflow.session import build_session
from tickflow.sinks.notices import announced, webhook_channel
from tickflow.sources.schemas import CANDLE_TOPIC, TICKER_TOPIC
from tickflow.sources.topics import Topic
from tickflow.streaming import alerts, arrivals, boards, detection, ingest, windows
from tickflow.streaming.run import StreamRun
from tickflow.streaming.settings import StreamSettings

STREAM_JOBS = (
    ingest.ingest_upbit,
    ingest.ingest_binance,
    ingest.land_tickers,
    ingest.land_candles,
    ingest.deduplicate_ticks,
    detection.decide_spikes,
    detection.emit_spike_events,
    detection.publish_spike_topics,
    detection.compare_returns,
    detection.compare_raw_feeds,
    detection.digest_shocks,
    arrivals.publish_in_order,
    arrivals.announce_provisional_spikes,
    boards.track_minute_closes,
    boards.track_latest_quotes,
    windows.build_on_time_bars,
    windows.build_final_volume_bars,
    windows.detect_sliding_shocks,
    windows.find_busiest_markets,
    alerts.raise_alerts,
    alerts.match_exchange_spikes,
    alerts.watch_silent_markets,
)

BATCH_JOBS = tuple(
    job
    for module in (feeds, tables, shocks, markets, learning, replays)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
)

_DEFAULT_TOPICS = {"tickers": TICKER_TOPIC, "candles": CANDLE_TOPIC}


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.name not in ("spark", "run")
    ]


def _value_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a ``T`` or ``T | None`` annotation."""
    value_type = (get_args(annotation) or (annotation,))[0]
    if value_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if issubclass(value_type, Enum):
        return {
            "type": value_type,
            "metavar": "|".join(member.value for member in value_type),
        }
    return {"type": value_type}


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each parameter of a job or settings class."""
    fields = dataclasses.fields(target) if dataclasses.is_dataclass(target) else ()
    help_by_field = {field.name: field.metadata.get("help", "") for field in fields}
    for parameter in _get_cli_parameters(target):
        flag = "--" + parameter.name.replace("_", "-")
        help_text = help_by_field.get(parameter.name, "")
        if parameter.annotation is Topic:
            parser.add_argument(
                flag,
                required=True,
                help="kafka://host:port, or a Parquet file or folder",
            )
            parser.add_argument(
                f"{flag}-topic",
                default=_DEFAULT_TOPICS[parameter.name],
                help="(default: %(default)s)",
            )
        elif dataclasses.is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag,
                required=True,
                help=help_text,
                **_value_options(parameter.annotation),
            )
        else:
            default = (
                parameter.default.value
                if isinstance(parameter.default, Enum)
                else parameter.default
            )
            full_help = (
                help_text if default is None else f"{help_text} (default: {default})"
            )
            parser.add_argument(
                flag,
                default=parameter.default,
                help=full_help,
                **_value_options(parameter.annotation),
            )


def build_kwargs(target: Callable, options: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for a job or settings class from parsed options."""

    def resolve_value(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is Topic:
            return Topic(
                getattr(options, parameter.name),
                getattr(options, f"{parameter.name}_topic"),
            )
        if dataclasses.is_dataclass(parameter.annotation):
            return parameter.annotation(**build_kwargs(parameter.annotation, options))
        return getattr(options, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(target)
    }


def build_parser(
    batch_jobs: Sequence[Callable] = BATCH_JOBS,
    stream_jobs: Sequence[Callable] = STREAM_JOBS,
) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    common.add_argument(
        "--notify",
        metavar="URL",
        help="a chat webhook to tell whether the job succeeded",
    )
    streaming = argparse.ArgumentParser(add_help=False, parents=[common])
    _add_options(streaming, StreamSettings)
    batch = argparse.ArgumentParser(add_help=False, parents=[common])
    batch.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    batch.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many rows to print (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="tickflow", description="Price-shock detection on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="kind", required=True)
    for kind, summary, jobs, parent_parser in (
        ("stream", "run a streaming job", stream_jobs, streaming),
        ("batch", "run a job over a folder of tables", batch_jobs, batch),
    ):
        if not jobs:
            continue
        commands = subparsers.add_parser(kind, help=summary).add_subparsers(
            metavar="JOB", required=True
        )
        for job in jobs:
            doc = inspect.getdoc(job).replace("``", "")
            first_paragraph = doc.partition("\n\n")[0].replace("%", "%%")
            command = commands.add_parser(
                job.__name__,
                parents=[parent_parser],
                help=first_paragraph,
                description=doc,
            )
            command.set_defaults(job=job)
            _add_options(command, job)
    return parser


def _run(options: argparse.Namespace) -> None:
    spark = build_session(
        f"tickflow {options.job.__name__}",
        dict(pair.split("=", 1) for pair in options.conf),
    )
    job_kwargs = build_kwargs(options.job, options)
    if options.kind == "stream":
        options.job(
            StreamRun(spark, StreamSettings(**build_kwargs(StreamSettings, options))),
            **job_kwargs,
        )
    elif options.save:
        options.job(spark, **job_kwargs).write.parquet(options.save)
    else:
        options.job(spark, **job_kwargs).show(options.show, truncate=False)


def main(argv: Sequence[str] | None = None, **jobs: Sequence[Callable]) -> None:
    """Run the CLI. Pass ``batch_jobs`` or ``stream_jobs`` to override the default market-data jobs."""
    options = build_parser(**jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickflow").setLevel(logging.INFO)
    with announced(
        options.job.__name__,
        [webhook_channel(options.notify)] if options.notify else [],
    ):
        _run(options)
