"""Command-line interface. Run ``python -m kith``, or ``kith/__main__.py`` via ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from kith.errors import InputError
from kith.plans.detection import DetectionSettings, detect_communities
from kith.plans.stopping import StopRule
from kith.plans.text_job import TEXT_STOP_RULE, detect_from_text
from kith.queries import catalog
from kith.runtime.session import start_session
from kith.sources.edge_lists import EdgeListFormat, import_edges, read_lines
from kith.streaming.edge_tables import EdgeIngest, stream_lines


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kith").setLevel(logging.INFO)
    try:
        options.run(options)
    except (InputError, FileExistsError) as error:
        print(f"kith: {error}", file=sys.stderr)
        return 1
    return 0


def _run_detect(options: Namespace) -> None:
    """Find the communities of a text edge list; write every level and the reports as text."""
    result = detect_from_text(
        start_session(options.master),
        options.input,
        options.output,
        options.divider,
        options.min_advance,
        options.advance,
        strict=options.strict,
        settings=_build_settings(options),
    )
    print(result.summary.text(), end="")


def _run_levels(options: Namespace) -> None:
    """Find the communities of a Parquet edge table; save every level as tables, restartably."""
    spark = start_session(options.master)
    hierarchy = detect_communities(
        spark.read.parquet(options.input),
        options.output,
        _build_settings(options),
        labels=spark.read.parquet(options.labels) if options.labels else None,
        resume=options.resume,
    )
    if options.memberships:
        hierarchy.memberships().write.parquet(options.memberships)
    hierarchy.stats().show(len(hierarchy.levels))


def _run_load(options: Namespace) -> None:
    """Turn a text edge list into the Parquet tables 'edges' and 'quarantine'."""
    lines = read_lines(start_session(options.master), options.input)
    import_edges(lines, options.output, EdgeListFormat(options.divider), options.strict)


def _run_ingest(options: Namespace) -> None:
    """Merge the text edge files that arrive in a folder into a stored edge table."""
    spark = start_session(options.master)
    job = EdgeIngest(spark, options.output, EdgeListFormat(options.divider))
    job.start(stream_lines(spark, options.input), options.every).awaitTermination()
    if options.export:
        job.result().write.parquet(options.export)


def _run_query(options: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    query = catalog()[options.name]
    if options.folder:
        if "folder" not in inspect.signature(query).parameters:
            raise InputError(f"{options.name} saves nothing, so it takes no --folder")
        query = partial(query, folder=options.folder)
    result_df = query(start_session(options.master), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_queries(options: Namespace) -> None:
    """List the ready-made queries."""
    lines = [
        f"{name:32}{query.__doc__.splitlines()[0]}\n"
        for name, query in catalog().items()
    ]
    print("".join(lines).replace("``", ""), end="")


def _build_settings(options: Namespace) -> DetectionSettings:
    return DetectionSettings(
        StopRule(options.min_advance, options.advance),
        zero_totals_after_collapse=options.zero_totals,
        partitions=options.partitions,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kith", description="Community analytics on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *paths: str
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        command_parser.set_defaults(run=handler)
        for path in paths:
            command_parser.add_argument(path)
        return command_parser

    detect = add_command("detect", _run_detect, "input", "output")
    levels = add_command("levels", _run_levels, "input", "output")
    load = add_command("load", _run_load, "input", "output")
    ingest = add_command("ingest", _run_ingest, "input", "output")
    query = add_command("query", _run_query)
    add_command("queries", _list_queries)

    for subparser in (detect, load, ingest):
        subparser.add_argument(
            "--divider", default=r"\t", help="the pattern between two fields"
        )
    for subparser in (detect, load):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on the first bad line"
        )
    _add_detection_options(detect, TEXT_STOP_RULE)
    _add_detection_options(levels, StopRule())
    levels.add_argument(
        "--labels", help="a Parquet table 'vid, community' to start from"
    )
    levels.add_argument(
        "--resume", action="store_true", help="go on from the saved levels"
    )
    levels.add_argument(
        "--memberships", help="where to write the labels of each input vertex"
    )
    mode_group = ingest.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    mode_group.add_argument(
        "--export", help="where to write the merged edges once caught up"
    )
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write all rows here as Parquet instead of showing a few"
    )
    query.add_argument(
        "--folder", help="keep here what the query saves: tables, models, state"
    )
    return parser


def _add_detection_options(parser: ArgumentParser, stop_rule: StopRule) -> None:
    parser.add_argument(
        "--min-advance",
        type=int,
        default=stop_rule.min_advance,
        help="a pair of cycles stalls unless its moves fall by more than this",
    )
    parser.add_argument(
        "--advance", type=int, default=stop_rule.advance, help="stalls to tolerate"
    )
    parser.add_argument(
        "--partitions", type=int, help="fix the number of edge partitions"
    )
    parser.add_argument(
        "--zero-totals",
        action="store_true",
        help="ignore community totals in the first cycle after each collapse",
    )
