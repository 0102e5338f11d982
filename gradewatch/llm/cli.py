"""Apply one corpus operator to a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from gradewatch.llm import queries
from gradewatch.llm.staging import write_step
from gradewatch.session import build_session
from gradewatch.sources.files import list_folder

COMMANDS = {
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "language-model": queries.language_model_scores,
    "benchmark-overlap": queries.benchmark_overlap,
    "near-duplicates": queries.near_duplicate_components,
    "line-dedup": queries.deduplicated_lines,
    "fingerprints": queries.document_fingerprints,
    "token-counts": queries.word_piece_counts,
    "mix": queries.source_mixture,
}


def _build_parser() -> argparse.ArgumentParser:
    command_summaries = (
        f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
        for name, query in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m gradewatch.llm",
        description=__doc__,
        epilog="\n".join(["commands:", *command_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "command", choices=COMMANDS, metavar="command", help="one of those below"
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet and, if needed, labels and benchmark",
    )
    parser.add_argument("output", help="a path that does not exist yet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if list_folder(spark, args.output) is not None:
        raise SystemExit(f"gradewatch: {args.output} exists already")
    try:
        write_step(COMMANDS[args.command](spark, args.tables), args.output)
    except AnalysisException as error:
        raise SystemExit(f"gradewatch: {error}") from error
