"""Command-line interface. See ``python -m stargauge <command> --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stargauge.plans import analysis, loading, preparation, promotion, training
from stargauge.plans.report import write_report_from_files, write_report
from stargauge.queries.index import all_queries
from stargauge.session import build_session
from stargauge.sources import delimited
from stargauge.sources.dataset import Dataset, feed_events
from stargauge.sources.scratch import materialize
from stargauge.sources.snapshots import write_table
from stargauge.streaming.services import SERVICES

MAX_DISPLAY_ROWS = 20

OPTIONS = {
    "ratings": "rating files: a text file, a folder or glob of them, or a .parquet table of lines; "
    "with --archives, the name of the member",
    "catalogue": "catalogue files, in the same forms as the rating files",
    "archives": "zipped exports: a zip file, a folder of them, or a .parquet table of them",
    "data": "a folder of Parquet tables, such as ratings.parquet and movies.parquet; "
    "for report and train, also the output of prepare",
    "model": "the location of the saved model, or of the models that retrain keeps",
    "name": "the query to run; the command 'queries' lists them",
    "service": f"the streaming job: {', '.join(SERVICES)}",
    "interval": "keep running, with a batch this often, such as '1 minute'; else catch up and stop",
    "state_partitions": "the partitions of the job's state, fixed at its first start; by default "
    "spark.sql.shuffle.partitions",
    "output": "the location to write to",
}


def analyse(
    spark: SparkSession,
    output: str,
    ratings: str | None = None,
    catalogue: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Go from delimited files, or a zip of them, to model scores and the final validation error."""
    scores = analysis.analyse(
        spark, *_resolve_input_paths(ratings, catalogue, archives), output, archives
    )
    return scores.orderBy("rmse", ascending=False)


def pool(
    spark: SparkSession,
    archives: str,
    output: str,
    ratings: str | None = None,
    catalogue: str | None = None,
) -> DataFrame:
    """Analyse the zipped exports of many sites together, and list those that cannot be used."""
    members = _resolve_input_paths(ratings, catalogue, archives)
    scores = analysis.analyse_exports(spark, archives, output, *members)
    return scores.orderBy("rmse", ascending=False)


def prepare(
    spark: SparkSession,
    output: str,
    ratings: str | None = None,
    catalogue: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Turn delimited files, or a zip of them, into stored dev, validation, train and test sets."""
    input_paths = _resolve_input_paths(ratings, catalogue, archives)
    return preparation.prepare(spark, *input_paths, output, archives).sizes()


def unpack(
    spark: SparkSession,
    archives: str,
    output: str,
    ratings: str | None = None,
    catalogue: str | None = None,
) -> DataFrame:
    """Load a folder of zipped exports, and show the archives that had to be skipped."""
    members = _resolve_input_paths(ratings, catalogue, archives)
    return loading.load_exports(spark, archives, output, *members)["skipped"]


def report(
    spark: SparkSession,
    output: str,
    data: str | None = None,
    ratings: str | None = None,
    catalogue: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Write every table behind the report, from tables or from files, and show the leaderboard."""
    if data is None:
        tables = write_report_from_files(
            spark, *_resolve_input_paths(ratings, catalogue, archives), output, archives
        )
    else:
        tables = write_report(
            *_history(spark, data, ratings, catalogue, archives), output
        )
    return tables["leaderboard"].orderBy("step")


def train(
    spark: SparkSession,
    model: str,
    data: str | None = None,
    ratings: str | None = None,
    catalogue: str | None = None,
    archives: str | None = None,
) -> DataFrame:
    """Tune and save the full bias model, from tables or from files."""
    history, items = _history(spark, data, ratings, catalogue, archives)
    return training.train(
        history, items.select("item_id", "genres"), model
    ).coefficients()


def retrain(
    spark: SparkSession, data: str, ratings: str, catalogue: str, model: str
) -> DataFrame:
    """Retrain with delivered files, and serve the new model only if it does better on the feed."""
    dataset = Dataset(spark, data)
    recent_events = feed_events(dataset.feed)
    return promotion.retrain(
        dataset.ratings, dataset.genres, ratings, catalogue, recent_events, model
    )


def ranges(spark: SparkSession, data: str, model: str, output: str) -> DataFrame:
    """Save the full model with a 90% range for each prediction, and try the ranges on the feed."""
    dataset = Dataset(spark, data)
    tables = training.train_interval_model(
        dataset.ratings, dataset.genres, dataset.events, model, output
    )
    return tables["quality"]


def features(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write every rating with the mean and the effects that were known just before it."""
    return training.write_features(Dataset(spark, data).ratings, output)


def predict(spark: SparkSession, data: str, model: str, output: str) -> DataFrame:
    """Score the stored requests with a saved model."""
    dataset = Dataset(spark, data)
    return training.score_batch(dataset.requests, dataset.genres, model, output)


def query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a ready-made query and write its result."""
    return write_table(all_queries()[name](spark, data), output)


def stream(
    spark: SparkSession,
    service: str,
    data: str,
    output: str,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Start a streaming job, or resume it where it stopped."""
    job, source = SERVICES[service](Dataset(spark, data), output)
    job.start(source, interval, state_partitions).awaitTermination()
    return job.result()


COMMANDS = (
    analyse,
    pool,
    prepare,
    unpack,
    report,
    train,
    retrain,
    ranges,
    features,
    predict,
    query,
    stream,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function and an option per parameter after ``spark``."""
    choices = {"name": all_queries(), "service": SERVICES}
    parser = argparse.ArgumentParser(
        prog="stargauge", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for func in COMMANDS:
        subparser = subparsers.add_parser(
            func.__name__, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        _, *params = inspect.signature(func).parameters.values()
        for param in params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=int if param.annotation == int | None else str,
                required=param.default is param.empty,
                choices=choices.get(param.name),
                metavar=param.name.upper(),
                help=OPTIONS[param.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    if command := options.pop("run"):
        command(build_session(), **options).show(MAX_DISPLAY_ROWS, truncate=60)
    else:
        for name, query_func in all_queries().items():
            print(f"{name}: {query_func.__doc__}")


def _resolve_input_paths(
    ratings: str | None, catalogue: str | None, archives: str | None
) -> tuple[str, str]:
    if archives:
        return ratings or loading.RATINGS_MEMBER, catalogue or loading.CATALOGUE_MEMBER
    if not (ratings and catalogue):
        raise SystemExit(
            "Name the input files with --ratings and --catalogue, or --archives."
        )
    return ratings, catalogue


def _history(
    spark: SparkSession,
    data: str | None,
    ratings: str | None,
    catalogue: str | None,
    archives: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Load the valid ratings and the catalogue from the input selected by the CLI options."""
    if data is None:
        input_paths = _resolve_input_paths(ratings, catalogue, archives)
        rating_lines, item_lines = loading.read_delivery(spark, *input_paths, archives)
        return delimited.get_accepted_ratings(rating_lines), materialize(
            delimited.get_latest_items(item_lines)
        )
    if ratings or catalogue or archives:
        raise SystemExit("Give either --data or input files, not both.")
    if preparation.is_prepared(spark, data):
        return preparation.read_prepared(spark, data)
    dataset = Dataset(spark, data)
    return dataset.ratings, dataset.catalogue
