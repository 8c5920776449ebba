"""Queries for stratified sampling, holdout splits and cold-start detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargauge.operators import sampling
from stargauge.operators.holdout import (
    TEST_SAMPLE_SPEC,
    UNSEEN_FLAGS,
    VALIDATION_SAMPLE_SPEC,
    Splits,
    flag_unscorable,
    is_cold,
)
from stargauge.operators.joins import enrich_with_catalogue, stack
from stargauge.sources.dataset import Dataset
from stargauge.sources.schemas import PAIR, RATING_COLUMNS
from stargauge.sources.scratch import new_scratch_path
from stargauge.sources.snapshots import Tables, write_tables

_CANDIDATE_COLUMNS = ("event_id", *PAIR, "rating")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a quartile band and flag an exact 10% sample per band as ``drawn``."""
    return sampling.stratified_sample(
        Dataset(spark, data_dir).ratings, VALIDATION_SAMPLE_SPEC
    )


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ratings into a stratified 20% ``sample`` and its ``complement``."""
    flagged_df = sampling.stratified_sample(
        Dataset(spark, data_dir).ratings, TEST_SAMPLE_SPEC
    )
    subsets = {
        "sample": flagged_df.where(F.col("drawn")),
        "complement": flagged_df.where(~F.col("drawn")),
    }
    return stack(subsets, "part").select("part", *RATING_COLUMNS)


def return_cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dev set: unsampled ratings plus sampled cold-start rows, flagged ``returned``."""
    return _dev_with_returned_flag(Splits(Dataset(spark, data_dir).ratings))


def holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``dev`` and ``validation`` tables and return their union. No rows are dropped."""
    data = Dataset(spark, data_dir)
    splits = Splits(data.ratings)
    validation_df = splits.validation.select(F.lit(False).alias("returned"), "*")
    subsets = {"dev": _dev_with_returned_flag(splits), "validation": validation_df}
    return stack(_write_enriched(subsets, data), "subset")


def holdout_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dev set's ``train`` and ``test`` tables and union them with ``dropped`` rows."""
    data = Dataset(spark, data_dir)
    splits = Splits(data.ratings)
    written_tables = _write_enriched({"train": splits.train, "test": splits.test}, data)
    return stack(
        {
            **written_tables,
            "dropped": enrich_with_catalogue(splits.dropped, data.catalogue),
        },
        "subset",
    )


def warm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows whose user, item and genre string each appear in the rating history."""
    return (
        _flag_unscorable_feed(spark, data_dir)
        .where(~is_cold())
        .select(*_CANDIDATE_COLUMNS, "genres")
    )


def cold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cold-start feed rows, flagging which keys are missing from the rating history."""
    cold_start_df = _flag_unscorable_feed(spark, data_dir).where(is_cold())
    return cold_start_df.select(*_CANDIDATE_COLUMNS, "genres", *UNSEEN_FLAGS.values())


def _flag_unscorable_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return flag_unscorable(
        data.feed.select(*_CANDIDATE_COLUMNS), data.ratings, data.genres
    )


def _dev_with_returned_flag(splits: Splits) -> DataFrame:
    return stack({False: splits.never_drawn, True: splits.returned}, "returned")


def _write_enriched(subsets: Tables, data: Dataset) -> Tables:
    enriched_tables = {
        name: enrich_with_catalogue(df, data.catalogue) for name, df in subsets.items()
    }
    return write_tables(enriched_tables, new_scratch_path(data.spark, "holdout"))
