"""Parse incoming batches, join the catalogue and upsert rows into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.models.bias import ITEM, BiasModel
from stargauge.operators.joins import enrich_with_catalogue
from stargauge.plans import deliveries
from stargauge.plans.loading import load_facts
from stargauge.sources import delimited
from stargauge.sources.dataset import Dataset
from stargauge.sources.scratch import new_scratch_path
from stargauge.sources.snapshots import write_table


def cast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming catalogue lines, returning each ID as text and as a number (null if invalid)."""
    parsed = delimited.parse_item_lines(Dataset(spark, data_dir).item_lines)
    return parsed.select("id_text", "item_id", "title", "genres")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user, item and rating of each valid row, pruning other columns from the scan."""
    return Dataset(spark, data_dir).ratings.select("user_id", "item_id", "rating")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all historical ratings, including invalid rows, with the item's title and genre string."""
    data = Dataset(spark, data_dir)
    return enrich_with_catalogue(data.raw_ratings, data.catalogue)


def build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by parsing incoming rating lines and joining the incoming catalogue."""
    data = Dataset(spark, data_dir)
    input_paths = data.location("rating_lines"), data.location("movie_lines")
    return load_facts(spark, *input_paths, new_scratch_path(spark, "facts"))["facts"]


def merge_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming ratings and return the latest per user-item pair with its merge action."""
    data = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "ratings")
    deliveries.store_ratings(data.ratings, table_path)
    return deliveries.merge_into_ratings(_delivered_ratings(data), table_path)


def merge_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming items and return the catalogue with each row's merge action."""
    data = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "catalogue")
    write_table(data.catalogue, table_path)
    incoming_items = delimited.get_latest_items(
        delimited.parse_item_lines(data.item_lines)
    )
    return deliveries.merge_into_catalogue(incoming_items, table_path)


def refresh_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's saved effect before and after upserting the incoming ratings."""

    def select_item_effects(model: BiasModel, suffix: str) -> DataFrame:
        items = model.effects[ITEM].select("item_id", "n", "b_i")
        return items.toDF("item_id", f"n_{suffix}", f"b_i_{suffix}")

    data = Dataset(spark, data_dir)
    store = deliveries.ItemModelStore(spark, new_scratch_path(spark, "item-model"))
    store.create(data.ratings)
    before = select_item_effects(store.model(), "before")
    store.apply(_delivered_ratings(data))
    after = select_item_effects(store.model(), "after")
    return before.join(after, "item_id", "right").fillna(0, ["n_before"])


def _delivered_ratings(data: Dataset) -> DataFrame:
    return delimited.get_accepted_ratings(
        delimited.parse_rating_lines(data.rating_lines)
    )
