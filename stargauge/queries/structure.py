"""Queries for connectivity, similarity and latent structure in the user-item rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from stargauge.models.bias import ITEM_USER_MODEL, BiasModel
from stargauge.models.factorization import ResidualMatrix, taste_groups
from stargauge.models.joint import joint_effects
from stargauge.operators import graph
from stargauge.operators.associations import mine_association_rules
from stargauge.operators.audiences import find_similar_audiences
from stargauge.operators.similarity import item_similarities, most_similar
from stargauge.operators.spectral import compute_principal_components
from stargauge.sources.dataset import Dataset
from stargauge.sources.scratch import materialize


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit the regularized item and user effects to a tolerance of 0.001 stars."""
    return joint_effects(Dataset(spark, data_dir).ratings)


def dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating graph's 5-core, where every user and item has a degree of at least five."""
    return graph.core(Dataset(spark, data_dir).ratings)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components. Effects are not comparable across them."""
    return graph.components(Dataset(spark, data_dir).ratings)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten most similar items by cosine similarity of rating residuals."""
    return most_similar(
        item_similarities(_compute_residual_cells(Dataset(spark, data_dir)))
    )


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs rated by mostly the same users, such as a film and its sequel."""
    return find_similar_audiences(Dataset(spark, data_dir).ratings)


def liking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between items that users rated four stars or higher."""
    return mine_association_rules(Dataset(spark, data_dir).ratings.where("rating >= 4"))


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item loadings on the top ten principal components of the user-item residuals."""
    return compute_principal_components(
        _compute_residual_cells(Dataset(spark, data_dir))
    )


def item_taste_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items by latent factors into eight groups that tend to appeal to the same users."""
    return taste_groups(ResidualMatrix(Dataset(spark, data_dir).ratings).factorize())


def _compute_residual_cells(data: Dataset) -> DataFrame:
    return materialize(
        BiasModel.fit(data.ratings, ITEM_USER_MODEL).pair_residuals(data.ratings)
    )
