"""DataFrame transformations that stay parallel under key skew."""

from pyspark import cloudpickle

from stargauge.operators import (
    dealing,
    parcels,
    residuals,
)

# Pickle task code by value so executors do not need this package installed.
for _module in (
    dealing,
    parcels,
    residuals,
):
    cloudpickle.register_pickle_by_value(_module)
