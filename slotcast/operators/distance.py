"""Travel distance from a patient's home to the clinic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.geo import METRES_PER_MILE, geodesic_metres
from slotcast.functions.names import strip_zip_extension
from slotcast.functions.numbers import flag
from slotcast.functions.predicates import all_not_null
from slotcast.operators.joins import lookup_join
from slotcast.sources.folders import materialize

_ROUTE_COLUMNS = (
    "patient_longitude",
    "patient_latitude",
    "department_longitude",
    "department_latitude",
)


def with_patient_coordinates(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the centroid of the patient's ZIP code; null if the code is unknown."""
    zip_lookup = centroids.select(
        "zipcode",
        F.col("lng").alias("patient_longitude"),
        F.col("lat").alias("patient_latitude"),
    )
    with_zipcode = df.withColumn("zipcode", strip_zip_extension("patient_zip"))
    return lookup_join(with_zipcode, zip_lookup, ["zipcode"]).drop("zipcode")


def with_travel_distance(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``distance_miles``, imputing nulls with the mean and setting ``distance_imputed`` to 1.

    The mean is over rows, not patients. Distance is computed once per distinct route from a ZIP
    code to a site.
    """
    geocoded = with_patient_coordinates(df, centroids)
    miles = geodesic_metres(*map(F.col, _ROUTE_COLUMNS)) / METRES_PER_MILE
    route_counts = (
        geocoded.filter(all_not_null(_ROUTE_COLUMNS))
        .groupBy(*_ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"))
    )
    route_distances = materialize(route_counts.withColumn("distance_miles", miles))
    routes = route_distances.filter(F.isnotnull("distance_miles"))
    mean_miles = routes.agg(
        F.sum(F.col("distance_miles") * F.col("trips")) / F.sum("trips")
    ).first()[0]
    return lookup_join(geocoded, routes.drop("trips"), _ROUTE_COLUMNS).withColumns(
        {
            "distance_miles": F.coalesce("distance_miles", F.lit(mean_miles)),
            "distance_imputed": flag(F.isnull("distance_miles")),
        }
    )
