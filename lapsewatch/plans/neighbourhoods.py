"""Program geolocation and neighbourhood features.

Most programs have no coordinates. Instead of calling a geocoder, these are imputed from the programs
that do (the *surveyed* ones), using the street centroid and falling back to the locality centroid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.status import INACTIVE
from lapsewatch.functions.text import clean_text
from lapsewatch.functions.values import in_open_range
from lapsewatch.operators.joins import LookupTable, lookup_join
from lapsewatch.operators.spatial import COORDINATE_COLUMNS, sum_within_radius
from lapsewatch.plans import programs
from lapsewatch.plans.programs import CODE
from lapsewatch.settings import FeatureSettings
from lapsewatch.storage.scratch import materialize

OWN, NOWHERE = "own", "none"

_DECIMAL_PATTERN = r" *([+-]?[0-9]+(?:\.[0-9]+)?) *"
# Join keys of each area whose centroid can replace missing coordinates, smallest area first.
_AREA_KEYS = {"street": ["localidad", "calle"], "locality": ["localidad"]}


def surveyed_position(coordinates: Column | str) -> Column:
    """Parse "latitude,longitude" into a `COORDINATE_COLUMNS` struct; null if malformed or out of range."""
    latitude, longitude = (
        regexp_extract(
            coordinates, rf"\A{_DECIMAL_PATTERN},{_DECIMAL_PATTERN}\z", group
        ).try_cast("double")
        for group in (1, 2)
    )
    position = struct(*map(Column.alias, (latitude, longitude), COORDINATE_COLUMNS))
    return when((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), position)


def geolocate_programs(export: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    """Return each program's first clean row with `COORDINATE_COLUMNS` and their source, `origen`."""
    columns = [
        "estado",
        "valor_ultima_cuota",
        "coordenadas",
        "localidad_venta",
        "direccion",
    ]
    street = trim(lower(substring_index("direccion", "#", 1)))
    locations = programs.first_row_per_program(
        programs.clean_export(export, ["fila", CODE, *columns]),
        "estado",
        "valor_ultima_cuota",
        surveyed_position("coordenadas").alias(OWN),
        nullif(clean_text("localidad_venta", stop_words), lit("")).alias("localidad"),
        nullif(street, lit("")).alias("calle"),
    )
    rows = materialized = materialize(locations)
    centroid = struct(*[avg(col(OWN)[axis]).alias(axis) for axis in COORDINATE_COLUMNS])
    for area, keys in _AREA_KEYS.items():
        centroids = (
            materialized.dropna(subset=[OWN, *keys])
            .groupBy(keys)
            .agg(centroid.alias(area))
        )
        rows = LookupTable(centroids, keys).join_to(rows, source=materialized)

    sources = [OWN, *_AREA_KEYS]
    source = coalesce(*[when(isnotnull(name), name) for name in sources], lit(NOWHERE))
    geolocated = rows.withColumns({"origen": source, "position": coalesce(*sources)})
    return geolocated.select(
        CODE, "estado", "valor_ultima_cuota", "origen", "position.*"
    )


def neighbourhood_features(
    export: DataFrame,
    stop_words: frozenset[str],
    radius_metres: float = 250,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Geolocate each program and aggregate the other surveyed programs within `radius_metres`.

    `vecinos` is the neighbour count, `tasa_bajas` their cancellation rate and `cuota_media` the
    mean of their valid last fees. The rate and mean are null when there are no values to aggregate.
    """
    fee = col("valor_ultima_cuota")
    has_valid_fee = in_open_range(fee, 0, settings.fee_limit)
    metrics = {
        "programs": lit(1),
        "cancelled": col("estado").eqNullSafe(INACTIVE).cast("int"),
        "fees": has_valid_fee.cast("int"),
        "fee_total": when(has_valid_fee, fee).otherwise(0.0),
    }
    rows = materialize(geolocate_programs(export, stop_words))
    is_surveyed = col("origen") == OWN
    radius_totals = sum_within_radius(
        rows,
        rows.filter(is_surveyed).withColumns(metrics),
        list(metrics),
        radius_metres,
    )
    neighbour_totals = {
        name: zeroifnull(name) - when(is_surveyed, own_value).otherwise(0)
        for name, own_value in metrics.items()
    }
    return lookup_join(rows, radius_totals, COORDINATE_COLUMNS).select(
        CODE,
        "origen",
        *COORDINATE_COLUMNS,
        neighbour_totals["programs"].alias("vecinos"),
        try_divide(neighbour_totals["cancelled"], neighbour_totals["programs"]).alias(
            "tasa_bajas"
        ),
        try_divide(neighbour_totals["fee_total"], neighbour_totals["fees"]).alias(
            "cuota_media"
        ),
    )
