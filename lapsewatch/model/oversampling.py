"""Balance the classes by adding synthetic rows instead of discarding real ones.

Implements SMOTE (Chawla, Bowyer, Hall and Kegelmeyer, JAIR 2002): each synthetic row is a random
interpolation between a minority-class training row and one of its nearest neighbours in that class.
`oversample` works on z-scores, including for categorical features. `oversample_minority_class`
implements SMOTE-NC, the paper's variant for mixed data, which preserves valid category values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    get,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from lapsewatch.functions.values import fill_missing_category, nan_as_null
from lapsewatch.model.encoding import OrdinalCodes, Scaling, get_categorical_features
from lapsewatch.model.splitting import (
    TRAIN,
    ClassBalanceError,
    ClassSizes,
    labelled,
    with_stratified_split,
)
from lapsewatch.operators.joins import LookupTable
from lapsewatch.operators.neighbours import nearest_neighbours
from lapsewatch.operators.ordered import OrderedGroups, sum_before
from lapsewatch.operators.reshape import unpivot_columns
from lapsewatch.operators.sampling import random_draw, random_fraction
from lapsewatch.schemas import require_columns
from lapsewatch.settings import ModelSettings
from lapsewatch.storage.scratch import materialize

SYNTHETIC = "synthetic"

# Minimum frequency for a value to be one-hot encoded, which caps each feature at 50 dimensions.
_MIN_CATEGORY_SHARE = 0.02
# Makes the distance between two one-hot values equal one standard deviation of a numeric feature.
_ONE_HOT_SCALE = 0.5**0.5


def oversample(
    features: DataFrame,
    settings: ModelSettings = ModelSettings(),
    num_neighbours: int = 5,
) -> DataFrame:
    """Standardize the labelled rows and add synthetic rows to balance the training set.

    A stratified test set is held out first and is not used to fit the scaling or to generate
    synthetic rows. Missing values are imputed with 0, the training mean.

    Returns:
        `fila`, `label`, `split` and the features. Synthetic rows have a null `fila` and a 1-based
        `numero`, and are interpolated by the fraction `paso` from row `origen` to row `vecino`.

    Raises:
        ClassBalanceError: A class has fewer than `num_neighbours` + 1 training rows.
    """
    feature_cols = settings.features
    require_columns(features, ["fila", "estado", *feature_cols], "the feature table")
    encoded = OrdinalCodes.fit(
        features, get_categorical_features(features, feature_cols)
    ).encode(features)
    df = with_stratified_split(labelled(encoded), ["fila"], settings)
    training = df.filter(col("split") == TRAIN)
    sizes = _class_sizes(training, num_neighbours)

    scaled = (
        Scaling.fit(training, feature_cols)
        .rounded(12)
        .scale(df)
        .fillna(0.0, feature_cols)
    )
    original = materialize(scaled.select("fila", "label", "split", *feature_cols))
    minority_label = sizes.index(min(sizes))
    minority = original.filter(
        (col("split") == TRAIN) & (col("label") == minority_label)
    )
    num_samples = max(sizes) - min(sizes)
    synthetic = generate_synthetic_rows(
        minority, feature_cols, num_samples, num_neighbours, settings.balance_seed
    )
    synthetic = synthetic.withColumns(
        {"label": lit(minority_label), "split": lit(SYNTHETIC)}
    )
    return original.unionByName(synthetic, allowMissingColumns=True).select(
        "fila", "numero", "label", "split", "origen", "vecino", "paso", *feature_cols
    )


def oversample_minority_class(
    training: DataFrame,
    row_key: Sequence[str],
    settings: ModelSettings = ModelSettings(),
    num_neighbours: int = 5,
) -> DataFrame:
    """Balance labelled feature rows by adding synthetic minority-class rows with SMOTE-NC.

    Numeric features are interpolated between a source row and one of its nearest neighbours; if
    either value is missing, the source value is kept. Categorical features take the mode of all the
    source row's neighbours, with ties broken by the nearest neighbour.

    Returns:
        `row_key`, `numero`, `label` and the features, with numeric features cast to double.
        `numero` is 0 for input rows and counts from 1 for synthetic rows, which inherit the key of
        their source row.

    Raises:
        ClassBalanceError: A class has fewer than `num_neighbours` + 1 rows.
    """
    sizes = _class_sizes(training, num_neighbours)
    feature_cols = settings.features
    categorical_cols = get_categorical_features(training, feature_cols)
    numeric_cols = [name for name in feature_cols if name not in categorical_cols]
    original = training.select(
        *row_key, lit(0).cast("bigint").alias("numero"), "label", *feature_cols
    )
    original = original.withColumns(
        {name: nan_as_null(col(name).cast("double")) for name in numeric_cols}
    )
    minority = original.filter(col("label") == sizes.index(min(sizes)))
    with_ids = materialize(
        minority.withColumn("id", random_draw(row_key, settings.balance_seed))
    )

    points = materialize(
        with_ids.select("id", _feature_vector(with_ids, categorical_cols, numeric_cols))
    )
    pairs = _sample_neighbour_pairs(
        points, max(sizes) - min(sizes), num_neighbours, settings.balance_seed
    )
    lookup_ids = posexplode(concat(array("origen", "vecino"), "neighbours")).alias(
        "place", "id"
    )
    row_lookup = LookupTable(
        with_ids.select("id", struct(*original.columns).alias("row")), ["id"]
    )
    joined = row_lookup.join_to(
        materialize(pairs.select("numero", "paso", lookup_ids)), "inner"
    )
    sorted_rows = sort_array(collect_list(struct("place", "row")))["row"]
    neighbourhoods = joined.groupBy("numero", "paso").agg(sorted_rows.alias("rows"))

    start = col("rows")[0]
    end = col("rows")[1]
    neighbours = F.slice("rows", 3, num_neighbours)
    synthetic_exprs = {name: start[name] for name in (*row_key, "label")}
    synthetic_exprs |= {
        name: _array_mode(neighbours[name]) for name in categorical_cols
    }
    for name in numeric_cols:
        synthetic_exprs[name] = start[name] + zeroifnull(
            col("paso") * (end[name] - start[name])
        )
    return original.union(
        neighbourhoods.withColumns(synthetic_exprs).select(original.columns)
    )


def generate_synthetic_rows(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_samples: int,
    num_neighbours: int,
    seed: int,
) -> DataFrame:
    """Interpolate `num_samples` new rows between neighbouring rows of a materialized DataFrame.

    The result has `numero`, `origen`, `vecino`, `paso` and the `feature_cols`.
    """
    points = df.select(col("fila").alias("id"), array(*feature_cols).alias("vector"))
    pairs = _sample_neighbour_pairs(points, num_samples, num_neighbours, seed).drop(
        "neighbours"
    )
    neighbour_lookup = LookupTable(
        points.toDF("vecino", "end"), ["vecino"], stored=True
    )
    start = col("start")
    end = col("end")
    step = col("paso")
    interpolated = [
        (start[i] + step * (end[i] - start[i])).alias(name)
        for i, name in enumerate(feature_cols)
    ]
    return neighbour_lookup.join_to(materialize(pairs), "inner").select(
        "numero", "origen", "vecino", "paso", *interpolated
    )


def _class_sizes(training: DataFrame, num_neighbours: int) -> ClassSizes:
    if min(sizes := ClassSizes.of(training)) <= num_neighbours:
        raise ClassBalanceError(
            f"oversampling needs {num_neighbours + 1} training rows of each class, but has "
            f"{sizes.active} active and {sizes.inactive} inactive ones"
        )
    return sizes


def _sample_neighbour_pairs(
    points: DataFrame, num_samples: int, num_neighbours: int, seed: int
) -> DataFrame:
    """Sample a source (`origen`), neighbour (`vecino`) and step (`paso`) for each `numero`.

    The result also has the source's vector (`start`) and its `neighbours`. All three draws are
    deterministic given `numero` and the seed, so a retried task produces the same rows.
    """
    knn = nearest_neighbours(points, num_neighbours, seed=seed).rows.withColumn(
        "all", lit(0)
    )
    indexed = OrderedGroups.of(knn, ["all"], ["id"]).with_running(
        place=sum_before(lit(1))
    )
    source_lookup = LookupTable(
        indexed.rows().join(points, "id").drop("all"), ["place"]
    )

    draws = (
        points.sparkSession.range(1, num_samples + 1)
        .toDF("numero")
        .select(
            "numero",
            pmod(
                random_draw(["numero"], seed), lit(points.count()).cast("bigint")
            ).alias("place"),
            random_fraction(["numero"], seed + 2).alias("paso"),
        )
    )
    neighbour_index = pmod(random_draw(["numero"], seed + 1), size("neighbours")).cast(
        "int"
    )
    pairs = source_lookup.join_to(draws, "inner").withColumn(
        "vecino", get("neighbours", neighbour_index)
    )
    return pairs.drop("place").withColumnsRenamed({"id": "origen", "vector": "start"})


def _feature_vector(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> Column:
    """Build `vector` from numeric z-scores and a scaled one-hot encoding of frequent categories."""
    components = [lit(0.0)]
    if numeric_cols:
        scaling = Scaling.fit(df, numeric_cols).rounded()
        components += [zeroifnull(scaling.z_score(name)) for name in numeric_cols]
    if categorical_cols:
        filled = df.select(
            *[fill_missing_category(name).alias(name) for name in categorical_cols]
        )
        counts = (
            unpivot_columns(filled, categorical_cols)
            .groupBy("feature", "value")
            .count()
        )
        frequent = sorted(
            counts.filter(col("count") >= _MIN_CATEGORY_SHARE * df.count()).collect()
        )
        for name, value, _ in frequent:
            components.append(
                (fill_missing_category(name) == value).cast("double") * _ONE_HOT_SCALE
            )
    return array(*components).alias("vector")


def _array_mode(values: Column) -> Column:
    """Return the mode of a short array, counting nulls and breaking ties by first occurrence."""
    counts = transform(
        values, lambda x: size(F.filter(values, lambda v: v.eqNullSafe(x)))
    )
    return get(values, array_position(counts, array_max(counts)).cast("int") - 1)
