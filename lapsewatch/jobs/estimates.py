"""Jobs that fit an auxiliary model and write its estimates and evaluation metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.model.fees import predict_fees
from lapsewatch.model.linkage import link_holders
from lapsewatch.model.metrics import ranking_scores
from lapsewatch.model.resolution import resolve_holders
from lapsewatch.model.scorecard import Scorecard
from lapsewatch.model.splitting import TRAIN, UNUSED, labelled, with_split
from lapsewatch.model.survival import WeibullModel, build_survival_data
from lapsewatch.model.target_encoding import encode_out_of_fold
from lapsewatch.model.tone import fit_sentiment_model
from lapsewatch.plans.programs import CODE
from lapsewatch.settings import FeatureSettings, ModelSettings
from lapsewatch.storage.outputs import Output

log = logging.getLogger(__name__)


def write_note_sentiment(
    notes: DataFrame, stop_words: frozenset[str], output_dir: str
) -> Output:
    """Write the scored `notes` and test `errors`, and save the sentiment model under `model`."""
    result = fit_sentiment_model(notes, stop_words)
    result.model.save(Output(notes.sparkSession, f"{output_dir}/model"))
    return _commit_outputs(
        output_dir, "errors", notes=result.notes, errors=result.errors
    )


def write_target_encoding(features: DataFrame, output_dir: str) -> Output:
    """Write out-of-fold encoded training `rows`, and save the encoder for scoring under `model`."""
    encoded_df, encoder = encode_out_of_fold(features)
    encoder.save(Output(features.sparkSession, f"{output_dir}/model"))
    return Output(features.sparkSession, output_dir).write({"rows": encoded_df})


def write_remaining_tenures(features: DataFrame, output_dir: str) -> Output:
    """Write survival forecasts for active rows (`outlook`, `income`) and covariate `effects`."""
    survival_df = build_survival_data(features)
    model = WeibullModel.fit(survival_df)
    active_df = survival_df.filter("label = 0")
    forecasts = {
        "outlook": model.forecast(active_df),
        "income": model.income(active_df),
    }
    return _commit_outputs(
        output_dir,
        "effects",
        effects=model.effects(survival_df.sparkSession),
        **forecasts,
    )


def write_holder_matches(
    export: DataFrame, stop_words: frozenset[str], output_dir: str
) -> Output:
    """Write holder profile `pairs` with their match probability, and the field `weights`."""
    pairs, weights = link_holders(export, stop_words)
    return _commit_outputs(
        output_dir, "weights", pairs=pairs, weights=weights.table(export.sparkSession)
    )


def write_customers(
    export: DataFrame, stop_words: frozenset[str], output_dir: str
) -> Output:
    """Resolve holder profiles to customer IDs, and write `customers` and the field `weights`."""
    customers, weights = resolve_holders(export, stop_words)
    return _commit_outputs(
        output_dir,
        "weights",
        customers=customers,
        weights=weights.table(export.sparkSession),
    )


def write_scorecard(
    features: DataFrame, output_dir: str, settings: ModelSettings = ModelSettings()
) -> Output:
    """Fit a scorecard on the training split; write `card`, scored `rows` and per-split `scores`."""
    split_df = with_split(labelled(features), ["fila"], settings)
    scorecard = Scorecard.fit(split_df.filter(col("split") == TRAIN), settings.features)
    scored_df = scorecard.score(split_df, settings.threshold).select(
        "fila", CODE, "label", "split", "puntos", "probability", "prediction"
    )
    metrics_df = ranking_scores(scored_df.filter(col("split") != UNUSED), ["split"])
    scorecard_df = scorecard.table(features.sparkSession)
    return _commit_outputs(
        output_dir, "scores", card=scorecard_df, rows=scored_df, scores=metrics_df
    )


def write_fee_estimates(
    export: DataFrame, output_dir: str, settings: FeatureSettings = FeatureSettings()
) -> Output:
    """Write all `fees` with their estimates, and the `errors` on the holdout set."""
    return _commit_outputs(
        output_dir, "errors", **predict_fees(export, settings)._asdict()
    )


def _commit_outputs(output_dir: str, summary_name: str, **tables: DataFrame) -> Output:
    """Commit the tables together, then collect and log the small table named `summary_name`."""
    output = Output(tables[summary_name].sparkSession, output_dir).write(tables)
    for row in output.read(summary_name).collect():
        log.info("%s: %s", summary_name, row.asDict())
    return output
