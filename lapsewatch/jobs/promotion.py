"""Retrain on new feature files and promote the candidate only if it beats the production model.

The production model is the current commit of its directory, as written by `ChurnModel.save`. A
candidate is stored separately with its evaluation, and promotion is a single additional commit. A
failure at any point therefore leaves a complete model in production, and a rerun evaluates the
same candidate against whichever model that is.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from lapsewatch.model.encoding import (
    FeatureEncoder,
    OrdinalCodes,
    get_categorical_features,
)
from lapsewatch.model.metrics import ranking_scores
from lapsewatch.model.oversampling import oversample_minority_class
from lapsewatch.model.splitting import (
    TEST,
    TRAIN,
    ClassSizes,
    undersampling_filter,
    labelled,
    with_program_split,
)
from lapsewatch.model.training import (
    ChurnModel,
    fit_trees,
    fit_target_encoded_trees,
    training_key,
)
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.plans.features import get_row_key
from lapsewatch.plans.programs import CODE
from lapsewatch.settings import OVERSAMPLE, RATES, ModelSettings
from lapsewatch.sources.feature_csv import split_records, to_typed_rows
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import materialize

log = logging.getLogger(__name__)

_RECORD = ["file_name", "registro"]
_DECISION_SCHEMA = "auc_vigente double, auc_candidato double, promovido boolean"


@dataclass(frozen=True)
class Candidate:
    """A retrained model and the new labelled rows, with the train/test `split` used to fit it."""

    model: ChurnModel
    delivered: DataFrame

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        files_df: DataFrame,
        settings: ModelSettings = ModelSettings(),
    ) -> "Candidate":
        """Train on a feature table plus the new files' training split, with balanced classes.

        The new rows are split by program. Test programs are held out entirely and do not leak into
        the model, even through category encodings.

        Raises:
            ClassBalanceError: A class is missing or too small for the configured balancing.
        """
        ingested_df = materialize(
            labelled(to_typed_rows(split_records(files_df), "registro"))
        )
        split_df = materialize(with_program_split(ingested_df, settings))
        row_key = training_key([*get_row_key(features_df), *_RECORD], settings)
        new_train_df = split_df.filter(col("split") == TRAIN)
        combined_df = labelled(features_df).unionByName(
            new_train_df, allowMissingColumns=True
        )
        train_df = materialize(
            combined_df.select(*dict.fromkeys([*row_key, "label", *settings.features]))
        )

        ClassSizes.of(train_df).require_both()
        if settings.balance == OVERSAMPLE:
            balanced_df = materialize(
                oversample_minority_class(train_df, row_key, settings)
            )
            row_key = [*row_key, "numero"]
        else:
            balanced_df = train_df.filter(
                undersampling_filter(train_df, row_key, settings.balance_seed)
            )
        if settings.encoding == RATES:
            return cls(
                fit_target_encoded_trees(balanced_df, row_key, settings), split_df
            )
        codes = OrdinalCodes.fit(
            train_df, get_categorical_features(train_df, settings.features)
        )
        encoder = FeatureEncoder.fit(balanced_df, settings.features, codes)
        return cls(fit_trees(balanced_df, row_key, encoder, settings), split_df)

    def challenge(self, production_output: Output, trials_output: Output) -> DataFrame:
        """Promote this model if its test set ROC AUC is higher than the production model's.

        The model, the `decision` and the scored `rows` are always committed to `trials_output`. If
        the test set is missing a class, both AUCs are null and the model is not promoted.

        Returns:
            For each new row: `file_name`, the program code, `label`, `split` and each model's
            probability. Both AUCs and the `promovido` flag are repeated on every row.
        """
        df = self.delivered
        for name, model in ("vigente", ChurnModel.load(production_output)), (
            "candidato",
            self.model,
        ):
            df = model.score(df).drop("prediction")
            df = df.withColumnRenamed("probability", f"prob_{name}")
        prob_cols = ["prob_vigente", "prob_candidato"]
        scored_df = materialize(
            df.select("file_name", CODE, "label", "split", *prob_cols)
        )

        test_df = scored_df.filter(col("split") == TEST)
        unpivoted_df = test_df.unpivot("label", prob_cols, "model", "probability")
        metrics_df = ranking_scores(
            unpivoted_df.withColumn("prediction", lit(0)), ["model"]
        )
        current_auc, candidate_auc = map(
            dict(metrics_df.select("model", "auc").collect()).get, prob_cols
        )
        should_promote = candidate_auc is not None and candidate_auc > current_auc
        log.info(
            "ROC area of the model in use: %s; of the candidate: %s",
            current_auc,
            candidate_auc,
        )

        decision_df = create_small_dataframe(
            trials_output.spark,
            [(current_auc, candidate_auc, should_promote)],
            _DECISION_SCHEMA,
        )
        decision_cols = inline(array(decision_df.select(struct("*")).scalar()))
        with trials_output.commit() as commit_dir:
            self.model.write(commit_dir)
            decision_df.write.parquet(f"{commit_dir}/decision")
            scored_df.select("*", decision_cols).write.parquet(f"{commit_dir}/rows")
        if should_promote:
            self.model.save(production_output)
        return trials_output.read("rows")
