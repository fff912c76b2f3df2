"""Sentiment scoring for service notes based on their text.

Notes arrive with negative and positive scores from an external tool. Two ridge regressions on
unigram and bigram TF-IDF features predict these scores, so new notes don't need that tool.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, CountVectorizer, NGram, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    struct,
    var_pop,
    when,
)

from lapsewatch.functions.text import clean_text
from lapsewatch.model.splitting import TEST, TRAIN
from lapsewatch.operators.dedup import first_per_key
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.reshape import create_small_dataframe
from lapsewatch.operators.sampling import exact_fraction_filter
from lapsewatch.plans.notes import sentiment_by_program
from lapsewatch.plans.programs import CODE
from lapsewatch.storage.outputs import Output
from lapsewatch.storage.scratch import materialize

UNSCORED = "unscored"
# Maps each label column to its prediction column.
ESTIMATE_COLUMNS = {"neg": "neg_texto", "pos": "pos_texto"}

# The empty term added to every note has zero IDF weight, but keeps the vocabulary non-empty.
_TERMS_EXPR = "concat(_words, _pairs, array(''))"
_SCORE_PAIR_STRUCT = "struct<score: string, given: double, estimate: double>"


@dataclass(frozen=True)
class SentimentSettings:
    """Training settings for the sentiment model.

    Attributes:
        vocabulary: Maximum vocabulary size. The most frequent unigrams and bigrams are kept.
        penalty: L2 regularization strength, before dividing by the number of training notes.
    """

    vocabulary: int = 1 << 18
    penalty: float = 0.1
    max_iterations: int = 40
    test_share: float = 0.3
    seed: int = 100


@dataclass(frozen=True)
class ToneModel:
    """A fitted sentiment pipeline and the stop words removed from its input."""

    stages: PipelineModel
    stop_words: frozenset[str]

    @classmethod
    def fit(
        cls,
        notes: DataFrame,
        stop_words: frozenset[str],
        settings: SentimentSettings = SentimentSettings(),
    ) -> "ToneModel":
        """Fit the vocabulary and both regressions. With no notes, all text scores as neutral."""
        train_df = materialize(
            _tokenize_notes(notes, stop_words).select("_words", *ESTIMATE_COLUMNS)
        )
        if not (row_count := train_df.count()):
            neutral_df = create_small_dataframe(
                notes.sparkSession, [([], 0, 0)], train_df.schema.toDDL()
            )
            train_df, row_count = neutral_df, 1
        tfidf_stages = [
            NGram(n=2, inputCol="_words", outputCol="_pairs"),
            SQLTransformer(
                statement=f"SELECT *, {_TERMS_EXPR} AS _terms FROM __THIS__"
            ),
            CountVectorizer(
                inputCol="_terms", outputCol="_counts", vocabSize=settings.vocabulary
            ),
            IDF(inputCol="_counts", outputCol="_weights"),
            Normalizer(inputCol="_weights", outputCol="_vector"),
        ]
        regressions = [
            LinearRegression(
                featuresCol="_vector",
                labelCol=label_col,
                predictionCol=prediction_col,
                regParam=settings.penalty / row_count,
                maxIter=settings.max_iterations,
                standardization=False,
                solver="l-bfgs",
            )
            for label_col, prediction_col in ESTIMATE_COLUMNS.items()
        ]
        return cls(
            Pipeline(stages=[*tfidf_stages, *regressions]).fit(train_df), stop_words
        )

    def score(self, notes: DataFrame) -> DataFrame:
        """Add both predictions for the cleaned `texto`, clipped to [0, 1]. Null counts as empty."""
        predictions = [
            greatest(least(name, lit(1.0)), lit(0.0)).alias(name)
            for name in ESTIMATE_COLUMNS.values()
        ]
        scored = self.stages.transform(_tokenize_notes(notes, self.stop_words))
        return scored.select(*notes.columns, *predictions)

    def save(self, output: Output) -> None:
        """Commit this model as the current version in `output`."""
        with output.commit() as folder:
            self.stages.save(f"{folder}/stages")
            stop_words_df = create_small_dataframe(
                output.spark, zip(self.stop_words), "palabra string"
            )
            stop_words_df.write.parquet(f"{folder}/stop_words")

    @classmethod
    def load(cls, output: Output) -> "ToneModel":
        """Load the latest model saved in `output`."""
        stop_words = frozenset(word for (word,) in output.read("stop_words").collect())
        return cls(PipelineModel.load(f"{output.current()}/stages"), stop_words)


class SentimentResult(NamedTuple):
    """A fitted model, the scored notes, and test `errors` for the model and a mean baseline."""

    model: ToneModel
    notes: DataFrame
    errors: DataFrame

    def with_sentiment(self, features: DataFrame) -> DataFrame:
        """Add each program's `sentimiento` category, or null if it has no recent notes."""
        return lookup_join(
            features, self.notes.select(CODE, "sentimiento").distinct(), [CODE]
        )


def fit_sentiment_model(
    notes: DataFrame,
    stop_words: frozenset[str],
    settings: SentimentSettings = SentimentSettings(),
) -> SentimentResult:
    """Fit a model on a training split of the notes with scores in [0, 1], then score all notes.

    Notes are deduplicated by `nota_id`. Each gets its `split`, its predictions and `sentimiento`,
    its program's dominant sentiment computed from the predictions instead of the original scores.
    """
    deduplicated = materialize(first_per_key(notes, ["nota_id"], ["fecha"]))
    has_valid_scores = col("neg").between(0, 1) & col("pos").between(0, 1)
    valid_df = deduplicated.filter(has_valid_scores)
    is_test = exact_fraction_filter(
        valid_df, ["nota_id"], settings.test_share, settings.seed
    )
    split = when(has_valid_scores, when(is_test, TEST).otherwise(TRAIN)).otherwise(
        UNSCORED
    )
    split_df = deduplicated.withColumn("split", split)

    model = ToneModel.fit(split_df.filter(split == TRAIN), stop_words, settings)
    scored = materialize(model.score(split_df).drop("texto"))
    predicted = scored.withColumns(
        {score: col(name) for score, name in ESTIMATE_COLUMNS.items()}
    )
    labelled = lookup_join(
        scored, sentiment_by_program(predicted).select(CODE, "sentimiento"), [CODE]
    )
    result = labelled.select(
        "nota_id", CODE, "split", *ESTIMATE_COLUMNS.values(), "sentimiento"
    )
    return SentimentResult(model, result, _compute_test_errors(scored))


def _tokenize_notes(notes: DataFrame, stop_words: frozenset[str]) -> DataFrame:
    tokens = regexp_extract_all(clean_text("texto", stop_words), lit(r"\S+"), 0)
    return notes.withColumn("_words", coalesce(tokens, array()))


def _compute_test_errors(scored: DataFrame) -> DataFrame:
    """Compute the test MSE of the model and of a training-mean baseline for each `score`."""
    pairs = [
        struct(lit(score), score, name).cast(_SCORE_PAIR_STRUCT)
        for score, name in ESTIMATE_COLUMNS.items()
    ]
    unpivoted = scored.select("split", inline(array(*pairs)))
    test_label = when(col("split") == TEST, col("given"))
    training_mean = avg(when(col("split") == TRAIN, col("given")))
    return unpivoted.groupBy("score").agg(
        count(test_label).alias("test_rows"),
        avg((test_label - col("estimate")) ** 2).alias("model_error"),
        (var_pop(test_label) + (avg(test_label) - training_mean) ** 2).alias(
            "mean_error"
        ),
    )
