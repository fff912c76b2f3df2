"""Configurable thresholds and model hyperparameters."""

from dataclasses import dataclass

from lapsewatch.schemas import FEATURES

UNDERSAMPLE = "undersample"
OVERSAMPLE = "oversample"
CODES, RATES = "codes", "rates"


@dataclass(frozen=True)
class FeatureSettings:
    """Frequency thresholds and limits for building the feature table.

    Attributes:
        comment_share: Minimum frequency for a comment to get a count column, as a fraction of
            the collection attempts that have a comment.
        profession_share: Minimum distinct policyholders for a profession to get a count column,
            as a fraction of the roster rows that have a sales branch.
        kinship_share: Equivalent of `profession_share` for kinship values.
        category_share: Fraction of the feature rows below which a category is grouped as rare.
        fee_limit: Latest fees at or above this amount are treated as data entry errors.
    """

    comment_share: float = 0.01
    profession_share: float = 0.01
    kinship_share: float = 0.03
    category_share: float = 0.01
    fee_limit: float = 1_200_000

    def __post_init__(self) -> None:
        for name in (
            "comment_share",
            "profession_share",
            "kinship_share",
            "category_share",
        ):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters, input features and random seeds for the boosted-tree model.

    Attributes:
        features: Model input columns. String columns are treated as categorical.
        threshold: The probability above which a row is predicted to cancel.
        balance: Class balancing strategy. `UNDERSAMPLE` drops active rows; `OVERSAMPLE` adds
            synthetic training rows and preserves the test set's class distribution.
        encoding: Categorical encoding. `CODES` is ordinal encoding in lexicographic order;
            `RATES` is target encoding with cancellation rates from the training set.
        partitions: Minimum number of training partitions; large datasets use more. MLlib samples
            rows per partition, so this affects the fitted model like a seed does and is kept
            independent of cluster size.
    """

    features: tuple[str, ...] = FEATURES
    threshold: float = 0.5
    partitions: int = 4
    trees: int = 300
    max_depth: int = 7
    learning_rate: float = 0.1
    row_sample: float = 0.8
    feature_sample: float = 0.9
    test_share: float = 0.3
    balance_seed: int = 42
    split_seed: int = 100
    fit_seed: int = 0
    balance: str = UNDERSAMPLE
    encoding: str = CODES

    def __post_init__(self) -> None:
        for name in ("test_share", "threshold"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(f"{name} must lie between 0 and 1")
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError("features must name at least one column, and none twice")
        if self.balance not in (UNDERSAMPLE, OVERSAMPLE):
            raise ValueError(f"balance must be {UNDERSAMPLE} or {OVERSAMPLE}")
        if self.encoding not in (CODES, RATES):
            raise ValueError(f"encoding must be {CODES} or {RATES}")
        if self.balance_seed == self.split_seed:
            raise ValueError(
                "balance_seed and split_seed must differ to give independent draws"
            )
