"""Training, cross-validation and depth tuning for the random forest and gradient-boosted tree learners."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, desc, inline, lit, struct

from farewell.models import splits
from farewell.models.decision import LABEL, THRESHOLD
from farewell.models.fitted import extract_churn_probability
from farewell.models.training_set import build_feature_assembler
from farewell.session import map_concurrently

SEED = 7
MIN_LEAF_RIDERS = 10


@dataclass(frozen=True)
class LearnerConfig:
    """Hyperparameters for a ``forest`` or ``boosting`` learner. ``step`` is the learning rate, for boosting only."""

    kind: str
    max_depth: int
    trees: int
    step: float = 1.0

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.max_depth}"

    def estimator(self) -> Estimator:
        """Build an estimator that reads ``features`` and writes its probability vector to the column ``self.name``."""
        if self.kind == "forest":
            estimator = RandomForestClassifier(
                numTrees=self.trees, featureSubsetStrategy="0.5"
            )
        elif self.kind == "boosting":
            estimator = GBTClassifier(maxIter=self.trees, stepSize=self.step)
        else:
            raise ValueError(f"unknown learner {self.kind!r}")
        estimator.setParams(
            labelCol=LABEL,
            maxDepth=self.max_depth,
            minInstancesPerNode=MIN_LEAF_RIDERS,
            seed=SEED,
        )
        return (
            estimator.setProbabilityCol(self.name)
            .setRawPredictionCol("")
            .setPredictionCol("")
        )


@dataclass(frozen=True)
class EnsembleConfig:
    """Hyperparameters for both learners. The defaults were chosen by cross-validation on the training split only."""

    forest_trees: int = 30
    forest_depth: int = 6
    boosting_trees: int = 10
    boosting_depth: int = 3
    boosting_step: float = 0.3

    @property
    def forest(self) -> LearnerConfig:
        return LearnerConfig("forest", self.forest_depth, self.forest_trees)

    @property
    def learners(self) -> tuple[LearnerConfig, LearnerConfig]:
        return self.forest, LearnerConfig(
            "boosting", self.boosting_depth, self.boosting_trees, self.boosting_step
        )

    def at_depths(self, *depths: int) -> list[LearnerConfig]:
        return [
            replace(learner, max_depth=depth)
            for learner, depth in product(self.learners, depths)
        ]

    def probabilities(self) -> list[Column]:
        """Extract ``forest_probability`` and ``boosting_probability`` from the learners' probability vectors."""
        return [
            extract_churn_probability(learner.name).alias(f"{learner.kind}_probability")
            for learner in self.learners
        ]


def with_binary_label(examples: DataFrame) -> DataFrame:
    """Mark the label as binary in its metadata, so each learner skips the pass that infers the number of classes."""
    return examples.withMetadata(LABEL, {"ml_attr": {"type": "nominal", "num_vals": 2}})


def fit_learners(
    features_df: DataFrame, learners: Sequence[LearnerConfig]
) -> list[Transformer]:
    """Fit each learner on all of ``features_df``, which must contain ``features`` and the label."""
    labelled = with_binary_label(features_df)
    return map_concurrently(
        features_df.sparkSession,
        lambda learner: learner.estimator().fit(labelled),
        learners,
    )


def fit_pipeline(
    examples: DataFrame, learners: Sequence[LearnerConfig]
) -> PipelineModel:
    """Fit a pipeline that maps the nine feature columns to one probability vector per learner."""
    return PipelineModel(
        [
            build_feature_assembler(),
            *fit_learners(build_feature_assembler().transform(examples), learners),
        ]
    )


def predict_out_of_fold(
    features_df: DataFrame, learners: Sequence[LearnerConfig]
) -> DataFrame:
    """Add ``fold`` and each learner's probability vector, predicted by a model fitted on the other folds."""
    folds_df = features_df.withColumn("fold", splits.fold())

    def predict_fold(fold: int) -> DataFrame:
        models = fit_learners(folds_df.filter(col("fold") != fold), learners)
        return PipelineModel(models).transform(folds_df.filter(col("fold") == fold))

    return reduce(
        DataFrame.union,
        map_concurrently(
            features_df.sparkSession, predict_fold, range(splits.NUM_FOLDS)
        ),
    )


def cross_validate(examples: DataFrame, learners: Sequence[LearnerConfig]) -> DataFrame:
    """Return each learner's mean, minimum and maximum accuracy across folds."""
    result_structs = [
        struct(
            lit(learner.kind).alias("learner"),
            lit(learner.max_depth).alias("max_depth"),
            (
                (extract_churn_probability(learner.name) > THRESHOLD)
                == (col(LABEL) == 1)
            ).alias("is_right"),
        )
        for learner in learners
    ]
    return (
        predict_out_of_fold(build_feature_assembler().transform(examples), learners)
        .select("fold", inline(array(*result_structs)))
        .groupBy("learner", "max_depth", "fold")
        .agg(
            count("*").alias("n"), avg(col("is_right").cast("double")).alias("accuracy")
        )
        .groupBy("learner", "max_depth")
        .agg(
            F.sum("n").alias("n_examples"),
            # Decimal sums are order-independent, so equal accuracies tie exactly.
            avg(col("accuracy").cast("decimal(19,18)"))
            .cast("double")
            .alias("mean_accuracy"),
            F.min("accuracy").alias("min_accuracy"),
            F.max("accuracy").alias("max_accuracy"),
        )
    )


def select_best_learner(
    scores: DataFrame, learners: Sequence[LearnerConfig]
) -> LearnerConfig:
    """Return the most accurate learner from ``cross_validate``. Ties prefer the lower depth, then the forest."""
    best = scores.orderBy(
        desc("mean_accuracy"), "max_depth", col("learner") != "forest"
    ).first()
    return next(
        learner
        for learner in learners
        if (learner.kind, learner.max_depth) == (best.learner, best.max_depth)
    )
