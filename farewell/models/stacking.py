"""Stacked generalization (Wolpert, 1992): a logistic regression combines a random forest and boosted trees."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSlicer
from pyspark.sql import DataFrame

from farewell.models.decision import LABEL
from farewell.models.fitted import FittedModel
from farewell.models.learners import EnsembleConfig, fit_learners, predict_out_of_fold
from farewell.models.training_set import build_feature_assembler, training_set
from farewell.session import run_concurrently


def fit_stacked_ensemble(examples: DataFrame, config: EnsembleConfig) -> FittedModel:
    """Fit the scaler, both base models and the meta-learner as one pipeline that MLlib can save and load.

    The meta-learner trains only on out-of-fold probabilities, or it would favour whichever model overfits most.
    The final base models are fitted on all examples, concurrently with the meta-learner.
    """
    with training_set(examples) as train_set:
        assembler = build_feature_assembler("unscaled")
        assembled = assembler.transform(train_set.rows)
        scaler = StandardScaler(
            inputCol="unscaled", outputCol="features", withMean=True
        ).fit(assembled)
        features_df = scaler.transform(assembled).select("rider_id", "features", LABEL)
        base_models, meta_stages = run_concurrently(
            examples.sparkSession,
            lambda: fit_learners(features_df, config.learners),
            lambda: _fit_meta_learner(features_df, train_set.size, config),
        )
    return FittedModel(PipelineModel([assembler, scaler, *base_models, *meta_stages]))


def _fit_meta_learner(
    features_df: DataFrame, n_examples: int, config: EnsembleConfig
) -> list[Transformer]:
    learners = config.learners
    assembler = VectorAssembler(
        inputCols=[learner.name for learner in learners], outputCol="opinions"
    )
    slicer = VectorSlicer(
        inputCol="opinions",
        outputCol="chances",
        indices=list(range(1, 2 * len(learners), 2)),
    )
    regression = LogisticRegression(
        featuresCol="chances",
        labelCol=LABEL,
        probabilityCol="blended",
        regParam=1 / n_examples,
        tol=1e-4,
    )
    return [
        assembler,
        slicer,
        regression.fit(
            slicer.transform(
                assembler.transform(predict_out_of_fold(features_df, learners))
            )
        ),
    ]
