"""MLlib pipelines for the sign classifiers.

A fitted :class:`pyspark.ml.PipelineModel` holds the min-max scaler, the
class-weight stage and the classifier, so saving it stores everything needed
to score new links.  Feature arrays become vectors with ``array_to_vector``
(JVM-side) and scores come back with ``vector_to_array``.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linksign.operators.sampling import POSITION
from linksign.operators.weights import positive_share

RAW = "raw_features"
SCALED = "scaled_features"
WEIGHT = "weight"
MODEL_TYPES = ("logistic_regression", "random_forest")


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one training run."""

    model_type: str = "logistic_regression"
    reg: float = 0.0
    l1_ratio: float = 0.8
    max_iter: int = 10_000_000
    tol: float = 1e-6
    max_depth: int = 5
    num_trees: int = 20
    forest_seed: int = 2018
    weighted_forest: bool = False
    cross_val: bool = False
    folds: int = 4
    fraction: float = 1.0
    sample_seed: int = 42
    split_seed: int = 2018
    train_share: float = 0.7

    def with_(self, **kw) -> "RunSettings":
        return replace(self, **kw)

    def run_name(self) -> str:
        """Output name: starts ``model_reg{reg}_elast{l1}_N{cap}`` and names every parameter."""
        d = asdict(self)
        head = f"model_reg{self.reg}_elast{self.l1_ratio}_N{self.max_iter}"
        rest = [f"{k}{v}" for k, v in d.items() if k not in ("reg", "l1_ratio", "max_iter")]
        return "_".join([head, *rest])


class _WeightParams(HasLabelCol):
    weightCol = Param(
        Params._dummy(), "weightCol", "output weight column", typeConverter=TypeConverters.toString
    )

    def getWeightCol(self) -> str:
        return self.getOrDefault(self.weightCol)


class ClassWeigher(Estimator, _WeightParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of class weights: r for label 0 and 1 - r for label 1.

    r is the label-1 share of the rows it is fitted on, so inside
    cross-validation it is refitted on each fold's training rows.
    """

    @keyword_only
    def __init__(self, labelCol: str = "label", weightCol: str = WEIGHT):
        super().__init__()
        self._setDefault(labelCol="label", weightCol=WEIGHT)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ClassWeigherModel":
        r = positive_share(dataset, self.getLabelCol())
        return ClassWeigherModel(
            labelCol=self.getLabelCol(), weightCol=self.getWeightCol(), positiveShare=r
        )


class ClassWeigherModel(Model, _WeightParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the weight column; rows without a label column pass through unchanged."""

    positiveShare = Param(
        Params._dummy(), "positiveShare", "label-1 share r", typeConverter=TypeConverters.toFloat
    )

    @keyword_only
    def __init__(self, labelCol: str = "label", weightCol: str = WEIGHT, positiveShare: float = 0.5):
        super().__init__()
        self._setDefault(labelCol="label", weightCol=WEIGHT, positiveShare=0.5)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = self.getLabelCol()
        if label not in dataset.columns:
            return dataset
        r = self.getOrDefault(self.positiveShare)
        w = F.when(F.col(label) == 0, F.lit(r)).otherwise(F.lit(1.0 - r))
        return dataset.withColumn(self.getWeightCol(), w)


def classifier(s: RunSettings):
    """The MLlib classifier named by ``s.model_type``; ``ValueError`` for other names."""
    if s.model_type == "logistic_regression":
        return LogisticRegression(
            featuresCol=SCALED, labelCol="label", weightCol=WEIGHT, maxIter=int(s.max_iter),
            regParam=float(s.reg), elasticNetParam=float(s.l1_ratio), tol=float(s.tol),
        )
    if s.model_type == "random_forest":
        rf = RandomForestClassifier(
            featuresCol=SCALED, labelCol="label", numTrees=int(s.num_trees),
            maxDepth=int(s.max_depth), seed=int(s.forest_seed),
            cacheNodeIds=True,  # else every row walks down every tree again for each level
        )
        return rf.setWeightCol(WEIGHT) if s.weighted_forest else rf
    raise ValueError(
        f"unknown model type {s.model_type!r}; expected one of {', '.join(MODEL_TYPES)}"
    )


def preparation() -> list[Estimator]:
    """Class weights and scaler, the stages before every classifier.

    The weights come first: they are what fails, with a clear error, when the
    rows lack a class or there are none.
    """
    return [ClassWeigher(labelCol="label", weightCol=WEIGHT), MinMaxScaler(inputCol=RAW, outputCol=SCALED)]


def pipeline(s: RunSettings) -> Pipeline:
    """Class weights, scaler and classifier as one estimator."""
    return Pipeline(stages=[*preparation(), classifier(s)])


def vectorize(df: DataFrame, features: str = "features") -> DataFrame:
    """Add the model input vector from a feature array column."""
    return df.withColumn(RAW, array_to_vector(F.col(features)))


def fit(s: RunSettings, train: DataFrame) -> PipelineModel:
    """Fit the run's pipeline; ``ValueError`` when the rows lack a class.

    A forest draws its random numbers per partition.  Rows with a
    ``row_position`` are therefore dealt and sorted by it, so that the same rows
    give the same forest however they were read.  A logistic fit needs no order
    and moves no rows.
    """
    if s.model_type != "random_forest" or POSITION not in train.columns:
        return pipeline(s).fit(train)
    partitions = int(train.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = train.select(POSITION, "label", RAW).repartition(partitions, POSITION).sortWithinPartitions(POSITION)
    dealt.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline(s).fit(dealt)
    finally:
        dealt.unpersist()


def fit_prepared(s: RunSettings, prepared: PipelineModel, train: DataFrame) -> PipelineModel:
    """The pipeline of a logistic run whose :func:`preparation` is already fitted on ``train``."""
    return PipelineModel(stages=[*prepared.stages, classifier(s).fit(prepared.transform(train))])


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows with ``score`` = P(label 1) and ``prediction`` = 1.0 when score > 0.5."""
    out = model.transform(df)
    p = vector_to_array(F.col("probability"))[1]
    cols = keep if keep is not None else [c for c in df.columns if c != RAW]
    return out.select(
        *cols, p.alias("score"), F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")
    )


def classifier_stage(model: PipelineModel):
    return model.stages[-1]

