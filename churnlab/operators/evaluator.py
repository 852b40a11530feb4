"""An MLlib evaluator for the thresholded F-beta model-selection metric.

It plugs the campaign's selection rule into ``CrossValidator`` and ``TrainValidationSplit``: rows whose churn
probability is above a fixed threshold are contacted, and F-beta of those decisions (undefined counting as 0) is
the score to maximise. The confusion cells come from one aggregation over the scored rows.
"""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.operators.metrics import confusion_aggs, predict


class ThresholdedFBetaEvaluator(Evaluator):
    """F-beta at a fixed probability threshold; larger is better.

    ``scoreCol`` may hold a number or a probability vector (its second entry, the positive class, is used).
    """

    def __init__(self, scoreCol: str = "probability", labelCol: str = "label", threshold: float = 0.025,
                 beta: float = 2.0):
        super().__init__()
        self.scoreCol, self.labelCol, self.threshold, self.beta = scoreCol, labelCol, threshold, beta

    def _evaluate(self, dataset: DataFrame) -> float:
        score = F.col(self.scoreCol)
        if isinstance(dataset.schema[self.scoreCol].dataType, VectorUDT):
            score = vector_to_array(score)[1]
        decided = dataset.select(predict(score, self.threshold).alias("pred"),
                                 F.col(self.labelCol).cast("int").alias("reality"))
        cells = decided.agg(*confusion_aggs()).first()
        b2 = self.beta ** 2
        num = (1 + b2) * cells["tp"]
        den = num + b2 * cells["fn"] + cells["fp"]
        return num / den if den else 0.0

    def isLargerBetter(self) -> bool:
        return True
