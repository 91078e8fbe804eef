"""Save and load fitted models with their encoders so that other jobs can use them for scoring.

A model is stored as one JSON document, alongside its Spark ML pipeline if it has one. Each save
commits a new version, so a concurrent reader always loads a complete model, either old or new.
"""

import json
from typing import get_args

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tabfit.models.classification import PipelineClassifier
from tabfit.models.components import PrincipalComponents
from tabfit.models.linear_fit import Setting
from tabfit.models.logistic import BinaryLogistic
from tabfit.models.regression import Regressor
from tabfit.models.sparse import SparseRegressor
from tabfit.operators.encoding import Encoder
from tabfit.tables.bounded import create_local_df
from tabfit.tables.versions import VersionedFolder

Model = (
    Regressor
    | SparseRegressor
    | BinaryLogistic
    | PipelineClassifier
    | PrincipalComponents
)

_MODEL_TYPES = {model_cls.__name__: model_cls for model_cls in get_args(Model)}


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Save the model as the next version in ``folder``."""

    def write(path: str) -> None:
        state = {"kind": type(model).__name__, **vars(model)}
        if isinstance(model, PipelineClassifier):
            state.pop("pipeline").save(f"{path}/pipeline")
        model_json = json.dumps(state, default=vars)
        create_local_df(spark, [(model_json,)], "value string").write.text(
            f"{path}/document"
        )

    VersionedFolder(spark, folder).commit(write)


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest model version from ``folder``."""
    path = VersionedFolder(spark, folder).latest_path()
    state = json.loads(spark.read.text(f"{path}/document").first().value)
    model_cls = _MODEL_TYPES[state.pop("kind")]
    if "encoder" in state:
        state["encoder"] = Encoder(**state["encoder"])
    if "setting" in state:
        state["setting"] = Setting(*state["setting"])
    if model_cls is PipelineClassifier:
        state["pipeline"] = PipelineModel.load(f"{path}/pipeline")
    return model_cls(**state)
