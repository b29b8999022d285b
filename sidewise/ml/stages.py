"""Base classes and helpers for ML pipeline stages, and a no-op stage."""

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class StageParam(Param):
    """A ``Param`` with a default, named after the attribute it is assigned to."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages that take their params as keyword arguments.

    Fitted state is also stored as JSON params, so ``save`` and ``load`` need no custom code.
    """

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(**{param.name: param.default for param in self.params})
        self._set(**settings)

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    def stages(self) -> list[Params]:
        """Return the nested stages, if any."""
        return []


def describe_stage(value: Any) -> Any:
    """Return a stage's class and params as plain values that are equal for equivalent stages."""
    if isinstance(value, list | tuple):
        return [describe_stage(item) for item in value]
    if not isinstance(value, Params):
        return value
    # Ignore MLlib's default seeds and the uid in its default column names, as both are random.
    params = [
        (
            param.name,
            (
                param_value.replace(value.uid, "")
                if isinstance(param_value, str)
                else param_value
            ),
        )
        for param, param_value in value.extractParamMap().items()
        if param.name != "seed" or isinstance(value, Stage) or value.isSet(param)
    ]
    nested_stages = value.stages() if isinstance(value, Stage) else []
    return describe_stage([type(value).__name__, sorted(params), nested_stages])


class Identity(Stage, Estimator, Model):
    """A no-op replacement for any estimator or model that an experiment disables."""

    def _fit(self, dataset: DataFrame) -> "Identity":
        return self

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset
