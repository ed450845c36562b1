"""Stagewise models with parameters stored as tables.

Each stage groups the training rows by its key columns and learns a per-group correction to the previous
stages. Effects for small groups are shrunk towards no correction, and unseen groups are left uncorrected.
Fitting a stage takes one aggregation and applying it takes one join, so a model can scale to one row per user
or junction, whereas a coefficient vector would have to fit on a single machine.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.sources.store import TableStore


class Stage(NamedTuple):
    """Configuration for one stage. ``shrinkage`` is the per-group pseudo-count of rows that need no correction."""

    name: str
    keys: Sequence[str]
    shrinkage: float


@dataclass(frozen=True)
class StagewiseModel(ABC):
    """Base class for models that refine an initial prediction, from ``start`` or another model, stage by stage."""

    name: str
    stages: Sequence[Stage]

    def fit(self, examples: DataFrame, store: TableStore) -> None:
        """Fit all stages on the ``actual`` label column and save them in a single store change."""
        with store.change() as change:
            for stage in self.stages:
                effect_exprs = (
                    effect.alias(name)
                    for name, effect in self._effects(stage.shrinkage).items()
                )
                effects = change.save(
                    f"{self.name}_{stage.name}",
                    examples.groupBy(*stage.keys).agg(*effect_exprs),
                )
                examples = self._apply(examples, stage, effects)

    def predict(self, df: DataFrame, store: TableStore) -> DataFrame:
        """Apply the saved stages to the existing predictions in ``df``."""
        for stage in self.stages:
            df = self._apply(df, stage, store.load(f"{self.name}_{stage.name}"))
        return df

    def _apply(self, df: DataFrame, stage: Stage, effects: DataFrame) -> DataFrame:
        if stage.keys:
            lookup = effects.withColumnsRenamed(
                {key: f"_of_{key}" for key in stage.keys}
            )
            joined = df.join(
                lookup,
                [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in stage.keys],
                "left",
            )
        else:
            global_effects = effects.first().asDict()
            joined = df.withColumns(
                {
                    name: F.lit(value).cast("double")
                    for name, value in global_effects.items()
                }
            )
        return self._correct(joined).select(df.columns)

    @abstractmethod
    def start(self, df: DataFrame) -> DataFrame:
        """Initialize the prediction columns with uninformative defaults."""

    @abstractmethod
    def _effects(self, shrinkage: float) -> Mapping[str, Column]:
        """Return the aggregate expressions that compute a group's correction."""

    @abstractmethod
    def _correct(self, df: DataFrame) -> DataFrame:
        """Apply the joined correction, which is null for an unseen group."""


@dataclass(frozen=True)
class Classifier(StagewiseModel):
    """Predicts ``p_<class>``. Each stage scales a class's probability by its observed-to-expected count ratio."""

    classes: Sequence[str]

    def start(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {f"p_{label}": F.lit(1 / len(self.classes)) for label in self.classes}
        )

    def log_loss(self) -> Column:
        """Return the per-row log loss: the negative natural log of the actual class's predicted probability."""
        return -F.log(
            F.coalesce(
                *(
                    F.when(F.col("actual") == label, F.col(f"p_{label}"))
                    for label in self.classes
                )
            )
        )

    def _effects(self, shrinkage: float) -> Mapping[str, Column]:
        def compute_factor(label: str) -> Column:
            observed = F.count_if(F.col("actual") == label)
            expected = F.zeroifnull(F.sum(f"p_{label}"))
            return (observed + shrinkage) / (expected + shrinkage)

        return {f"factor_{label}": compute_factor(label) for label in self.classes}

    def _correct(self, df: DataFrame) -> DataFrame:
        scaled = {f"p_{label}": f"p_{label} * factor_{label}" for label in self.classes}
        normalized = {
            name: F.expr(f"coalesce({product} / _total, {name})")
            for name, product in scaled.items()
        }
        return df.withColumn("_total", F.expr(" + ".join(scaled.values()))).withColumns(
            normalized
        )


@dataclass(frozen=True)
class Regressor(StagewiseModel):
    """Outputs a ``predicted`` column. Each stage adds the mean residual, with residuals clipped to dampen outliers."""

    max_residual: float

    def start(self, df: DataFrame) -> DataFrame:
        return df.withColumn("predicted", F.lit(0.0))

    def _effects(self, shrinkage: float) -> Mapping[str, Column]:
        residual = F.col("actual") - F.col("predicted")
        limit = F.lit(self.max_residual)
        return {
            "shift": F.sum(F.least(F.greatest(residual, -limit), limit))
            / (F.count("*") + shrinkage)
        }

    def _correct(self, df: DataFrame) -> DataFrame:
        return df.withColumn("predicted", F.col("predicted") + F.zeroifnull("shift"))
