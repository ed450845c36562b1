"""Row counts collected as observed metrics during a write, to avoid re-reading the output."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class ConditionCounter:
    """Counts the rows that match each named condition."""

    def __init__(self, **conditions: Column):
        self._conditions = conditions
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. The first action on it collects the counts."""
        return df.observe(
            self._observation,
            *(
                F.count_if(condition).alias(name)
                for name, condition in self._conditions.items()
            )
        )

    def counts(self) -> dict[str, int]:
        try:
            return self._observation.get
        except Py4JJavaError:
            # Spark prunes observed metrics from a plan that turns out to be empty, then raises when they are read.
            return dict.fromkeys(self._conditions, 0)
