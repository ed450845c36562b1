import pytest
from pyspark.sql import SparkSession

from tests.support import sample_data_dir
from tracklore.session import build_session
from tracklore.sources.store import TableStore


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The suite runs hundreds of tiny jobs that finish too quickly to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Codegen compilation errors should fail the test instead of falling back to slower execution.
        "spark.sql.codegen.fallback": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_sample() -> str:
    return sample_data_dir("sf0.001")
