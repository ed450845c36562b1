"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa

from tracklore.llm.sharing import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, use_small_batches


def test_small_batches_limit_bytes_without_splitting_oversized_rows(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(2_001, numPartitions=1).selectExpr(
        "repeat('x', if(id = 0, 5000000, 10000)) AS text"
    )
    first_size, *sizes = [
        row["size"]
        for row in texts_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert (
        first_size == 5_000_000
        and sum(sizes) == 20_000_000
        and max(sizes) <= BATCH_BYTES + 10_000
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    use_small_batches(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"
