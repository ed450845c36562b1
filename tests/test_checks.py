import re

from tests.support import override_hot_key_threshold, explain_plan
from tracklore.quality.checks import find_duplicate_keys


def test_duplicate_key_check_scales_partitions_with_row_count_and_counts_hot_keys(
    spark,
):
    key_expr = "CASE WHEN id < 500 THEN 0 WHEN id < 502 THEN 1 WHEN id >= 510 THEN id END AS number"
    with override_hot_key_threshold(spark, 50):
        duplicates_df = find_duplicate_keys(
            spark.range(3_000).selectExpr(key_expr, "'a' AS name"), ["number", "name"]
        )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\)", explain_plan(duplicates_df)
                ),
            )
        )
        >= 30
    )
    assert sorted(duplicates_df.collect()) == [
        ("number,name", "0|a", 500),
        ("number,name", "1|a", 2),
    ]
