from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import assert_same_rows, make_dataframe, records
from tracklore.schemas import RAW_FILES
from tracklore.sources import tree
from tracklore.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    scratch_dir,
    scratch_scope,
)

FILES = {
    "007/mixed endings.txt": "one\r\n\r\nthrée\nlone\rreturn\n"
    + "long " * 40
    + "\nno end",
    "007/deep/50%: [x].txt": "a\nb\n",
    "_hidden/.dot": "seen\n",
    "008/empty.txt": "",
    "outside any folder.txt": "ignored\n",
}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)
        for file in files
    )


def test_scratch_scope_deletes_only_dirs_created_within_it(spark):
    directories = [scratch_dir(spark, "before")]
    with scratch_scope():
        directories.append(scratch_dir(spark, "within"))
        directories += run_concurrently(
            spark, [lambda: scratch_dir(spark, "in a thread")] * 2
        )
    directories.append(scratch_dir(spark, "after"))
    assert [Path(urlparse(directory).path).exists() for directory in directories] == [
        True,
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("block_bytes", [tree.BLOCK_BYTES, 7, 1])
def test_restored_tree_matches_archived_lines_for_any_block_size(
    spark, tmp_path, block_bytes
):
    rows = [{"file_path": path, "file_text": text} for path, text in FILES.items()]
    archive = make_dataframe(spark, RAW_FILES, rows)
    root = str(tmp_path / "raw 100%")
    tree.restore_archive(archive, root)
    listing = materialize(tree.list_tree(spark, root))
    assert_same_rows(
        listing.drop("modified_at"), tree.archive_listing(archive).drop("modified_at")
    )

    lines = tree.read_lines(listing, root, block_bytes).toArrow()
    assert_same_rows(lines, tree.archive_lines(archive.filter("file_path LIKE '%/%'")))
    mixed_ending_lines = [
        row["line_text"]
        for row in records(lines, "line_index")
        if "mixed" in row["file_path"]
    ]
    assert mixed_ending_lines == [
        "one",
        "",
        "thrée",
        "lone\rreturn",
        "long " * 40,
        "no end",
    ]


def test_restore_archive_rejects_path_traversal(spark, tmp_path):
    # Synthetic test input: a path that resolves outside the root directory.
    archive = make_dataframe(
        spark, RAW_FILES, [{"file_path": "../escaped.txt", "file_text": "text"}]
    )
    with pytest.raises(Exception, match="does not lie below the root"):
        tree.restore_archive(archive, str(tmp_path / "raw"))
    assert not (tmp_path / "escaped.txt").exists()
