"""Reruns replace output atomically, and writers never delete existing files."""

import pytest
from visitweave.storage import save_new_table


def read_all_files(path):
    return {file: file.read_bytes() for file in path.rglob("*") if file.is_file()}


@pytest.mark.parametrize("write", [save_new_table])
@pytest.mark.parametrize(
    "leftover", ["part-00000.parquet", "_temporary/0/task_1/part-00000"]
)
def test_writers_reject_non_empty_output_dir(spark, tmp_path, write, leftover):
    existing_file = tmp_path / leftover
    existing_file.parent.mkdir(parents=True, exist_ok=True)
    existing_file.write_bytes(b"kept")
    with pytest.raises(FileExistsError, match="isn't empty"):
        write(spark.range(1), str(tmp_path))
    assert read_all_files(tmp_path) == {existing_file: b"kept"}
