from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortflow import storage


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert storage.shared_folder(configured_session) == "hdfs:///shared"


def test_cleanup_removes_only_current_run_scratch_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(storage, "_own_folders", {})
    (tmp_path / "cohortflow-of-another-run").mkdir()
    part_file, *_ = storage.materialize(spark.range(1), "ids").inputFiles()
    assert Path(part_file.removeprefix("file://")).is_relative_to(tmp_path)
    storage.cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["cohortflow-of-another-run"]
