import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import Stopped
from tillhouse.runtime.filesystem import Folder
from tillhouse.runtime.scratch import materialize, scratch_scope, get_checkpoint_folder
from tillhouse.runtime.sizing import is_small
from tillhouse.runtime.threads import run_concurrently


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(3)))
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_file.exists()
    assert outer_file.is_relative_to(urlparse(get_checkpoint_folder(spark).path).path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_is_small_is_false_for_small_result_of_large_input(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10).join(spark.range(10**9), "id", "left_semi"))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    def failing_step():
        raise Stopped

    def slow_step():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(Stopped):
        run_concurrently(spark, failing_step, slow_step)
    assert completed


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("record", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("record", "other")
    assert folder.read_text("record") == "é"
    assert folder.read_text("missing") is None
