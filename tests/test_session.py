"""The shared checkpoint folder comes from the session when it is set."""

import os

import pytest

from haulage.session import Scratch, ensure_checkpoint_dir, scratch_path


def test_checkpoint_folder_is_read_from_the_session(spark):
    current = spark.sparkContext.getCheckpointDir()
    assert ensure_checkpoint_dir(spark) == current
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second and first.startswith(current)


def test_scratch_tables_are_stored_and_dropped(spark):
    store = Scratch(spark, "job")
    one = store.written(spark.range(10).repartition(3), "one")
    two = store.written(one.where("id > 4"), "two")
    store.drop("one")
    assert two.count() == 5 and os.listdir(store.folder.removeprefix("file:")) == ["two"]
    with pytest.raises(KeyError):
        store.drop("not-written-here")
