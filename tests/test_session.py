import pytest

from landgrid.session import checkpoint_root, local_path


def test_local_path_accepts_plain_and_file_uris():
    assert local_path("/data/raw") == "/data/raw"
    assert local_path("file:/data/raw") == "/data/raw"
    assert local_path("file:///data/raw") == "/data/raw"
    assert local_path("relative/dir") == "relative/dir"


def test_local_path_refuses_other_file_systems():
    with pytest.raises(ValueError):
        local_path("hdfs://namenode/data/raw")
    with pytest.raises(ValueError):
        local_path("s3a://bucket/raw")


def test_checkpoint_folder_stays_the_same_over_many_calls(spark):
    first = checkpoint_root(spark)
    assert {checkpoint_root(spark) for _ in range(300)} == {first}
    assert spark.range(5).checkpoint().count() == 5
