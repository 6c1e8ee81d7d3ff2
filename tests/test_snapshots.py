import os

from sigmanet.session import job_dir


def test_default_folders_are_keyed_by_source(spark, tmp_path):
    a = job_dir(spark, "job", "/data/one")
    b = job_dir(spark, "job", "/data/two")
    assert a != b and a == job_dir(spark, "job", "/data/one/")
    assert job_dir(spark, "job", "/data/one", str(tmp_path)) == str(tmp_path)
