from trendlake.session import new_run_dir, run_id, shared_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(base) and second.startswith(base)
    assert run_id(first) != run_id(second) and len(run_id(first)) == 12
