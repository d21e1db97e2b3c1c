from trendlake.__main__ import main


def test_query_command_writes_result(spark, data_root, scratch):
    main(["query", "select_json_objects", "--raw", f"{data_root}/sf0.001", "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_refresh_command_builds_lake(spark, data_root, scratch):
    main(["refresh", "--raw", f"{data_root}/sf0.001", "--lake", f"{scratch}/lake"])
    assert spark.table("analytics.trend_report").count() > 0
    assert spark.table("cleansed.statistics").select("region").distinct().count() == 3


def test_refresh_with_reports(spark, data_root, scratch):
    main(["refresh", "--raw", f"{data_root}/sf0.001", "--lake", f"{scratch}/lake2", "--with-reports"])
    assert spark.table("analytics.top_videos_by_region").count() > 0
