import glob
import os

import pytest
from pyspark.sql import functions as F

from trendlake.sinks.catalog import add_new_columns, ensure_database, publish_table, register_table
from trendlake.sinks.files import write_compacted_parquet, write_parquet
from trendlake.sources.tables import CSV_COLUMNS


def files_in(path, pattern="*.parquet"):
    return sorted(glob.glob(os.path.join(path.removeprefix("file:"), pattern)))


def test_write_modes(spark, scratch):
    path = f"{scratch}/t"
    df = spark.createDataFrame([(1, "ca"), (2, "gb"), (3, "us")], "v int, region string")
    write_parquet(df, path, partition_by=["region"])
    write_parquet(df, path, mode="append", partition_by=["region"])
    assert spark.read.parquet(path).count() == 6
    write_parquet(df, path, mode="overwrite", partition_by=["region"])
    assert spark.read.parquet(path).count() == 3
    before = files_in(f"{path}/region=ca")
    write_parquet(spark.createDataFrame([(9, "us")], "v int, region string"), path, mode="overwrite_partitions", partition_by=["region"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(1, "ca"), (2, "gb"), (9, "us")]
    assert files_in(f"{path}/region=ca") == before
    with pytest.raises(ValueError):
        write_parquet(df, path, mode="overwrite_partitions")


def test_compaction_one_file_per_folder_unless_capped(spark, scratch):
    df = spark.range(0, 3000).select((F.col("id") % 3).cast("string").alias("region"), "id").repartition(12)
    write_compacted_parquet(df, f"{scratch}/one", ["region"])
    for r in range(3):
        names = files_in(f"{scratch}/one/region={r}")
        assert len(names) == 1 and ".snappy." in names[0]
    write_compacted_parquet(df, f"{scratch}/capped", ["region"], max_records_per_file=400)
    for r in range(3):
        assert 3 <= len(files_in(f"{scratch}/capped/region={r}")) <= 5
    assert spark.read.parquet(f"{scratch}/capped").count() == 3000


def test_catalog_schema_update(spark, scratch):
    ensure_database(spark, "sinks_test", f"{scratch}/db")
    table = "sinks_test.t"
    df = spark.createDataFrame([(1, 24, "ca")], "v bigint, category_id bigint, region string")
    out = publish_table(spark, df, table, f"{scratch}/t", ["region", "category_id"])
    assert dict(out.dtypes)["category_id"] == "bigint"
    more = spark.createDataFrame([(2, 10, "us", "f.csv")], "v bigint, category_id bigint, region string, source_file string")
    out = publish_table(spark, more, table, f"{scratch}/t", ["region", "category_id"], mode="append")
    assert sorted((r.v, r.source_file) for r in out.collect()) == [(1, None), (2, "f.csv")]
    with pytest.raises(TypeError):
        add_new_columns(spark, table, spark.createDataFrame([("x",)], "v string"))


# Made-up statistics rows for the test, with quotes, newlines, CRLF, a
# trailing backslash, padding, Unicode and an empty string.
AWKWARD = [
    'Say "hi", world',
    "Two\nlines",
    "crlf\r\nline",
    "ends with \\",
    "  padded  ",
    "日本語 ✓ �",
    "",
]


def test_register_table_declares_partition_types(spark, scratch):
    df = spark.createDataFrame([(1, 24)], "v bigint, category_id bigint")
    write_parquet(df, f"{scratch}/p", partition_by=["category_id"])
    ensure_database(spark, "reg_test", f"{scratch}/db")
    t = register_table(spark, "reg_test.p", f"{scratch}/p", schema=df.schema, partition_by=["category_id"])
    assert dict(t.dtypes)["category_id"] == "bigint" and t.count() == 1


def test_register_infers_json_and_csv_folders(spark, scratch):
    os.makedirs(f"{scratch}/j")
    with open(f"{scratch}/j/part.json", "w") as fh:
        fh.write('{"id": 1, "title": "a"}\n{"id": 2, "title": "b"}\n')
    os.makedirs(f"{scratch}/c")
    with open(f"{scratch}/c/part.csv", "w") as fh:
        fh.write("id,title\n1,a\n")
    ensure_database(spark, "infer_test", f"{scratch}/db")
    j = register_table(spark, "infer_test.j", f"{scratch}/j", source="json")
    assert dict(j.dtypes) == {"id": "bigint", "title": "string"} and j.count() == 2
    c = register_table(spark, "infer_test.c", f"{scratch}/c", source="csv", header="true")
    assert c.columns == ["id", "title"] and c.count() == 1


def test_regions_are_read_in_their_own_encodings(spark, scratch):
    import os

    from trendlake.plans.encodings import java_charsets, read_encoded_tree
    from trendlake.sources.tables import CSV_COLUMNS

    # Made-up titles; the second byte of the Japanese character is that of a backslash.
    titles = {"jp": ("\u8868\\", "shift_jis"), "kr": ("\ub620,\ubc29", "cp949"), "us": ("\u00e9", "utf-8")}
    for region, (title, encoding) in titles.items():
        os.makedirs(f"{scratch}/tree/region={region}")
        with open(f"{scratch}/tree/region={region}/a.csv", "wb") as out:
            out.write((",".join(CSV_COLUMNS) + f'\nid,2026-01-01,"{title}"' + "," * 13 + "\n").encode(encoding))
    with java_charsets(spark):
        found = {r.region: r.title for r in read_encoded_tree(spark, f"{scratch}/tree").collect()}
    assert found == {region: title for region, (title, _) in titles.items()}
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
