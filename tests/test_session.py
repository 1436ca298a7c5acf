"""Session helpers."""

from telemart.session import path_exists


def test_paths_are_looked_up_where_spark_reads_them(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/table")
    for prefix in ("", "file://"):
        assert path_exists(spark, f"{prefix}{tmp_path}/table")
        assert not path_exists(spark, f"{prefix}{tmp_path}/other")
