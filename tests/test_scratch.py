from unittest import mock

import pytest

from paceline.scratch import materialize, get_checkpoint_dir


def make_cluster_session(settings):
    spark = mock.Mock(conf=settings)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))


def test_materialized_df_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.mode("overwrite").parquet(str(tmp_path))
    materialized_df = materialize(spark.read.parquet(str(tmp_path)))
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path))
    assert materialized_df.count() == 5
