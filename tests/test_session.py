"""Session sizing helpers."""

from __future__ import annotations


def test_scale_conf_sizes_partitions_from_input():
    from gridpanel.session import scale_conf

    conf = scale_conf(100 * 1024**4, total_cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(1024, total_cores=8)["spark.sql.shuffle.partitions"]) == 16
