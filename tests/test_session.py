"""Session helpers: scale-dependent sizes and the replay session."""

from __future__ import annotations
from murmur.session import scale_conf


def test_scale_conf_bounds():
    small = scale_conf(10 << 20)
    big = scale_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert int(scale_conf(1 << 40)["spark.sql.shuffle.partitions"]) == 4096
