"""Scale settings are applied only where the session has not set them."""

from dropstream.session import SCALE_CONF, apply_scale_settings


def test_apply_scale_settings(spark):
    keys = list(SCALE_CONF) + ["spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        applied = apply_scale_settings(spark, shuffle_partitions=64)
        assert applied["spark.sql.shuffle.partitions"] == "64"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
