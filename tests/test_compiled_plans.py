"""Plans whose generated code would be too large for the JVM to compile."""

from __future__ import annotations

from netpulse.jobs import Layers
from netpulse.sources.storage import COMPILED_BYTES, METHOD_LIMIT_CONF


def test_jobs_limit_generated_methods(spark, tmp_path):
    given = spark.conf.get(METHOD_LIMIT_CONF, None)
    try:
        spark.conf.unset(METHOD_LIMIT_CONF)
        Layers(spark, str(tmp_path))
        assert int(spark.conf.get(METHOD_LIMIT_CONF)) == COMPILED_BYTES
        spark.conf.set(METHOD_LIMIT_CONF, 20_000)
        Layers(spark, str(tmp_path))
        assert int(spark.conf.get(METHOD_LIMIT_CONF)) == 20_000
    finally:
        spark.conf.unset(METHOD_LIMIT_CONF)
        if given:
            spark.conf.set(METHOD_LIMIT_CONF, given)
