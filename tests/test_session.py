"""Settings that jobs rely on."""

import pyarrow as pa
from pyspark.sql import functions as F

from parcelflow.session import prepare_session


def test_python_gets_long_texts_few_at_a_time(spark):
    @F.arrow_udf("bigint")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    texts = prepare_session(spark).range(0, 240, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    sizes = texts.select(batch_bytes("text").alias("size")).agg(F.count("*"), F.max("size")).first()
    assert sizes[0] == 240 and sizes[1] < 5_000_000
