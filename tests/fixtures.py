"""Build small typed frames from dicts; missing fields are NULL."""

from __future__ import annotations

from pyspark.sql import types as T

from vellum import schemas


def _fill(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        return tuple(_fill(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return [_fill(v, dtype.elementType) for v in value]
    return value


def frame(spark, ddl: str, rows: list[dict]):
    st = spark.createDataFrame([], ddl).schema
    data = [_fill(r, st) for r in rows]
    return spark.createDataFrame(data, st)


def question_frame(spark, rows):
    return frame(spark, schemas.QUESTION_DOCS, rows)


def solution_frame(spark, rows):
    return frame(spark, schemas.SOLUTION_DOCS, rows)
