import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.fixtures import question_frame
from vellum.operators import messages as ops
from vellum.operators.render import json_string
from vellum.operators.reports import approx_stem_length_quantiles
from vellum.plans import messages

CASES = [
    (messages.build_change_messages, messages.CHANGE_MESSAGES_SQL),
    (messages.build_callback_requests, messages.CALLBACK_REQUESTS_SQL),
    (messages.write_failure_ledger, messages.FAILURE_LEDGER_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_message_jobs_match_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_action_without_id(spark):
    docs = spark.createDataFrame([("", 1), (None, 2)], "_id string, n int")
    got = [json.loads(r.action) for r in ops.bulk_index_lines(docs, "i").collect()]
    assert got == [{"index": {"_index": "i"}}, {"index": {"_index": "i"}}]


def test_callback_failure_reasons_in_order(spark):
    from pyspark.sql import Row
    qs = question_frame(spark, [
        dict(_id="a", oldQuestionId=1, questionId="", version=1, content=[dict(language=1)]),
        dict(_id="b", oldQuestionId=2, questionId="q2", version=1, content=[dict(language=None)]),
        dict(_id="c", oldQuestionId=3, questionId="q3", version=1,
             content=[dict(language=2), dict(language=1), dict(language=2)])])
    keys = spark.createDataFrame([Row(oldQuestionId=k) for k in (1, 2, 3, 4)])
    got = sorted((r.old_question_id, r.language, r.unique_identifier, r.reason)
                 for r in ops.build_callback_requests(qs, keys, "c", "e").collect())
    assert got == [(1, None, None, ops.NO_QUESTION_ID), (2, None, None, ops.NO_LANGUAGES),
                   (3, 1, "q3_1", None), (3, 2, "q3_2", None), (4, None, None, ops.NO_DOCUMENT)]


def test_line_separators_survive_in_json_strings(spark):
    texts = ["a\u0085b", "a\u2028b", "a\u2029b", 'q"\n<&>', ""]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r.j for r in df.orderBy("k").select(json_string(F.col("t")).alias("j")).collect()]
    assert [json.loads(j) for j in got] == texts


def test_languages_without_any_stem_have_a_row(spark):
    docs = spark.createDataFrame([([(1, ("abc",)), (2, (None,)), (None, ("x",))],)],
                                 "content array<struct<language:int,questionStem:struct<text:string>>>")
    got = sorted(tuple(r) for r in approx_stem_length_quantiles(docs).collect())
    assert got == [(1, 1, 3, 3, 3), (2, 0, None, None, None)]
