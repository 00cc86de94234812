"""Search documents, callback requests and bulk lines against direct readings of their rules."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from vellum.plans import messages


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def same(got, expected):
    a, b = Counter(map(repr, got)), Counter(map(repr, expected))
    assert a == b, (list((a - b).elements())[:3], list((b - a).elements())[:3])


def latest_by_key(docs, v="version"):
    out = {}
    for d in docs:
        k = d["oldQuestionId"]
        rank = (d[v] is not None, d[v] or 0, d["_id"])
        if k is not None and (k not in out or rank > out[k][0]):
            out[k] = (rank, d)
    return {k: d for k, (_, d) in out.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def test_callback_requests(spark, root):
    from vellum.sources.uploads import parse_failure_ledger
    from vellum.sources.tables import Tables
    keys = {r.old_question_id for r in parse_failure_ledger(Tables(spark, root).upload_lines).collect()}
    latest = latest_by_key(rows(root, "question_docs"))
    cid, etype = messages.DEFAULT_CLIENT_ID, messages.DEFAULT_ENTITY_TYPE
    expected = []
    for k in keys:
        q = latest.get(k)
        langs = sorted({e["language"] for e in ((q or {}).get("content") or [])
                        if e is not None and e["language"] is not None})
        if q is None:
            expected.append((k, None, None, None, None, "No question document found"))
        elif not q["questionId"]:
            expected.append((k, None, None, None, None, "No questionId found"))
        elif not langs:
            expected.append((k, None, None, None, None, "No languages found in content"))
        else:
            expected += [(k, lang, cid, etype, f'{q["questionId"]}_{lang}', None) for lang in langs]
    got = messages.build_callback_requests(spark, root).select(
        "old_question_id", "language", "client_id", "entity_type", "unique_identifier", "reason")
    same([tuple(r) for r in got.collect()], expected)
