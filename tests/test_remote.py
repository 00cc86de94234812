"""Service calls with made-up flaky services, and solution rendering against hand-written HTML."""

import json

from pyspark.sql import functions as F

from vellum.operators import remote
from vellum.operators import render


class FlakyBulk:
    """Made-up bulk endpoint: the first call of each payload fails, and a body with
    ``"bad"`` in it is an item error."""

    def __init__(self):
        self.seen = set()

    def __call__(self, payload):
        if payload not in self.seen:
            self.seen.add(payload)
            raise ConnectionError("reset")
        bodies = payload.split("\n")[1::2]
        return [("mapping error" if '"bad"' in b else None) for b in bodies]


def always_down(_):
    raise TimeoutError("down")


def test_with_retries_backs_off_then_gives_up():
    waits = []
    result, used, error = remote.with_retries(always_down, None, attempts=3, base_delay=2.0,
                                              sleep=waits.append, jitter=lambda: 0.0)
    assert (result, used) == (None, 3) and error.startswith("TimeoutError")
    assert waits == [2.1, 4.1]


def test_deliver_bulk_retries_and_reports_items(spark):
    docs = spark.createDataFrame([(f"d{i}", f'{{"index":{{"_id":"d{i}"}}}}',
                                   '{"v":"bad"}' if i == 3 else '{"v":"ok"}') for i in range(7)],
                                 "doc_id string, action string, body string").coalesce(1)
    got = {r.doc_id: (r.status, r.attempts) for r in
           remote.deliver_bulk(docs, FlakyBulk(), batch_size=3, base_delay=0.0).collect()}
    assert got == {**{f"d{i}": ("indexed", 2) for i in range(7)}, "d3": ("item_error", 2)}
    down = remote.deliver_bulk(docs, always_down, batch_size=3, attempts=2, base_delay=0.0)
    assert {r.status for r in down.collect()} == {"failed"}


def test_publish_records_failures_and_goes_on(spark):
    msgs = spark.createDataFrame([("a", "x"), ("b", "y" * 10), ("c", "z")], "key string, value string")

    def send(m):
        if len(m[1]) > 5:
            raise ValueError("too large")

    got = sorted((r.key, r.status) for r in remote.publish_messages(msgs, send, base_delay=0.0).collect())
    assert got == [("a", "sent"), ("b", "failed"), ("c", "sent")]


def test_fetch_marks_key_failed_but_keeps_other_responses(spark):
    reqs = spark.createDataFrame([(1, 1, "c", "q", "q1_1"), (1, 2, "c", "q", "q1_2"), (2, 1, "c", "q", "q2_1")],
                                 "old_question_id bigint, language int, client_id string, entity_type string, "
                                 "unique_identifier string")

    def call(r):
        return (500, "err") if r["unique_identifier"] == "q1_2" else (200, json.dumps({"id": r["unique_identifier"]}))

    responses, keys = remote.fetch_documents(reqs, call, attempts=1, base_delay=0.0)
    assert {r.old_question_id: r.failed for r in keys.collect()} == {1: True, 2: False}
    assert responses.where("NOT failed").count() == 2


def test_range_requests_fail_ids_and_ranges(spark):
    ranges = spark.createDataFrame([(1, 5), (6, 8), (9, 10), (11, 11)], "start bigint, end bigint")

    def call(r):
        if r["start"] == 6:
            raise OSError("unreachable")
        if r["start"] == 9:
            return 200, "not json"
        if r["start"] == 11:
            return 503, ""
        return 200, json.dumps({"1": True, "2": False, "3": True, "5": True})

    failed, failed_ranges = remote.run_range_requests(ranges, call, attempts=1, base_delay=0.0)
    got = sorted((r.id, r.reason.split(":")[0]) for r in failed.collect())
    assert got == [(2, "reported failed"), (4, "missing in response"), (6, "transport"),
                   (7, "transport"), (8, "transport"), (9, "bad response"), (10, "bad response"),
                   (11, "status 503")]
    assert failed_ranges.count() == 4


def test_split_ranges_into_pieces_of_100(spark):
    ranges = spark.createDataFrame([(1, 250), (300, 300)], "start bigint, end bigint")
    got = sorted(tuple(r) for r in remote.split_ranges(ranges, 100).collect())
    assert got == [(1, 100), (101, 200), (201, 250), (300, 300)]


def test_resolve_images_rewrites_base_and_blanks_failures(spark):
    f = spark.createDataFrame([("x^2",), ("x^2",), ("bad",), ("y",)], "formula string")

    def call(r):
        if r["formula"] == "bad":
            return 500, ""
        base = "https://old.invalid/" if r["formula"] == "x^2" else "https://other.invalid/"
        return 200, json.dumps({"0": base + "img.png"})

    got = dict((r.formula, r.image_url) for r in
               remote.resolve_images(f, call, "https://old.invalid/", "https://new.invalid/").collect())
    assert got == {"x^2": "https://new.invalid/img.png", "bad": "", "y": "https://other.invalid/img.png"}


def explanation_lines(spark, payloads):
    header = [("explanations_t.csv", 1, "id,unused,payload")]
    rows = [("explanations_t.csv", i + 2, f'{pid},x,"' + p.replace('"', '""') + '"')
            for i, (pid, p) in enumerate(payloads)]
    return spark.createDataFrame(header + rows, "file_name string, line_no bigint, line string")


def test_render_solution_html_and_json(spark):
    payload = json.dumps({"explain_problem": "Find \\(a<b\\) and \\[x^2\\]\n\nthen stop",
                          "concept": "N/A", "formula": "", "calculation": "2 & 3",
                          "summary": "not rendered"})
    lines = explanation_lines(spark, [(7, payload), ("x1", payload), (8, '{"explain_problem": "tru')])
    parsed = render.parse_explanations(lines)
    assert sorted((r.line_no, r.reason) for r in parsed.collect()) == [
        (2, None), (3, "id is not an integer"), (4, "payload is not a JSON object")]
    images = spark.createDataFrame([("a<b", "u1"), ("x^2", "u2")], "formula string, image_url string")
    out = render.render_solutions(parsed, images, banner="<p>B<br><br>").collect()
    assert len(out) == 1
    html = ('<p>B<br><br><b>Problem Statement:</b> Find '
            '<img src="u1" alt="a&lt;b" style="vertical-align: middle;"> and '
            '<img src="u2" alt="x^2" style="display: block; margin: 10px auto;"><br>then stop<br><br>'
            '<b>Step-by-Step Calculation:</b> 2 & 3<br><br></p>')
    assert out[0].html == html
    assert out[0].solution == (json.dumps(html).replace("<", "\\u003c").replace(">", "\\u003e")
                               .replace("&", "\\u0026"))


def test_fill_blank_solutions_only_language_one_and_empty(spark):
    content = spark.createDataFrame(
        [(1, 1, '""'), (1, 2, ""), (2, 1, "kept"), (3, 1, None), (4, 1, '"'), (4, 1, '" "')],
        "qns_id bigint, language int, solution string")
    rendered = spark.createDataFrame(
        [("f", 2, 1, "new1"), ("f", 3, 1, "later"), ("f", 4, 2, "new2"), ("f", 5, 3, "new3"),
         ("f", 6, 4, "new4"), ("f", 7, 5, "new5")],
        "file_name string, line_no bigint, id bigint, solution string")
    outcomes, new = render.fill_blank_solutions(content, rendered)
    assert sorted(tuple(r) for r in outcomes.collect()) == [
        (1, "filled", 1), (2, "not empty", 0), (3, "not empty", 0), (4, "filled", 1),
        (5, "no content row", 0)]
    assert sorted(tuple(r) for r in new.collect()) == sorted(
        [(1, 1, "new1"), (1, 2, ""), (2, 1, "kept"), (3, 1, None), (4, 1, "new4"), (4, 1, '" "')],
        key=repr)


def test_long_responses_are_held_a_few_at_a_time(spark, monkeypatch):
    usual = remote._map_calls

    def few(call, payloads, *rest):
        assert len(payloads) <= 64
        return usual(call, payloads, *rest)

    monkeypatch.setattr(remote, "_map_calls", few)
    answers = remote.call_per_row(spark.range(300).coalesce(1), lambda row: (200, str(row["id"])), ["id"]).collect()
    assert sorted((r.id, r.response) for r in answers) == [(k, str(k)) for k in range(300)]
