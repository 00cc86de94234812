"""Deliveries that are taken up from a ledger, id ranges with equal work, and the single-correct flag."""

import os
import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vellum.operators.delivery import deliver_batches, deliver_in_two_runs, delivery_report, numbered_batches, read_ledger
from vellum.operators.ranges import balanced_ranges
from vellum.sources.jdbc import slice_conditions


def lines(spark, n):
    return spark.range(n).select(F.concat(F.lit("d"), "id").alias("doc_id"), F.lit("{}").alias("action"),
                                 F.col("id").cast("string").alias("body"))


def test_a_second_run_sends_only_what_is_left(spark, tmp_out):
    def send(batch, request, payload):
        with open(f"{tmp_out}/log", "a") as log:
            log.write(f"{batch} {request}\n")
        if batch == 3 and request <= 2 or batch == 4 and request <= 1:
            raise ConnectionError("busy")
        return ["no" if line == "5" else None for line in payload.split("\n")[1::2]]

    rows = deliver_in_two_runs(lines(spark, 95), send, f"{tmp_out}/ledger", 10, attempts=2, base_delay=0.0).collect()
    got = {r.batch: r for r in rows}
    assert [got[k].documents for k in range(10)] == [10] * 9 + [5]
    assert [got[k].run for k in range(10)] == [1, 1, 1, 2, 1, 2, 2, 2, 2, 2]
    assert [got[k].requests for k in range(10)] == [1, 1, 1, 3, 2, 1, 1, 1, 1, 1]
    assert sum(r.rejected for r in rows) == 1 and sum(r.indexed for r in rows) == 94
    with open(f"{tmp_out}/log") as log:
        assert Counter(log) == Counter(f"{k} {q}\n" for k in range(10) for q in range(1, got[k].requests + 1))
    rejects = read_ledger(spark, f"{tmp_out}/ledger").select(F.inline("rejects")).collect()
    assert [(r.doc_id, r.error) for r in rejects] == [("d5", "no")]


def test_unfinished_batches_and_no_documents(spark, tmp_out):
    def refuse(batch, request, payload):
        raise ConnectionError("down")

    batches = numbered_batches(lines(spark, 5), 2)
    deliver_batches(batches, refuse, f"{tmp_out}/a", 1, waves=1, attempts=1)
    assert {(r.run, r.requests, r.indexed, r.rejected) for r in delivery_report(batches, f"{tmp_out}/a").collect()} == {
        (None, 1, 0, 0)}
    assert deliver_in_two_runs(lines(spark, 0), refuse, f"{tmp_out}/b").count() == 0


def test_a_waiting_batch_does_not_hold_up_others(spark, tmp_out):
    def slow(batch, request, payload):
        start = time.time()
        time.sleep(0.5)
        with open(f"{tmp_out}/times", "a") as log:
            log.write(f"{os.getpid()} {start} {time.time()}\n")
        return [None]

    deliver_batches(numbered_batches(lines(spark, 12), 1), slow, f"{tmp_out}/ledger", 1, waves=1)
    with open(f"{tmp_out}/times") as log:
        sent = sorted((pid, float(start), float(end)) for pid, start, end in map(str.split, log))
    assert len(sent) == 12 and any(a[0] == b[0] and b[1] < a[2] for a, b in zip(sent, sent[1:]))


@pytest.mark.parametrize("parts", [1, 4, 16, 60])
def test_balanced_ranges(spark, parts):
    draw = random.Random(parts)
    ids = [int(draw.paretovariate(0.3)) % 10**9 for _ in range(4000)] + [777] * 2000 + [778] * 500 + [None] * 10
    draw.shuffle(ids)
    ranges = sorted(balanced_ranges(spark.createDataFrame([(i,) for i in ids], "id long"), "id", parts).collect())
    ids = [i for i in ids if i is not None]
    assert ranges[0].range_start == min(ids) and ranges[-1].range_end == max(ids)
    assert all(a.range_end + 1 == b.range_start for a, b in zip(ranges, ranges[1:]))
    assert len(ranges) <= 2 * parts
    for start, end, n in ranges:
        inside = [i for i in ids if start <= i <= end]
        assert n == len(inside) and (n * parts <= 2 * len(ids) or len(set(inside)) == 1)
    conditions = slice_conditions([(r.range_start, r.range_end) for r in ranges], "id", 5, 900)
    keys = spark.range(1000)
    assert [keys.where(" OR ".join(conditions)).count(), sum(keys.where(c).count() for c in conditions[:5])] == [
        896, keys.where(" OR ".join(conditions[:5])).count()]


def test_ranges_without_rows(spark):
    assert balanced_ranges(spark.createDataFrame([(None,)], "id long"), "id", 3).count() == 0
