"""A listing pass that breaks off and goes on. Organizations and answers are made up."""

from __future__ import annotations

from repolens.plans import listing_pass as passes
from repolens.plans.listing_pass import ListingPass, each_answer_once
from repolens.sources.tables import overwrite_table
from repolens.sources.topic import read_message_stream, read_messages


def test_a_resumed_pass_repeats_no_request_and_readers_see_each_answer_once(spark, tmp_folder):
    orgs = spark.createDataFrame([(i * 10, f"o{i}") for i in range(11)], "line_no long, org string")

    def answer(url):
        """Every third request is refused."""
        number = int(url.rsplit("/o", 1)[-1])
        return (403, "no") if number % 3 == 0 else (200, f'[{{"id": {number}}}]')

    def listing_pass(run):
        return ListingPass("p1", orgs, f"{tmp_folder}/progress", f"{tmp_folder}/topic", answer, "https://codehub.example/%s", run=run)

    first = listing_pass(1)
    assert first.request_next(3) == 3
    first.publish()
    assert first.request_next(2) == 2
    first.publish(note=False)
    listing_pass(2).finish(count=4)
    asked = spark.read.parquet(f"{tmp_folder}/progress/answers")
    assert sorted((r["line_no"], r["run"]) for r in asked.collect()) == [(i * 10, 1 if i < 5 else 2) for i in range(11)]
    topic = read_messages(spark, f"{tmp_folder}/topic", headers=True)
    usable = [i * 10 for i in range(11) if i % 3]
    # The answer to o4 was published twice; offsets go on without gaps.
    assert topic.count() == len(usable) + 1
    assert all(r["max(offset)"] + 1 == r["count(1)"] for r in topic.groupBy("partition").agg({"offset": "max", "*": "count"}).collect())
    assert sorted(r["request_id"] for r in each_answer_once(topic).collect()) == usable
    stream = each_answer_once(read_message_stream(spark, f"{tmp_folder}/topic", headers=True)).select("request_id")
    query = stream.writeStream.format("parquet").option("checkpointLocation", f"{tmp_folder}/ckpt").trigger(availableNow=True)
    query.start(f"{tmp_folder}/read").awaitTermination()
    assert sorted(r["request_id"] for r in spark.read.parquet(f"{tmp_folder}/read").collect()) == usable


def test_no_task_gets_all_requests_of_a_step_and_equal_line_numbers_stay_together(spark, tmp_folder, monkeypatch):
    plans, fetch = [], passes.fetch_payloads

    def watched(asked, *args, **kwargs):
        plans.append(asked._jdf.queryExecution().executedPlan().toString())
        return fetch(asked, *args, **kwargs)

    monkeypatch.setattr(passes, "fetch_payloads", watched)
    orgs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "line_no long, org string")
    listing = ListingPass("p2", orgs, f"{tmp_folder}/progress", f"{tmp_folder}/topic", lambda url: (200, "[]"), "%s")
    listing.request_next(2)
    listing.finish(count=2)
    asked = spark.read.parquet(f"{tmp_folder}/progress/answers").orderBy("org").collect()
    assert [(r["org"], r["step"]) for r in asked] == [("a", 1), ("b", 1), ("c", 1), ("d", 2)]
    assert plans and not any("Limit" in p or "TakeOrdered" in p for p in plans)


def test_an_existing_table_is_replaced(spark, tmp_folder):
    for rows in ([1, 2, 3], [4]):
        overwrite_table(spark.createDataFrame([(i,) for i in rows], "id long"), f"{tmp_folder}/table")
    assert [r["id"] for r in spark.read.parquet(f"{tmp_folder}/table").collect()] == [4]
