"""File sources: branch list, staged CSV batches, tender feed files."""

import json
import os

from revlens.sources.feeds import read_branches, read_feed_lines
from revlens.sources.json_arrays import read_json_arrays


def test_read_branches(spark, work):
    path = os.path.join(work, "branches.json")
    # Branch list made up for the test.
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"id": 1, "name": "Main", "query": "club main", "city": "X"},
                   {"id": 2, "name": "North", "query": "club north"}], f)
    rows = {r.branch_id: r for r in read_branches(spark, path).collect()}
    assert rows[1].city == "X" and rows[2].district is None and rows[2].query == "club north"


def test_feed_arrays_and_lines(spark, work):
    feeds = os.path.join(work, "feeds")
    os.makedirs(feeds)
    # Feed files made up for the test: one good, one not an array, one broken.
    with open(os.path.join(feeds, "ksa_demo.json"), "w", encoding="utf-8") as f:
        json.dump([{"Title": "a"}, {"Title": "b"}, 5], f)
    with open(os.path.join(feeds, "obj.json"), "w", encoding="utf-8") as f:
        json.dump({"Title": "x"}, f)
    with open(os.path.join(feeds, "broken.json"), "w", encoding="utf-8") as f:
        f.write("[{")
    records, failed = read_json_arrays(spark, feeds)
    got = sorted((r.source, r.element_no, json.loads(r.record_json)) for r in records.collect()
                 if r.source == "ksa_demo")
    assert [(p, v) for _, p, v in got] == [(0, {"Title": "a"}), (1, {"Title": "b"}), (2, 5)]
    assert {r.source for r in failed.collect()} == {"obj", "broken"}
    lines_dir = os.path.join(work, "lines")
    os.makedirs(lines_dir)
    with open(os.path.join(lines_dir, "big.jsonl"), "w", encoding="utf-8") as f:
        for i in range(5000):
            f.write(json.dumps({"Title": f"t{i}"}) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_feed_lines(spark, lines_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.pos for r in rows) == list(range(5000))
    assert all(json.loads(r.record_json)["Title"] == f"t{r.pos}" for r in rows)


def test_branch_file_with_a_member_for_the_list(spark, work):
    path = os.path.join(work, "listed.json")
    with open(path, "w") as f:
        json.dump({"branches": [{"id": 7, "name": "N", "query": "q", "city": "C"}], "instructions": {"id": "a number"}}, f)
    assert [tuple(r) for r in read_branches(spark, path).collect()] == [(7, "N", "q", "C", None)]
