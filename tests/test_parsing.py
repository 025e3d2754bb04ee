"""Parsing raw posting lines: field rules, malformed lines and the thread keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.functions.categories import category_index
from quarry.operators import threads
from quarry.sources.feed import malformed_lines, parse_post_lines

# Made-up posting lines for the test, with the edge cases of the format.
LINES = [
    "1,1,11,,3,Ruby",
    "2,11,,1,5,",
    "2,12,,1,2",
    "1,2,,,0,Python",
    "2,21,,2,-4,",
    "1,3,,,9,Scala",
    "1,4,,,1,Rust",
    "2,41,,4,7,",
    "1,5,,,1",
    "2,51,,5,1,",
    "1,6,,,2,JavaScript,CSS",
    "2,61,,6,8,",
    "2,71,,999,50,",
    "2,72,,,60,",
    "3,80,,1,99,",
]


def _records(spark, lines):
    rows = [(0, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "feed_partition int, feed_offset bigint, value string")


def test_best_scores_of_small_forum(spark):
    posts = parse_post_lines(_records(spark, LINES))
    keyed = threads.keyed_postings(posts)
    best = threads.best_answer_score(keyed).withColumn("lang", category_index(F.col("tags")))
    got = {r["id"]: (r["lang"], r["high_score"]) for r in best.collect()}
    # Question 1: five-field answers parse and type 3 is ignored; 2: floored at 0;
    # 4: unknown tag counts as Java; 5: missing tag counts as Java; 6: seventh field ignored.
    assert got == {1: (6, 5), 2: (3, 0), 4: (1, 7), 5: (1, 1), 6: (0, 8)}


def test_malformed_lines_and_reasons(spark):
    # Made-up malformed lines: too short, header, bad score, letter in id, overflow,
    # spaces, a carriage return after the score, a decimal score.
    lines = ["", "posting_type,id,accepted_answer,parent_id,score,tags", "2,1", "2,5,,,",
             "1,7,,,N/A,Java", "1,1x2,,,3,Java", "1,9,,,99999999999999999999,Java",
             "1, 9,,,3,Java", "1,9,,,3\r", "1,9,,,3.0,Java", "99999999999,9,,,1,Java",
             "1,9,,,3,Java\r", "2,9,,x,3,", "+1,-9,,,+3,C#"]
    bad = {r["value"]: r["reason"] for r in malformed_lines(_records(spark, lines)).collect()}
    assert bad == {
        "": "too_few_fields",
        "posting_type,id,accepted_answer,parent_id,score,tags": "bad_number",
        "2,1": "too_few_fields",
        "2,5,,,": "too_few_fields",
        "1,7,,,N/A,Java": "bad_number",
        "1,1x2,,,3,Java": "bad_number",
        "1,9,,,99999999999999999999,Java": "bad_number",
        "1, 9,,,3,Java": "bad_number",
        "1,9,,,3\r": "bad_number",
        "1,9,,,3.0,Java": "bad_number",
        "99999999999,9,,,1,Java": "bad_number",
        "2,9,,x,3,": "bad_number",
    }
    good = parse_post_lines(_records(spark, lines)).collect()
    assert sorted((r["posting_type"], r["id"], r["score"], r["tags"]) for r in good) == [
        (1, -9, 3, "C#"), (1, 9, 3, "Java\r")]


def test_many_fields_and_empty_tag(spark):
    # Made-up posting lines for the test.
    lines = ["1,1,,,4," + ",".join(["x"] * 500), "1,2,,,4,,Java", "2,3,,1,5,,,,"]
    rows = {r["id"]: r for r in parse_post_lines(_records(spark, lines)).collect()}
    assert rows[1]["tags"] == "x" and rows[2]["tags"] is None
    assert rows[3]["parent_id"] == 1 and rows[3]["tags"] is None


def test_thread_keys(spark):
    # Made-up posting lines for the test.
    lines = ["1,10,,,1,Java", "2,20,,10,3,", "2,21,,,4,", "4,30,,10,9,"]
    k = threads.keyed_postings(parse_post_lines(_records(spark, lines)), ("parent_id",))
    got = sorted((r["role"], r["qid"], r["id"], r["parent_id"]) for r in k.collect())
    assert got == [("answer", 0, 21, None), ("answer", 10, 20, 10), ("question", 10, 10, None)]
    orphans = threads.orphan_answers(k).collect()
    assert [(r["id"], r["parent_id"]) for r in orphans] == [(21, None)]


def test_representative_question_and_copies(spark):
    # A question on three lines (re-scored, re-tagged) and a redelivered answer.
    lines = ["1,7,,,5,Java", "1,7,,,2,Scala", "1,7,,,2,", "2,8,,7,-3,", "2,8,,7,-3,"]
    rows = [(0, i, v) for i, v in enumerate(lines)] + [(0, 3, lines[3])]
    recs = spark.createDataFrame(rows, "feed_partition int, feed_offset bigint, value string")
    keyed = threads.keyed_postings(parse_post_lines(recs))
    best = threads.best_answer_score(keyed).collect()
    assert [(r["id"], r["tags"], r["high_score"]) for r in best] == [(7, None, 0)]
    groups = threads.group_threads(keyed.dropDuplicates(["feed_partition", "feed_offset"]))
    g = groups.collect()[0]
    assert (g["question_score"], g["answer_count"], g["answer_ids"]) == (2, 2, [8, 8])


def test_text_files_parse_like_the_feed(spark, odd, scratch):
    import tempfile

    from quarry.plans import forum, forum_sql
    from tests.oracle import assert_same_rows
    out = tempfile.mkdtemp(prefix="text-", dir=scratch) + "/lines"
    spark.read.parquet(f"{odd}/post_feed.parquet").select("value") \
        .write.option("lineSep", "\n").text(out)
    assert_same_rows(forum.text_postings(spark, out), forum_sql.SCAN_TEXT_LINES, odd)


def test_filter_threads_with_a_caller_predicate(spark):
    # Made-up posting lines for the test.
    lines = ["1,1,,,0,Java", "2,11,,1,3,", "2,12,,1,12,", "1,2,,,0,Java", "2,21,,2,9,"]
    keyed = threads.keyed_postings(parse_post_lines(_records(spark, lines)))
    by_score = [tuple(r) for r in threads.filter_threads(keyed, 10).collect()]
    assert by_score == [(1, 2, 1)]
    odd_ids = threads.filter_threads(keyed, answer_predicate=(F.col("id") % 2 == 1))
    assert sorted(tuple(r) for r in odd_ids.collect()) == [(1, 2, 1), (2, 1, 1)]


def test_ordering_helpers(spark):
    from quarry.operators.ordering import first_rows, sort_rows
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 9), (4, 1)], "id bigint, v bigint")
    assert [r["id"] for r in sort_rows(df, ["v"], ["id"], descending=["v"]).collect()] == [
        3, 1, 2, 4]
    assert [r["id"] for r in first_rows(df, 2, ["v"], ["id"]).collect()] == [4, 1]
