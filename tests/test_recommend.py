from __future__ import annotations

import pyarrow as pa

from tests.lines import line_df, line_rows, write_table
from textmill.operators import recommend as ops
from textmill.plans import recommend as jobs
from textmill.sources import files

RATINGS = ["1,10,5.0", "1,20,3.0", "2,10,2.0", "2,30,4.5", "3,20,1.0", "4,40,2.5"]


def records(spark, lines):
    return ops.rating_records(line_df(spark, lines, "recommend/u00.csv"))


def test_fixture_recommender(spark):
    recs = records(spark, RATINGS)
    vectors = {r.user_id: r.value.split("\t")[1] for r in ops.user_vector_lines(ops.user_vectors(recs)).collect()}
    assert vectors == {1: "10:5.0,20:3.0", 2: "10:2.0,30:4.5", 3: "20:1.0", 4: "40:2.5"}
    assert ops.item_pairs(recs).count() == 10
    cooc = sorted(tuple(r) for r in ops.cooccurrence(recs).collect())
    assert cooc == [(10, 10, 2), (10, 20, 1), (10, 30, 1), (20, 10, 1), (20, 20, 2), (30, 10, 1),
                    (30, 30, 1), (40, 40, 1)]
    targets = ops.unique_ratings(recs)
    assert ops.partial_scores(targets, ops.cooccurrence(recs)).count() == 13
    scores = sorted(tuple(r) for r in ops.recommend(recs).collect())
    assert scores == [(1, 10, 13.0), (1, 20, 11.0), (1, 30, 5.0), (2, 10, 8.5), (2, 20, 2.0), (2, 30, 6.5),
                      (3, 10, 1.0), (3, 20, 2.0), (4, 40, 2.5)]


def test_duplicate_ratings(spark):
    recs = records(spark, ["1,10,2.0", "1,10,4.0", "1,20,1.0"])
    assert sorted(tuple(r) for r in ops.cooccurrence(recs).collect()) == [
        (10, 10, 4), (10, 20, 2), (20, 10, 2), (20, 20, 1)
    ]
    assert sorted(tuple(r) for r in ops.recommend(recs).collect()) == [(1, 10, 18.0), (1, 20, 9.0)]


def test_rating_line_validation(spark):
    # Made-up rating lines: header, blanks, bad ratings, extra fields, leading zeros.
    lines = ["user_id,item_id,rating", "", "1,2", "1,2,abc", "1,2,", "1,2,NaN", "1,2,four",
             " 5 , 07 , 4.50 ", "6,8,4,5", "7,9,3.5,1717000000"]
    recs = records(spark, lines)
    assert sorted((r.user_id, r.item_id, r.rating) for r in recs.collect()) == [
        (5, 7, 4.5), (6, 8, 4.0), (7, 9, 3.5)
    ]
    rejected = ops.rejected_rating_lines(line_df(spark, lines, "recommend/u00.csv")).count()
    assert rejected == 7


def test_cooccurrence_laws(spark, data_root):
    data = f"{data_root}/sf0.01"
    recs = jobs.records(spark, data)
    cooc = {(r.item_id, r.other_item_id): r.n for r in ops.cooccurrence(recs).collect()}
    for (i, j), n in cooc.items():
        assert cooc[(j, i)] == n
    per_user = recs.groupBy("user_id").count().collect()
    assert sum(cooc.values()) == sum(r["count"] ** 2 for r in per_user)


def test_recommender_resumes_after_a_stop(spark, scratch):
    rows = line_rows(RATINGS[:4], "recommend/u00.csv") + line_rows(["1,30,4.0", "3,10,2.0"], "recommend/score-00.csv")
    data = write_table(spark, f"{scratch}/data", "rating_lines", rows)
    work = f"{scratch}/work"
    assert jobs.run_recommender(spark, data, work, stop_after="cooccurrence") is None
    assert files.is_committed(spark, f"{work}/cooccurrence")
    assert not files.exists(spark, f"{work}/partial_scores")
    vectors_marker = f"{work}/user_vectors/_SUCCESS"
    fs, path = files._fs_and_path(spark, vectors_marker)
    before = fs.getFileStatus(path).getModificationTime()
    resumed = sorted(tuple(r) for r in jobs.run_recommender(spark, data, work).collect())
    after = fs.getFileStatus(path).getModificationTime()
    fresh = sorted(tuple(r) for r in jobs.run_recommender(spark, data, f"{scratch}/fresh").collect())
    assert before == after
    assert resumed == fresh and resumed
    assert spark.read.text(f"{work}/scores_text").count() == len(fresh)


def test_kept_partial_scores_are_written_once_for_equal_ratings(spark, scratch):
    # Made-up ratings: users 1 to 3 rate item 10 the same, and user 4's scores cancel out.
    scoring = ["1,10,5", "2,10,5", "3,10,5", "3,20,1", "4,10,-2", "4,20,2"]
    data = write_table(spark, f"{scratch}/data", "rating_lines", line_rows(scoring, "recommend/score-00.csv"))
    scores = jobs.run_recommender(spark, data, f"{scratch}/work")
    every = sorted(tuple(r) for r in jobs.partial_scores(spark, data).collect())
    assert sorted(tuple(r) for r in jobs.kept_partial_scores(spark, f"{scratch}/work").collect()) == every
    assert len(every) == 12 and spark.read.parquet(f"{scratch}/work/partial_scores").count() == 8
    assert sorted(tuple(r) for r in scores.collect()) == [
        (1, 10, 20.0), (1, 20, 10.0), (2, 10, 20.0), (2, 20, 10.0), (3, 10, 22.0), (3, 20, 12.0), (4, 10, -4.0), (4, 20, 0.0)]


def test_recommender_quarantines_rejected_lines(spark, scratch):
    rows = line_rows(["user_id,item_id,rating", "1,10,5.0", "1,x,2"], "recommend/score-00.csv")
    data = write_table(spark, f"{scratch}/data", "rating_lines", rows + rows[:1])
    jobs.run_recommender(spark, data, f"{scratch}/work")
    bad = sorted(r.value for r in jobs.quarantined_rating_lines(spark, f"{scratch}/work").collect())
    assert bad == ["1,x,2", "user_id,item_id,rating"]


def test_holdout_evaluation(spark, scratch):
    history = ["2,10,2", "2,20,4", "2,30,4", "3,20,1", "3,30,1"]
    scoring = ["1,10,5", "1,20,5", "4,40,2", "5,50,5", "5,20,1", "5,50,4"]
    rows = line_rows(history, "recommend/u00.csv") + line_rows(scoring, "recommend/score-00.csv")
    write_table(spark, scratch, "rating_lines", rows + rows[:2])
    # Item 10 is hidden from user 1, for whom only 30 scores higher; nobody else has rated 50.
    ranks = jobs.recommendation_holdout_evaluation(spark, scratch, f"{scratch}/out")
    assert sorted(tuple(r) for r in ranks.collect()) == [(1, 10, 2), (5, 50, None)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out/summary").collect()] == [(2, 0.5)]
    assert "20:30\t2" in {r.value for r in spark.read.text(f"{scratch}/out/cooccurrence").collect()}


def test_item_scores_match_the_sum_of_partial_products(spark):
    # Made-up ratings: some cancel out to a score of zero, and many users share few items.
    lines = [f"{u},{u * k % 23},{(u + k) % 7 - 3}" for u in range(1, 40) for k in range(1, 9)]
    recs = records(spark, lines)
    wanted = ops.unique_ratings(recs.where("user_id % 3 = 0"))
    cooc = ops.cooccurrence(recs)
    scores = ops.item_scores(wanted, cooc)
    every = sorted(tuple(r) for r in ops.sum_scores(ops.partial_scores(wanted, cooc)).collect())
    assert sorted(tuple(r) for r in scores.collect()) == every and any(r[2] == 0 for r in every)
    best = sorted(tuple(r) for r in ops.top_unrated(scores, recs, 2).collect())
    assert sorted(tuple(r) for r in ops.recommend_unrated(recs, wanted, 2).collect()) == best and best
    reasons = sorted(tuple(r) for r in ops.explain_items(wanted, cooc, 2).collect())
    assert reasons == sorted(tuple(r) for r in ops.explain_scores(ops.partial_scores(wanted, cooc), 2).collect())


def test_scores_are_added_up_before_any_shuffle(spark):
    recs = records(spark, RATINGS)
    plan = ops.item_scores(ops.unique_ratings(recs), ops.cooccurrence(recs))._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan.splitlines()[0]


def test_added_pairs_are_dealt_to_all_partitions(spark):
    # Made-up counts: two new and two earlier ratings of user 1, and a user without new ones.
    schema = "user_id bigint, item_id bigint, m bigint"
    new = spark.createDataFrame([(1, 3, 1), (1, 1, 2)], schema)
    added = ops.added_cooccurrence(new, spark.createDataFrame([(1, 2, 3), (1, 3, 1), (2, 1, 1)], schema))
    sums = added.groupBy("item_id", "other_item_id").sum("n")
    assert sorted(tuple(r) for r in sums.collect()) == [
        (1, 1, 4), (1, 2, 6), (1, 3, 4), (2, 1, 6), (2, 3, 3), (3, 1, 4), (3, 2, 3), (3, 3, 3)]
    assert added._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 2
