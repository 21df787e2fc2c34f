"""Recommendation jobs over rating lines (table ``rating_lines``).

Files named 'score-*' hold the ratings of the users to score; every file feeds the
co-occurrence counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import recommend as ops
from textmill.session import new_run_dir
from textmill.sources import files
from textmill.sources.key_values import read_cooccurrence, read_scores, read_user_vectors
from textmill.sources.lines import distinct_lines, line_table
from textmill.sources.sinks import commit_table, write_text_lines

TABLE = "rating_lines"

# The recommender's steps, in order; each one's output is a committed table.
STEPS = ("parsed", "user_vectors", "cooccurrence", "equal_ratings", "partial_scores", "scores")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, data_dir, TABLE, dedupe=False)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating lines, each counted once."""
    return distinct_lines(ops.rating_records(raw_lines(spark, data_dir)))


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per (user, item) from the scoring files: the highest."""
    return ops.unique_ratings(ops.in_scoring_files(records(spark, data_dir)))


def rating_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir)


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(ops.rejected_rating_lines(raw_lines(spark, data_dir)))


def _with_text(table: DataFrame, lines, out: str) -> DataFrame:
    """Commit a table, write its text lines from it, and return it."""
    result = table.sparkSession.read.parquet(commit_table(table, f"{out}/table"))
    write_text_lines(lines(result), f"{out}/text")
    return result


def user_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each user's rated items, also written as 'user<TAB>item:rating,item:rating' text."""
    out = out_dir or new_run_dir(spark, "user_vectors")
    return _with_text(ops.user_vectors(records(spark, data_dir)), ops.user_vector_lines, out)


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_pairs(records(spark, data_dir))


def item_cooccurrence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often two items were rated by the same user, also written as 'i:j<TAB>n' text."""
    out = out_dir or new_run_dir(spark, "item_cooccurrence")
    return _with_text(ops.cooccurrence(records(spark, data_dir)), ops.cooccurrence_lines, out)


def unique_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unique_ratings(records(spark, data_dir))


def partial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = targets(spark, data_dir)
    cooc = ops.restricted_cooccurrence(records(spark, data_dir), t)
    return ops.partial_scores(t, cooc)


def item_recommendation_explain(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Why an item is recommended: the user's rated items that contribute most to its score."""
    wanted = targets(spark, data_dir)
    return ops.explain_items(wanted, ops.restricted_cooccurrence(records(spark, data_dir), wanted), n)


def recommendation_scores_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.recommend(records(spark, data_dir))


def top_recommendations_unrated(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    recs = records(spark, data_dir)
    return ops.recommend_unrated(recs, ops.in_scoring_files(recs), n)


def top_cooccurring_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ops.top_cooccurring(ops.cooccurrence(records(spark, data_dir)), n)


def item_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_rating_counts(records(spark, data_dir))


def _kept_ratings(spark: SparkSession, work: str) -> DataFrame:
    table = spark.read.parquet(f"{work}/parsed")
    return table.where(F.col("valid").cast("string") == "true").select("path", "offset", "user_id", "item_id", "rating")


def run_recommender(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    stop_after: str | None = None,
    keep_partial_scores: bool = True,
) -> DataFrame | None:
    """The four-step recommender with every intermediate kept under ``work_dir``.

    Steps: parse and de-duplicate the lines once into a table partitioned by validity (the
    ``valid=false`` folder is the quarantine of rejected lines, with their text); user
    vectors; co-occurrence counts of all items (from the user vectors);
    partial scores (scoring-file ratings times the counts, written once for all users who rate an
    item the same: ``kept_partial_scores`` has them by user; ``keep_partial_scores=False`` adds
    them up without writing them); scores, also written as 'user<TAB>item,score' text (gzip). A step whose table is already committed is
    reused, so a stopped run restarted with the same ``work_dir`` only redoes unfinished
    steps; an interrupted write leaves only a skipped attempt folder. ``stop_after`` ends
    the run after the named step (returns None).
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    work = work_dir.rstrip("/")

    def step(name: str, build, partition_by=None) -> DataFrame:
        path = f"{work}/{name}"
        if not files.is_committed(spark, path):
            commit_table(build(), path, partition_by=partition_by)
        return spark.read.parquet(path)

    lines = raw_lines(spark, data_dir)

    def parsed() -> DataFrame:
        rows = ops.parse_rating_lines(lines).select(
            "path",
            "offset",
            F.when(~F.col("valid"), F.col("value")).alias("value"),
            "user_id",
            "item_id",
            "rating",
            "valid",
        )
        return distinct_lines(rows)

    def valid() -> DataFrame:
        return _kept_ratings(spark, work)

    def target_ratings() -> DataFrame:
        return ops.unique_ratings(ops.in_scoring_files(valid()))

    def partial() -> DataFrame:
        return ops.shared_partial_scores(spark.read.parquet(f"{work}/equal_ratings"), spark.read.parquet(f"{work}/cooccurrence"))

    def scores() -> DataFrame:
        if keep_partial_scores:
            given = ops.with_rating_ids(target_ratings(), spark.read.parquet(f"{work}/equal_ratings"))
            return ops.sum_shared_scores(given, spark.read.parquet(f"{work}/partial_scores"))
        return ops.item_scores(target_ratings(), spark.read.parquet(f"{work}/cooccurrence"))

    plan = [
        ("parsed", parsed, ["valid"]),
        ("user_vectors", lambda: ops.user_vectors(valid()), None),
        (
            "cooccurrence",
            lambda: ops.cooccurrence_from_vectors(spark.read.parquet(f"{work}/user_vectors")),
            None,
        ),
        ("equal_ratings", lambda: ops.equal_ratings(target_ratings()), None),
        ("partial_scores", partial, None),
        ("scores", scores, None),
    ]
    if not keep_partial_scores:
        plan = [x for x in plan if x[0] not in ("equal_ratings", "partial_scores")]
    result = None
    for name, build, partition_by in plan:
        result = step(name, build, partition_by)
        if name == stop_after:
            return None
    text = f"{work}/scores_text"
    if not files.is_committed(spark, text):
        attempt = files.attempt_path(text)
        write_text_lines(ops.score_lines(result), attempt, compression="gzip")
        if not files.rename(spark, attempt, text):
            raise RuntimeError(f"could not commit {attempt} to {text}")
    return result


def quarantined_rating_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    """(path, offset, value) of the lines a ``run_recommender`` run rejected."""
    table = spark.read.parquet(f"{work_dir.rstrip('/')}/parsed")
    return table.where(F.col("valid").cast("string") == "false").select("path", "offset", "value")


def kept_partial_scores(spark: SparkSession, work_dir: str) -> DataFrame:
    """(user_id, rated_item_id, item_id, partial) of every user, as a ``run_recommender`` run kept them."""
    work = work_dir.rstrip("/")
    wanted = ops.unique_ratings(ops.in_scoring_files(_kept_ratings(spark, work)))
    given = ops.with_rating_ids(wanted, spark.read.parquet(f"{work}/equal_ratings"))
    return given.join(spark.read.parquet(f"{work}/partial_scores"), "rating_id").drop("rating_id")


def item_recommendation(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Scores for the users of the scoring files, with intermediates kept as tables."""
    return run_recommender(spark, data_dir, work_dir or new_run_dir(spark, "item_recommendation"), keep_partial_scores=False)


def recommendation_resume(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The resumable run: pass the ``work_dir`` of a stopped run to finish it."""
    return run_recommender(spark, data_dir, work_dir or new_run_dir(spark, "recommendation"))


def recommendation_item_exposure(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """How many users rated each item, and how many get it among their ``n`` recommendations.

    Steps exchange text: co-occurrence is counted from 'user<TAB>item:rating,item:rating' lines,
    and recommendations are ranked from 'user<TAB>item,score' lines.
    """
    out = out_dir or new_run_dir(spark, "recommendation_item_exposure")
    lines = spark.read.parquet(commit_table(records(spark, data_dir), f"{out}/ratings"))
    write_text_lines(ops.user_vector_lines(ops.user_vectors(lines)), f"{out}/user_vectors")
    wanted = ops.unique_ratings(ops.in_scoring_files(lines))
    cooc = ops.cooccurrence_from_vectors(read_user_vectors(spark, f"{out}/user_vectors"), wanted)
    write_text_lines(ops.score_lines(ops.item_scores(wanted, cooc)), f"{out}/scores", compression="gzip")
    # Written first, so that Spark knows its size and need not shuffle all scores to leave these out.
    rated = spark.read.parquet(commit_table(ops.rated_items(lines, wanted), f"{out}/rated"))
    unrated = read_scores(spark, f"{out}/scores").join(rated, ["user_id", "item_id"], "left_anti")
    return ops.item_exposure(lines, ops.best_scores(unrated, n))


def recommendation_holdout_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hide the best-rated item of each user of the scoring files and find where it ranks.

    Co-occurrence counts of the remaining lines are written as 'i:j<TAB>n' text, and scores are
    computed from that text. ``summary`` below the output folder tells how many users were
    evaluated and which share of them has the hidden item among the best ten.
    """
    out = out_dir or new_run_dir(spark, "recommendation_holdout")
    lines = spark.read.parquet(commit_table(records(spark, data_dir), f"{out}/ratings"))
    wanted = ops.unique_ratings(ops.in_scoring_files(lines))
    hidden = spark.read.parquet(commit_table(ops.best_rated(wanted), f"{out}/hidden"))
    counts = spark.read.parquet(commit_table(ops.multiplicities(ops.without_hidden(lines, hidden)), f"{out}/remaining"))
    write_text_lines(ops.cooccurrence_lines(ops.cooccurrence(counts, counted=True)), f"{out}/cooccurrence", compression="gzip")

    known = ops.without_hidden(wanted, hidden).join(hidden, "user_id", "left_semi")
    rated = counts.join(hidden, "user_id", "left_semi")
    scored = ops.item_scores(known, read_cooccurrence(spark, f"{out}/cooccurrence"), rated)
    scores = spark.read.parquet(commit_table(scored, f"{out}/scores"))
    own = spark.read.parquet(commit_table(ops.hidden_scores(scores, hidden), f"{out}/hidden_scores"))
    ranks = spark.read.parquet(commit_table(ops.hidden_ranks(scores, own, hidden), f"{out}/ranks"))
    hit = F.coalesce(F.col("hidden_rank") <= 10, F.lit(False)).cast("double")
    commit_table(ranks.agg(F.count(F.lit(1)).alias("users"), F.avg(hit).alias("share_in_best_ten")), f"{out}/summary")
    return ranks


# SQL statements of what the jobs above return, over a view per table; the tests run them in DuckDB.
_RATINGS = r"""
    SELECT path, "offset", user_id, item_id, rating FROM (
        SELECT path, "offset",
               CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END
                   AS user_id,
               CASE WHEN regexp_full_match(trim(f[2]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2]) AS BIGINT) END
                   AS item_id,
               CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS rating
        FROM (SELECT path, "offset", string_split(value, ',') AS f
              FROM (SELECT DISTINCT path, "offset", value FROM rating_lines)))
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
"""

RATING_RECORDS_SQL = _RATINGS

REJECTED_RATING_LINES_SQL = f"""
SELECT path, "offset", value FROM (SELECT DISTINCT path, "offset", value FROM rating_lines) l
WHERE NOT EXISTS (SELECT 1 FROM ({_RATINGS}) r WHERE r.path = l.path AND r."offset" = l."offset")
"""

UNIQUE_RATINGS_SQL = f"SELECT user_id, item_id, max(rating) AS rating FROM ({_RATINGS}) GROUP BY 1, 2"

_MULT = f"SELECT user_id, item_id, count(*) AS m FROM ({_RATINGS}) GROUP BY 1, 2"

ITEM_COOCCURRENCE_SQL = f"""
SELECT a.item_id, b.item_id AS other_item_id, CAST(sum(a.m * b.m) AS BIGINT) AS n
FROM ({_MULT}) a JOIN ({_MULT}) b USING (user_id) GROUP BY 1, 2
"""

ITEM_PAIRS_SQL = f"""
SELECT a.user_id, a.item_id, b.item_id AS other_item_id FROM ({_RATINGS}) a JOIN ({_RATINGS}) b USING (user_id)
"""

USER_VECTORS_SQL = f"""
SELECT user_id, list({{'item_id': item_id, 'rating': rating}} ORDER BY item_id, rating) AS items
FROM ({_RATINGS}) GROUP BY user_id
"""

_TARGETS = f"""
    SELECT user_id, item_id, max(rating) AS rating FROM ({_RATINGS})
    WHERE starts_with(regexp_extract(path, '[^/]*$'), 'score-') GROUP BY 1, 2
"""

PARTIAL_SCORES_SQL = f"""
SELECT t.user_id, t.item_id AS rated_item_id, c.other_item_id AS item_id, t.rating * c.n AS partial
FROM ({_TARGETS}) t JOIN ({ITEM_COOCCURRENCE_SQL}) c ON c.item_id = t.item_id
"""

ITEM_RECOMMENDATION_SQL = f"""
SELECT user_id, item_id, sum(partial) AS score FROM ({PARTIAL_SCORES_SQL}) GROUP BY 1, 2
"""

ITEM_RECOMMENDATION_EXPLAIN_SQL = f"""
SELECT user_id, item_id,
       CAST(row_number() OVER (PARTITION BY user_id, item_id ORDER BY partial DESC, rated_item_id) AS INTEGER) AS rank,
       rated_item_id, partial AS contribution, sum(partial) OVER (PARTITION BY user_id, item_id) AS score
FROM ({PARTIAL_SCORES_SQL}) QUALIFY rank <= 3
"""

RECOMMENDATION_SCORES_ALL_USERS_SQL = f"""
SELECT t.user_id, c.other_item_id AS item_id, sum(t.rating * c.n) AS score
FROM ({UNIQUE_RATINGS_SQL}) t JOIN ({ITEM_COOCCURRENCE_SQL}) c ON c.item_id = t.item_id GROUP BY 1, 2
"""

TOP_RECOMMENDATIONS_UNRATED_SQL = f"""
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
       item_id, score
FROM ({ITEM_RECOMMENDATION_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({_RATINGS}) r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
QUALIFY rank <= 10
"""

TOP_COOCCURRING_ITEMS_SQL = f"""
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY n DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, n
FROM ({ITEM_COOCCURRENCE_SQL}) WHERE item_id <> other_item_id QUALIFY rank <= 10
"""

ITEM_RATING_COUNTS_SQL = f"""
SELECT item_id, CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       avg(rating) AS mean_rating
FROM ({_RATINGS}) GROUP BY item_id
"""

RECOMMENDATION_HOLDOUT_EVALUATION_SQL = f"""
WITH ratings AS MATERIALIZED ({_RATINGS}), targets AS MATERIALIZED ({_TARGETS}),
hidden AS (SELECT user_id, item_id AS hidden_item_id FROM targets
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) = 1
                   AND count(*) OVER (PARTITION BY user_id) > 1),
counts AS MATERIALIZED (SELECT r.user_id, r.item_id, count(*) AS m FROM ratings r
           LEFT JOIN hidden h ON h.user_id = r.user_id AND h.hidden_item_id = r.item_id
           WHERE h.user_id IS NULL GROUP BY 1, 2),
pairs AS MATERIALIZED (SELECT a.item_id AS i, b.item_id AS j, sum(a.m * b.m) AS n
           FROM counts a JOIN counts b USING (user_id) GROUP BY 1, 2),
scores AS (SELECT t.user_id, j AS item_id, sum(rating * n) AS score
           FROM targets t JOIN hidden h USING (user_id) JOIN pairs ON i = t.item_id
           WHERE t.item_id <> hidden_item_id GROUP BY 1, 2),
ranked AS (SELECT s.user_id, s.item_id, row_number() OVER (PARTITION BY s.user_id ORDER BY score DESC, s.item_id) AS rank
           FROM scores s LEFT JOIN counts c ON c.user_id = s.user_id AND c.item_id = s.item_id
           WHERE score > 0 AND c.user_id IS NULL)
SELECT h.user_id, hidden_item_id, rank AS hidden_rank
FROM hidden h LEFT JOIN ranked r ON r.user_id = h.user_id AND r.item_id = hidden_item_id
"""

RECOMMENDATION_ITEM_EXPOSURE_SQL = f"""
SELECT item_id, count(DISTINCT r.user_id) AS raters, coalesce(any_value(n), 0) AS recommended_to
FROM ({_RATINGS}) r LEFT JOIN (SELECT item_id, count(*) AS n FROM ({TOP_RECOMMENDATIONS_UNRATED_SQL}) GROUP BY 1) USING (item_id)
GROUP BY item_id
"""
