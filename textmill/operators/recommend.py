"""Item-based recommendation from co-occurrence.

score(u, j) = sum over items i rated by u of r(u, i) x cooc(i, j), where
cooc(i, j) = sum over users v of m(v, i) x m(v, j) and m(v, i) counts v's valid lines for i.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions import ratings as R
from textmill.operators.barrier import evaluate_once
from textmill.operators.errors import keep_well_formed
from textmill.operators.score_blocks import count_pairs, explain_items, item_scores
from textmill.sources.lines import file_name


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add user_id, item_id, rating and ``valid`` (first three fields readable)."""
    fields = R.rating_fields(F.col("value"))
    parsed = lines.withColumn("_f", fields).select(
        "path",
        "offset",
        "value",
        R.integer_field(F.get(F.col("_f"), 0)).alias("user_id"),
        R.integer_field(F.get(F.col("_f"), 1)).alias("item_id"),
        R.decimal_field(F.get(F.col("_f"), 2)).alias("rating"),
    )
    valid = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    return evaluate_once(parsed.withColumn("valid", valid))


def rating_records(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(path, offset, user_id, item_id, rating) of valid lines (``on_error='fail'`` raises)."""
    parsed = keep_well_formed(parse_rating_lines(lines), "valid", "rating", on_error)
    return parsed.select("path", "offset", "user_id", "item_id", "rating")


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """(path, offset, value) of lines that are not a valid triple (headers included)."""
    return parse_rating_lines(lines).where(~F.col("valid")).select("path", "offset", "value")


def in_scoring_files(records: DataFrame, prefix: str = "score-") -> DataFrame:
    return records.where(file_name(F.col("path")).startswith(prefix))


def user_vectors(records: DataFrame) -> DataFrame:
    """(user_id, items): one (item_id, rating) per valid line, sorted by item then rating."""
    return records.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("items")
    )


def user_vector_lines(vectors: DataFrame) -> DataFrame:
    """'user<TAB>item:rating,item:rating' text."""
    entries = F.transform(
        "items", lambda e: F.concat_ws(":", e["item_id"].cast("string"), e["rating"].cast("string"))
    )
    return vectors.select(
        "user_id", F.concat_ws("\t", F.col("user_id").cast("string"), F.array_join(entries, ",")).alias("value")
    )


def multiplicities(records: DataFrame) -> DataFrame:
    """(user_id, item_id, m): how many valid lines a user has for an item."""
    return records.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("m"))


def item_pairs(records: DataFrame) -> DataFrame:
    """(user_id, item_id, other_item_id) for every ordered pair of a user's valid lines.

    k lines give k x k rows; this is the pair table itself, so its size is the point.
    """
    left = records.select("user_id", "item_id")
    right = records.select("user_id", F.col("item_id").alias("other_item_id"))
    return left.join(right, "user_id")


def cooccurrence(records_or_counts: DataFrame, counted: bool = False) -> DataFrame:
    """(item_id, other_item_id, n) with n = sum over users of m(u, i) x m(u, j).

    Lines are first reduced to per-user item multiplicities. The matrix is symmetric, so
    the self-join on the user keeps only pairs with i <= j (the join condition, so the other
    half is never materialized), a partial aggregate combines pairs inside each task before
    the shuffle, and each aggregated pair i < j is emitted in both orientations. AQE splits
    the join for very active users.
    """
    m = records_or_counts if counted else multiplicities(records_or_counts)
    a = m.select("user_id", "item_id", F.col("m").alias("ma"))
    b = m.select(F.col("user_id").alias("_user"), F.col("item_id").alias("other_item_id"), F.col("m").alias("mb"))
    upper = (
        a.join(b, (F.col("user_id") == F.col("_user")) & (F.col("item_id") <= F.col("other_item_id")))
        .groupBy("item_id", "other_item_id")
        .agg(F.sum(F.col("ma") * F.col("mb")).alias("n"))
    )
    i, j, n = F.col("item_id"), F.col("other_item_id"), F.col("n")
    both = F.when(i == j, F.array(F.struct(i, j, n))).otherwise(
        F.array(F.struct(i, j, n), F.struct(j.alias("item_id"), i.alias("other_item_id"), n))
    )
    return upper.select(F.inline(both))


def added_cooccurrence(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """(item_id, other_item_id, n): what ``new`` multiplicities (user_id, item_id, m) add to the
    counts that ``earlier`` ones gave; a pair of items may have two rows, which add up.

    With D the new and M the earlier user-by-item matrix this is D'D + D'M + M'D. D'M and the upper
    half of D'D are added up first and then used both ways round. Only users with new ratings take
    part. They are dealt to all of the session's shuffle partitions: a user's few ratings make many
    pairs, so partitions joined by the size of the ratings would hold too many of them.
    """
    parts = int(new.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    users = new.select("user_id").distinct()
    known = earlier.join(users, "user_id", "left_semi").withColumn("is_earlier", F.lit(True))
    b = known.unionByName(new.withColumn("is_earlier", F.lit(False))).select(
        F.col("user_id").alias("_user"), F.col("item_id").alias("other_item_id"), F.col("m").alias("mb"), "is_earlier")
    once = (F.col("user_id") == F.col("_user")) & (F.col("is_earlier") | (F.col("item_id") <= F.col("other_item_id")))
    products = (
        new.repartition(parts, "user_id").join(b.repartition(parts, "_user"), once)
        .groupBy("item_id", "other_item_id", "is_earlier").agg(F.sum(F.col("m") * F.col("mb")).alias("n"))
    )
    i, j, n = F.col("item_id"), F.col("other_item_id"), F.col("n")
    there, back = F.struct(i, j, n), F.struct(j.alias("item_id"), i.alias("other_item_id"), n)
    return products.select(F.inline(F.when(F.col("is_earlier") | (i != j), F.array(there, back)).otherwise(F.array(there))))


def cooccurrence_from_vectors(vectors: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """The same matrix built from user vectors; only rows of ``items`` when given."""
    counts = multiplicities(vector_entries(vectors))
    if items is None:
        return cooccurrence(counts, counted=True)
    return restricted_cooccurrence(counts, items, counted=True)


def cooccurrence_lines(cooc: DataFrame) -> DataFrame:
    """'i:j<TAB>n' text."""
    return cooc.select(
        F.concat(
            F.col("item_id").cast("string"), F.lit(":"), F.col("other_item_id").cast("string"),
            F.lit("\t"), F.col("n").cast("string"),
        ).alias("value")
    )


def unique_ratings(records: DataFrame) -> DataFrame:
    """(user_id, item_id, rating): the highest rating per user and item."""
    return records.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))


def partial_scores(targets: DataFrame, cooc: DataFrame) -> DataFrame:
    """(user_id, rated_item_id, item_id, partial = r(u, i) x cooc(i, j)).

    ``targets`` holds one rating per (user, item). An equi-join on the rated item; its
    output is the product's fan-out, so AQE's skew handling splits hot items.
    """
    t = targets.select("user_id", F.col("item_id").alias("rated_item_id"), "rating")
    c = cooc.select(F.col("item_id").alias("rated_item_id"), F.col("other_item_id").alias("item_id"), "n")
    return t.join(c, "rated_item_id").select(
        "user_id", "rated_item_id", "item_id", (F.col("rating") * F.col("n")).alias("partial")
    )


def equal_ratings(targets: DataFrame) -> DataFrame:
    """(rating_id, rated_item_id, rating): each rating that an item got, once for all its users.

    Ids differ from run to run, so callers write this table before they use it twice.
    """
    once = targets.select(F.col("item_id").alias("rated_item_id"), "rating").distinct()
    return once.select(F.monotonically_increasing_id().alias("rating_id"), "rated_item_id", "rating")


def shared_partial_scores(ratings: DataFrame, cooc: DataFrame) -> DataFrame:
    """(rating_id, item_id, partial): the ``partial_scores`` of ``equal_ratings``.

    Users who rate an item the same have the same partial scores for it, which are one row here.
    """
    c = cooc.select(F.col("item_id").alias("rated_item_id"), F.col("other_item_id").alias("item_id"), "n")
    return ratings.join(c, "rated_item_id").select("rating_id", "item_id", (F.col("rating") * F.col("n")).alias("partial"))


def with_rating_ids(targets: DataFrame, ratings: DataFrame) -> DataFrame:
    """(user_id, rated_item_id, rating_id): which of the ``equal_ratings`` each user gave."""
    return targets.withColumnRenamed("item_id", "rated_item_id").join(ratings, ["rated_item_id", "rating"]).select(
        "user_id", "rated_item_id", "rating_id")


def sum_shared_scores(given: DataFrame, partials: DataFrame) -> DataFrame:
    """(user_id, item_id, score): ``shared_partial_scores`` added up for the users who share them."""
    return item_scores(
        given.select("user_id", F.col("rating_id").alias("item_id"), F.lit(1.0).alias("rating")),
        partials.select(F.col("rating_id").alias("item_id"), F.col("item_id").alias("other_item_id"), F.col("partial").alias("n")))


def sum_scores(partials: DataFrame) -> DataFrame:
    """(user_id, item_id, score): partial products added per user and item."""
    return partials.groupBy("user_id", "item_id").agg(F.sum("partial").alias("score"))


def explain_scores(partials: DataFrame, n: int = 3) -> DataFrame:
    """(user_id, item_id, rank, rated_item_id, contribution, score): the ``n`` rated items that
    add most to each score, the smaller item first where two add the same.

    Spark drops all but the first ``n`` of a group in each task before the window's shuffle.
    """
    w = Window.partitionBy("user_id", "item_id").orderBy(F.col("partial").desc(), F.col("rated_item_id"))
    top = partials.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.join(sum_scores(partials), ["user_id", "item_id"]).select(
        "user_id", "item_id", F.col("rank").cast("int"), "rated_item_id", F.col("partial").alias("contribution"), "score"
    )


def score_lines(scores: DataFrame) -> DataFrame:
    """'user<TAB>item,score' text."""
    return scores.select(
        F.concat(
            F.col("user_id").cast("string"), F.lit("\t"), F.col("item_id").cast("string"),
            F.lit(","), F.col("score").cast("string"),
        ).alias("value")
    )


def restricted_cooccurrence(records: DataFrame, items: DataFrame, counted: bool = False) -> DataFrame:
    """Rows of the co-occurrence matrix whose first item is in ``items`` (item_id).

    Only users' pairs with a wanted item are counted, in blocks of items, so that no pairs are
    shuffled. ``counted`` means ``records`` already holds (user_id, item_id, m) multiplicities.
    """
    m = records if counted else multiplicities(records)
    wanted = m.join(items.select("item_id").distinct(), "item_id", "left_semi")
    return count_pairs(wanted, m)


def vector_entries(vectors: DataFrame) -> DataFrame:
    """(user_id, item_id) once per entry of the user vectors (one per valid line)."""
    return vectors.select("user_id", F.explode("items").alias("e")).select(
        "user_id", F.col("e.item_id").alias("item_id")
    )


def recommend(records: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """(user_id, item_id, score) for the target ratings (default: all ratings).

    One lazy plan: co-occurrence restricted to the targets' items, and its product with the
    ratings. No normalization, ranking or cut-off.
    """
    if targets is None:
        return item_scores(unique_ratings(records), cooccurrence(records))
    target_ratings = unique_ratings(targets)
    return item_scores(target_ratings, restricted_cooccurrence(records, target_ratings))


def recommend_unrated(records: DataFrame, targets: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score): the ``n`` best items that each user of ``targets`` has not
    rated in ``records``. Only candidates leave the tasks that compute the scores."""
    target_ratings = unique_ratings(targets)
    cooc = restricted_cooccurrence(records, target_ratings)
    return best_scores(item_scores(target_ratings, cooc, rated_items(records, target_ratings), n), n)


def rated_items(records: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, item_id), once each, of what the users that occur in ``users`` have rated."""
    return records.select("user_id", "item_id").join(users.select("user_id").distinct(), "user_id", "left_semi").distinct()


def top_unrated(scores: DataFrame, records: DataFrame, n: int = 10, targets: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, item_id, score): each user's n best items they have not rated.

    Only the scored users' rated items are needed, so those are semi-joined to the scored
    users before the anti-join instead of shuffling every user's pairs. ``targets``, the ratings
    that were scored, names these users without computing the scores a second time.
    """
    rated = rated_items(records, targets if targets is not None else scores)
    return best_scores(scores.join(rated, ["user_id", "item_id"], "left_anti"), n)


def best_scores(scores: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score): each user's n best items, the smaller of equally good ones first."""
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int"), "item_id", "score")
    )


def top_cooccurring(cooc: DataFrame, n: int = 10) -> DataFrame:
    """(item_id, rank, other_item_id, n): for each item the n others most often co-rated."""
    w = Window.partitionBy("item_id").orderBy(F.col("n").desc(), F.col("other_item_id").asc())
    return (
        cooc.where(F.col("item_id") != F.col("other_item_id"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("item_id", F.col("rank").cast("int"), "other_item_id", "n")
    )


def item_rating_counts(records: DataFrame) -> DataFrame:
    """(item_id, ratings, users, mean_rating) per item, repeats counted in the mean."""
    return records.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.avg("rating").alias("mean_rating"),
    )


def best_rated(targets: DataFrame) -> DataFrame:
    """(user_id, hidden_item_id): the best-rated item of users with two or more, the smaller one
    of equally rated items. ``targets`` has one rating per user and item."""
    best = F.max_by("item_id", F.struct("rating", (-F.col("item_id")).alias("_smaller")))
    users = targets.groupBy("user_id").agg(best.alias("hidden_item_id"), F.count(F.lit(1)).alias("_items"))
    return users.where("_items >= 2").drop("_items")


def without_hidden(rows: DataFrame, hidden: DataFrame) -> DataFrame:
    """Rows of (user_id, item_id, ...) that are not about a user's hidden item."""
    names = hidden.select("user_id", F.col("hidden_item_id").alias("item_id"))
    return rows.join(names, ["user_id", "item_id"], "left_anti")


def hidden_scores(scores: DataFrame, hidden: DataFrame) -> DataFrame:
    """(user_id, _hidden, _score): the positive scores of the users' hidden items."""
    names = hidden.withColumnRenamed("hidden_item_id", "item_id")
    return scores.where("score > 0").join(names, ["user_id", "item_id"]).select(
        "user_id", F.col("item_id").alias("_hidden"), F.col("score").alias("_score"))


def hidden_ranks(scores: DataFrame, own: DataFrame, hidden: DataFrame) -> DataFrame:
    """(user_id, hidden_item_id, hidden_rank): where each hidden item stands among the user's
    unrated items of a positive score; null if it has none.

    ``scores`` are those of unrated items, ``own`` their ``hidden_scores``. The rank is one more
    than the number of better items, so no user's scores are sorted. Callers write ``own`` first:
    Spark then knows that it is small and need not shuffle the scores.
    """
    better = (F.col("score") > F.col("_score")) | ((F.col("score") == F.col("_score")) & (F.col("item_id") < F.col("_hidden")))
    ahead = scores.join(own, "user_id").where(better)
    n_ahead = ahead.groupBy("user_id").agg(F.count(F.lit(1)).alias("_ahead"))
    ranks = own.join(n_ahead, "user_id", "left").select("user_id", (F.coalesce("_ahead", F.lit(0)) + 1).alias("hidden_rank"))
    return hidden.join(ranks, "user_id", "left").select("user_id", "hidden_item_id", "hidden_rank")


def item_exposure(records: DataFrame, recommended: DataFrame) -> DataFrame:
    """(item_id, raters, recommended_to): distinct users who rated each item, and rows of
    ``recommended`` (one per user and item) that hold it."""
    raters = records.select("user_id", "item_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    lists = recommended.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return raters.join(lists, "item_id", "left").select("item_id", "raters", F.coalesce("n", F.lit(0)).alias("recommended_to"))
