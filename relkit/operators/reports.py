"""The service's reports: rating leaderboards, likes, cohorts and per-class and
per-person summaries.

Every report aggregates the large side before joining to the parent table:
Catalyst cannot know that a parent key is unique, so a join-then-group plan
would shuffle the full child table twice.  Aggregations on the hot keys (the
popular class, the most rated person) are combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relkit.functions import json as J
from relkit.functions.numeric import exact_mean


def _rating_sums(rating: DataFrame, duty: str) -> DataFrame:
    """Per rated person: number of non-NULL stars and their sum, for one duty
    (compared exactly, case and spaces significant)."""
    return (rating.where(F.col("type_duty") == F.lit(duty))
            .groupBy(F.col("id_evaluated_person").alias("id"))
            .agg(F.sum("count").cast("long").alias("stars_sum"),
                 F.count("count").alias("stars_n"),
                 F.avg("count").alias("rating")))


def rating_by_duty(person: DataFrame, rating: DataFrame, duty: str) -> DataFrame:
    """(id, name, sername, rating) for every person rated in ``duty``, best
    first with NULL means first; ties by id.  One row per person id, so two
    namesakes stay two rows."""
    sums = _rating_sums(rating, duty)
    return (sums.join(person.select("id", "name", "sername"), "id")
            .select("id", "name", "sername", "rating")
            .orderBy(F.col("rating").desc_nulls_first(), F.col("id").asc()))


def lectors_rating(person: DataFrame, rating: DataFrame) -> DataFrame:
    """Mean stars of every person rated as a lector: (name, sername, rating)."""
    return rating_by_duty(person, rating, "lector").select("name", "sername", "rating")


def organizers_rating(person: DataFrame, rating: DataFrame) -> DataFrame:
    """Mean stars of every person rated as an organiser: (id, name, sername, rating)."""
    return rating_by_duty(person, rating, "organizer")


def lectors_rating_exact(person: DataFrame, rating: DataFrame) -> DataFrame:
    """The lector rating with the mean as decimal(30,16), rounded half up."""
    sums = _rating_sums(rating, "lector")
    return (sums.join(person.select("id", "name", "sername"), "id")
            .select("id", "name", "sername", exact_mean("stars_sum", "stars_n").alias("rating"))
            .orderBy(F.col("rating").desc_nulls_first(), F.col("id").asc())
            .select("name", "sername", "rating"))


def register_lectors_rating_function(spark: SparkSession, person: DataFrame, rating: DataFrame,
                                     name: str = "get_lectors_rating_table") -> str:
    """Register the exact lector rating as a SQL table function taking no
    arguments: ``SELECT * FROM get_lectors_rating_table()``."""
    view = f"_{name}_rows"
    lectors_rating_exact(person, rating).createOrReplaceTempView(view)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}()
                  RETURNS TABLE (name STRING, sername STRING, rating DECIMAL(30,16))
                  RETURN SELECT name, sername, rating FROM {view}""")
    return name


def register_report_functions(spark: SparkSession, person: DataFrame, rating: DataFrame, comments: DataFrame,
                              person_comment: DataFrame) -> None:
    """Register two reports as SQL table functions: ``get_organizers_rating()`` and
    ``comments_for_person(id)``."""
    organizers_rating(person, rating).createOrReplaceTempView("_organizers_rating_rows")
    columns = ", ".join(f"{n} {t}" for n, t in spark.table("_organizers_rating_rows").dtypes)
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION get_organizers_rating() RETURNS TABLE ({columns})
                  RETURN SELECT * FROM _organizers_rating_rows""")
    authors = person.select(F.col("id").alias("id_commentator"), "name")
    written = comments.select(F.col("id").alias("id_comment"), "id_commentator", "comment_text")
    (person_comment.join(written, "id_comment").join(authors, "id_commentator")
     .select("id_person", "name", "comment_text").createOrReplaceTempView("_person_comment_rows"))
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION comments_for_person(id_num BIGINT)
                 RETURNS TABLE (name STRING, comment_text STRING)
                 RETURN SELECT r.name, r.comment_text FROM _person_comment_rows r
                        WHERE r.id_person = comments_for_person.id_num""")


def comments_for_person(person: DataFrame, comments: DataFrame, person_comment: DataFrame,
                        id_num: int) -> DataFrame:
    """Comments written about person ``id_num`` with each author's name; comments
    without a known author, and links to unknown comments, drop out."""
    links = person_comment.where(F.col("id_person") == F.lit(id_num)).select("id_comment")
    c = comments.select(F.col("id").alias("id_comment"), "id_commentator", "comment_text")
    authors = person.select(F.col("id").alias("id_commentator"), "name")
    return links.join(c, "id_comment").join(authors, "id_commentator").select("name", "comment_text")


def likes_by_class(master_class: DataFrame, likes: DataFrame) -> DataFrame:
    """(id, subject, count) per class, zero included, plus one row with NULL id
    and subject when any like has a NULL or unknown class; that row counts the
    likes naming an unknown class."""
    per_class = likes.groupBy("id_master_class").agg(F.count(F.lit(1)).alias("n"))
    classes = master_class.select("id", "subject")
    joined = classes.join(per_class, classes["id"] == per_class["id_master_class"], "full")
    known = joined.where(F.col("id").isNotNull()).select(
        "id", "subject", F.coalesce(F.col("n"), F.lit(0)).alias("count"))
    orphans = (joined.where(F.col("id").isNull())
               .agg(F.count(F.lit(1)).alias("groups"),
                    F.sum(F.when(F.col("id_master_class").isNotNull(), F.col("n"))).alias("n"))
               .where(F.col("groups") > 0)
               .select(F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("subject"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count")))
    return known.unionByName(orphans)


def likes_per_class(master_class: DataFrame, likes: DataFrame) -> DataFrame:
    return likes_by_class(master_class, likes).select("subject", "count")


def top_master_classes(master_class: DataFrame, likes: DataFrame, k: int = 5,
                       view_name: str | None = "top_master_classes") -> DataFrame:
    """The ``k`` most liked classes (subject, rating): count descending, ties by
    ascending class id with the unknown-class row last among equals.  Planned
    as a top-k (TakeOrderedAndProject), so no full sort.  Registered as a view."""
    top = (likes_by_class(master_class, likes)
           .orderBy(F.col("count").desc(), F.col("id").asc_nulls_last())
           .limit(k)
           .select("subject", F.col("count").alias("rating")))
    if view_name:
        top.createOrReplaceTempView(view_name)
    return top


def cohort_visitors(master_class: DataFrame, visit: DataFrame, person: DataFrame,
                    edu: str) -> DataFrame:
    """Visits per class by people whose education equals ``edu`` exactly."""
    cohort = person.where(F.col("education") == F.lit(edu)).select(F.col("id").alias("id_person"))
    per_class = (visit.join(cohort, "id_person", "left_semi")
                 .groupBy(F.col("id_master_class").alias("id")).agg(F.count(F.lit(1)).alias("count")))
    return per_class.join(master_class.select("id", "subject"), "id").select("subject", "count")


def cohort_matrix(master_class: DataFrame, visit: DataFrame, person: DataFrame) -> DataFrame:
    """Visits per (education, class) for every education cohort at once."""
    people = person.where(F.col("education").isNotNull()).select(
        F.col("id").alias("id_person"), "education")
    per_cell = (visit.select("id_person", "id_master_class").join(people, "id_person")
                .groupBy("education", "id_master_class").agg(F.count(F.lit(1)).alias("visits")))
    classes = master_class.select(F.col("id").alias("id_master_class"), "subject")
    return per_cell.join(classes, "id_master_class").select("education", "id_master_class", "subject", "visits")


def class_lector_join(master_class: DataFrame, person: DataFrame) -> DataFrame:
    """Every class with all columns of its lector (person columns prefixed
    ``lector_``).  Catalyst picks broadcast or sort-merge from the measured
    size of person; AQE splits the hot lector's partition when sort-merge."""
    lectors = person.select(*[F.col(c).alias(f"lector_{c}") for c in person.columns])
    return master_class.join(lectors, master_class["id_lector"] == lectors["lector_id"])


def class_overview(master_class: DataFrame, person: DataFrame, visit: DataFrame,
                   likes: DataFrame, rating: DataFrame) -> DataFrame:
    """Per class: lector name, visits, distinct visitors, likes and the lector's mean rating."""
    pairs = visit.groupBy("id_master_class", "id_person").agg(F.count(F.lit(1)).alias("n"))
    visits = (pairs.groupBy(F.col("id_master_class").alias("id"))
              .agg(F.sum("n").alias("visits"), F.count("id_person").alias("visitors")))
    like_n = likes.groupBy(F.col("id_master_class").alias("id")).agg(F.count(F.lit(1)).alias("likes"))
    lector_rating = _rating_sums(rating, "lector").select(
        F.col("id").alias("id_lector"), F.col("rating").alias("lector_rating"))
    lectors = person.select(F.col("id").alias("id_lector"), F.col("name").alias("lector_name"),
                            F.col("sername").alias("lector_sername"))
    return (master_class.select("id", "subject", "id_lector")
            .join(lectors, "id_lector", "left")
            .join(visits, "id", "left")
            .join(like_n, "id", "left")
            .join(lector_rating, "id_lector", "left")
            .select("id", "subject", "lector_name", "lector_sername",
                    F.coalesce("visits", F.lit(0)).alias("visits"),
                    F.coalesce("visitors", F.lit(0)).alias("visitors"),
                    F.coalesce("likes", F.lit(0)).alias("likes"),
                    "lector_rating"))


_ACTIVITY = ("classes_visited", "likes_given", "ratings_given", "comments_written",
             "comments_received", "messages_sent", "messages_received")


def person_activity(person: DataFrame, visit: DataFrame, likes: DataFrame, rating: DataFrame,
                    comments: DataFrame, person_comment: DataFrame, messages: DataFrame) -> DataFrame:
    """Per person: classes visited (distinct), likes and ratings given, comments
    written and received, messages sent and received.  All sources are stacked
    into one (id, measure) stream and counted in a single aggregation."""
    def tagged(df, id_col, measure):
        return df.select(F.col(id_col).alias("id"), F.lit(measure).alias("measure"))

    visited = (visit.where(F.col("id_master_class").isNotNull())
               .select("id_person", "id_master_class").distinct())
    stacked = (tagged(visited, "id_person", "classes_visited")
               .unionByName(tagged(likes, "id_evaluator_person", "likes_given"))
               .unionByName(tagged(rating, "id_evaluator_person", "ratings_given"))
               .unionByName(tagged(comments, "id_commentator", "comments_written"))
               .unionByName(tagged(person_comment, "id_person", "comments_received"))
               .unionByName(tagged(messages, "id_sender", "messages_sent"))
               .unionByName(tagged(messages, "id_recipient", "messages_received"))
               .where(F.col("id").isNotNull()))
    counts = stacked.groupBy("id").agg(*[
        F.count(F.when(F.col("measure") == m, 1)).alias(m) for m in _ACTIVITY])
    return (person.select("id").join(counts, "id", "left")
            .select("id", *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in _ACTIVITY]))


def lector_search(person: DataFrame, master_class: DataFrame, rating: DataFrame, q: str) -> DataFrame:
    """Lectors whose education or CV contains ``q`` ignoring case, with the
    number of classes they lead and their mean lector rating."""
    needle = F.lower(F.lit(q.strip()))
    matches = person.where(F.coalesce(F.lower("education").contains(needle), F.lit(False))
                           | F.coalesce(F.lower("cv").contains(needle), F.lit(False)))
    led = (master_class.where(F.col("id_lector").isNotNull())
           .groupBy(F.col("id_lector").alias("id")).agg(F.count(F.lit(1)).alias("classes")))
    rated = _rating_sums(rating, "lector").select("id", "rating")
    return (matches.select("id", "name", "sername").join(led, "id").join(rated, "id", "left")
            .select("id", "name", "sername", "classes", "rating"))


def organizer_classes(master_class: DataFrame, visit: DataFrame) -> DataFrame:
    """Per creator: classes organised, visits drawn, and the busiest class
    (most visits, ties by smallest id)."""
    per_class = visit.groupBy(F.col("id_master_class").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    classes = (master_class.where(F.col("id_creater").isNotNull()).select("id", "id_creater")
               .join(per_class, "id", "left")
               .withColumn("n", F.coalesce("n", F.lit(0))))
    return (classes.groupBy("id_creater")
            .agg(F.count(F.lit(1)).alias("classes"), F.sum("n").alias("visits"),
                 F.min(F.struct((-F.col("n")).alias("neg_visits"), F.col("id").alias("id"))).alias("best"))
            .select("id_creater", "classes", F.col("visits").cast("long").alias("visits"),
                    F.col("best.id").alias("busiest_class")))


def classes_by_street(master_class: DataFrame) -> DataFrame:
    """Number of classes per street, the street read from the JSON place document."""
    return (master_class.select(J.field_string("place", "street").alias("street"))
            .where(F.col("street").isNotNull())
            .groupBy("street").agg(F.count(F.lit(1)).alias("classes")))


def approx_distinct_visitors(visit: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per class, an estimate of the distinct visitors.  HyperLogLog sketches are merged
    map-side: small for a class with few visitors, and never above 2**sketch_bits
    bytes, at which the standard error is below 1 %."""
    return (visit.where(F.col("id_master_class").isNotNull())
            .groupBy("id_master_class")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id_person", sketch_bits)).cast("double").alias("visitors_estimate")))


def top_liked_classes(likes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most liked classes with their like counts.  Counting is a
    partial/final hash aggregation (bounded memory per task, spilling when
    needed) and the top-k is a bounded heap per partition, so the counts are
    exact at no extra cost over a sketch."""
    from pyspark.sql import Window
    counts = (likes.where(F.col("id_master_class").isNotNull())
              .groupBy("id_master_class").agg(F.count(F.lit(1)).cast("double").alias("likes_estimate")))
    top = counts.orderBy(F.col("likes_estimate").desc(), F.col("id_master_class").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("likes_estimate").desc(),
                                                         F.col("id_master_class").asc())).alias("rank"),
                      "id_master_class", "likes_estimate")


def lector_schedule_conflicts(master_class: DataFrame, bucket_seconds: int = 30 * 24 * 3600) -> DataFrame:
    """Classes whose [start, finish) overlaps another class of the same lector.

    With a lector's classes ordered by (start, id), class i overlaps an earlier
    one exactly when it starts before the latest finish among the earlier
    classes, and a later one exactly when the next class starts before it
    finishes, so no pairs are formed.  The order is cut into start-time buckets
    per lector: windows run per (lector, bucket), and bucket summaries (latest
    finish, first start) carry the neighbours across bucket edges, so a busy
    lector is spread over many tasks.  Classes whose start or finish does not
    parse, and classes that take no time (finish not after start), are left out.

    Returns (id_lector, id, start_ts, finish_ts)."""
    from pyspark.sql import Window
    from relkit.functions.temporal import parse_minute_timestamp
    rows = (master_class.where(F.col("id_lector").isNotNull())
            .select("id_lector", "id", parse_minute_timestamp("start").alias("s"),
                    parse_minute_timestamp("finish").alias("f"))
            .where(F.col("s").isNotNull() & F.col("f").isNotNull() & (F.col("f") > F.col("s")))
            .withColumn("b", F.floor(F.unix_timestamp(F.col("s").cast("timestamp")) / F.lit(bucket_seconds))))
    inside = Window.partitionBy("id_lector", "b").orderBy("s", "id")
    rows = (rows.withColumn("prev_f", F.max("f").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("next_s", F.lead("s").over(inside)))
    buckets = rows.groupBy("id_lector", "b").agg(F.max("f").alias("bucket_f"), F.min("s").alias("bucket_s"))
    across = Window.partitionBy("id_lector").orderBy("b")
    buckets = (buckets.withColumn("earlier_f", F.max("bucket_f").over(across.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("later_s", F.lead("bucket_s").over(across))
               .select("id_lector", "b", "earlier_f", "later_s"))
    joined = rows.join(buckets, ["id_lector", "b"])
    latest_before = F.greatest(F.coalesce("prev_f", "earlier_f"), F.coalesce("earlier_f", "prev_f"))
    following = F.coalesce("next_s", "later_s")
    conflict = F.coalesce(F.col("s") < latest_before, F.lit(False)) | F.coalesce(following < F.col("f"), F.lit(False))
    return joined.where(conflict).select("id_lector", "id", F.col("s").alias("start_ts"), F.col("f").alias("finish_ts"))


def message_threads(messages: DataFrame) -> DataFrame:
    """Per unordered pair of people: messages exchanged, first and last date.
    Messages with a NULL sender or recipient belong to no thread."""
    both = messages.where(F.col("id_sender").isNotNull() & F.col("id_recipient").isNotNull())
    return (both.groupBy(F.least("id_sender", "id_recipient").alias("person_a"),
                         F.greatest("id_sender", "id_recipient").alias("person_b"))
            .agg(F.count(F.lit(1)).alias("messages"), F.min("date_of_sending").alias("first_sent"),
                 F.max("date_of_sending").alias("last_sent")))


def monthly_attendance(master_class: DataFrame, visit: DataFrame) -> DataFrame:
    """Per calendar month of class start: classes starting, visit rows naming
    them, and distinct visitors among those rows.  Classes whose start does not
    parse are left out.  Visitors are first reduced to distinct (month, person)
    pairs, so no month's visits are gathered in one task."""
    from relkit.functions.temporal import parse_minute_timestamp
    classes = (master_class.select("id", F.trunc(parse_minute_timestamp("start").cast("date"), "month").alias("month"))
               .where(F.col("month").isNotNull()))
    per_class = visit.groupBy(F.col("id_master_class").alias("id"), "id_person").agg(F.count(F.lit(1)).alias("n"))
    visits = per_class.join(classes, "id")
    people = (visits.where(F.col("id_person").isNotNull()).select("month", "id_person").distinct()
              .groupBy("month").agg(F.count(F.lit(1)).alias("visitors")))
    totals = visits.groupBy("month").agg(F.sum("n").alias("visits"))
    held = classes.groupBy("month").agg(F.count(F.lit(1)).alias("classes"))
    return (held.join(totals, "month", "left").join(people, "month", "left")
            .select("month", "classes", F.coalesce(F.col("visits"), F.lit(0)).cast("long").alias("visits"),
                    F.coalesce(F.col("visitors"), F.lit(0)).alias("visitors")))


def class_pages(master_class: DataFrame, person: DataFrame, master_class_comment: DataFrame, comments: DataFrame) -> DataFrame:
    """(id, subject, organizer, lector, comments): one nested row for each class, with the people
    who organise and lead it and its comments by ascending id.

    A person who is not known is NULL, and a class without comments has an empty list."""
    people = person.select("id", "name", "sername")
    named = lambda role: people.select(F.col("id").alias(f"id_{role}"), F.struct("id", "name", "sername").alias(role))
    authors = people.select(F.col("id").alias("id_commentator"), F.col("name").alias("author"))
    written = comments.select(F.col("id").alias("id_comment"), "id_commentator", "comment_text").join(authors, "id_commentator", "left")
    lists = (master_class_comment.select("id_master_class", "id_comment").distinct().join(written, "id_comment")
             .groupBy(F.col("id_master_class").alias("id"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col("id_comment").alias("id"), "author", "comment_text"))).alias("comments")))
    return (master_class.select("id", "subject", F.col("id_creater").alias("id_organizer"), "id_lector")
            .join(named("organizer"), "id_organizer", "left").join(named("lector"), "id_lector", "left").join(lists, "id", "left")
            .select("id", "subject", "organizer", "lector",
                    F.coalesce("comments", F.array().cast(lists.schema["comments"].dataType)).alias("comments")))
