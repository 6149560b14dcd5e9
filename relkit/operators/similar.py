"""Classes whose visitors overlap, and what to recommend to a visitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.operators.spread import tasks_for
from relkit.sources.store import write_and_read

#: A task holds the pairs that it sends as entries of arrays, and those that it counts as rows of their own.
PAIRS_SENT_BY_TASK, PAIRS_COUNTED_BY_TASK = 2_000_000, 500_000


def class_visitors(spark: SparkSession, master_class: DataFrame, visit: DataFrame) -> DataFrame:
    """(id, person), written: the different people who visited each class in ``master_class``."""
    visitors = (visit.select(F.col("id_master_class").alias("id"), F.col("id_person").alias("person"))
                .where("id is not null and person is not null").distinct()
                .join(master_class.select("id").distinct(), "id", "left_semi"))
    return write_and_read(spark, visitors, "class-visitors")


def similar_classes(spark: SparkSession, master_class: DataFrame, visit: DataFrame, places: int = 5,
                    busy: int = 200, visitors: DataFrame | None = None) -> DataFrame:
    """(id, place_no, similar_id, shared, similarity): for each class, the ``places`` others with
    the highest part of common visitors among all visitors of the two, ties by smaller id.

    Visitors of up to ``busy`` classes bring every two of their classes together.  Those of
    more classes would make too many pairs, so classes are grouped by the set of busy
    visitors they have.  A class that has only busy visitors in common with the members of
    such a group shares the same number with each, so the members with the fewest visitors
    are the most similar, and only ``places`` + 1 of them are looked at.

    ``visitors`` is what :func:`class_visitors` gives for these tables, if it is there already."""
    if visitors is None:
        visitors = class_visitors(spark, master_class, visit)
    people = write_and_read(spark, visitors.groupBy("person").agg(F.count("*").alias("n")), "classes-visited")
    busy_people = people.where(F.col("n") > busy).select("person")

    held = (visitors.join(busy_people, "person", "left_semi").groupBy("id")
            .agg(F.sort_array(F.collect_list("person")).alias("busy")))
    groups = write_and_read(spark, held.groupBy("busy").agg(F.min("id").alias("own"), F.collect_list("id").alias("ids")), "busy-groups")
    grouped = not groups.isEmpty()
    classes = visitors.groupBy("id").agg(F.count("*").alias("size"))
    if grouped:
        classes = classes.join(groups.select("own", F.explode("ids").alias("id")), "id", "left")
    classes = write_and_read(spark, classes, "class-sizes")

    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    nearest = lambda pairs: (pairs.withColumn("similarity", _similarity()).withColumn("place_no", F.row_number().over(best))
                             .where(F.col("place_no") <= places))
    pairs = _pairs_in_common(visitors.join(busy_people, "person", "left_anti"), classes,
                             people.where(F.col("n") <= busy).agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0, places)
    if not grouped:
        found = nearest(_both_ways(pairs))
    else:
        member = groups.select("own", F.explode("busy").alias("person"))
        met = write_and_read(spark, member.withColumnRenamed("own", "own_a").join(member.withColumnRenamed("own", "own_b"), "person")
                             .groupBy("own_a", "own_b").agg(F.count("*").alias("common")), "busy-in-common")
        both_busy = F.col("own_a").isNotNull() & F.col("own_b").isNotNull()
        pairs = (pairs.where(both_busy).join(met, ["own_a", "own_b"], "left")
                 .withColumn("shared", F.col("shared") + F.coalesce("common", F.lit(0))).select(*pairs.columns)
                 .unionByName(pairs.where(~both_busy)))
        fewest = Window.partitionBy("own").orderBy("size", "id")
        first = (classes.where(F.col("own").isNotNull()).withColumn("place", F.row_number().over(fewest))
                 .where(F.col("place") <= places + 1))
        side = lambda rows, x: rows.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("own").alias(f"own_{x}"))
        through_busy = (side(classes, "a").join(met, "own_a").join(side(first, "b"), "own_b").where("a != b")
                        .withColumnRenamed("common", "shared"))
        # a pair found in both ways has its full number in the first, and a lower one in the second
        columns = ["a", "b", "size_a", "size_b"]
        found = nearest(nearest(_both_ways(pairs)).select(*columns, "shared").unionByName(through_busy.select(*columns, "shared"))
                        .groupBy(*columns).agg(F.max("shared").alias("shared")))
    return found.select(F.col("a").alias("id"), "place_no", F.col("b").alias("similar_id"), "shared", "similarity")


def _similarity() -> Column:
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))


def _pairs_in_common(visitors: DataFrame, classes: DataFrame, expected: int, places: int = 5) -> DataFrame:
    """(a, b, size_a, size_b, shared, near) for every two classes with common visitors, once, and the
    other columns of ``classes`` as for size.

    ``expected`` is how many pairs the visitors (id, person) bring together, repeats counted.
    Each visitor sends one row to each of their classes, with the larger ones among the others.
    So a pair is moved as an entry of an array, and the most popular classes receive the least.

    ``near`` is a size: both classes share a visitor with ``places`` others no larger than that.
    It is NULL if no common visitor has been to so many classes."""
    facts = ["size", "id", *(c for c in classes.columns if c not in ("size", "id"))]
    visited = (visitors.join(classes, "id").repartition(tasks_for(visitors, expected, PAIRS_SENT_BY_TASK), "person")
               .groupBy("person").agg(F.sort_array(F.collect_list(F.struct(*facts))).alias("visited")))
    larger = lambda name: F.slice(f"visited.{name}", F.col("pos") + 2, F.size("visited")).alias(name)
    sent = (visited.select("visited", F.get("visited.size", F.lit(places)).alias("near"), F.posexplode("visited").alias("pos", "one"))
            .where(F.col("pos") + 1 < F.size("visited"))
            .select("near", *(F.col(f"one.{c}").alias(f"{c}_a") for c in facts), *map(larger, facts)))
    pair = [*(f"{c}_a" for c in facts), *(F.col(f"other.{c}").alias(f"{c}_b") for c in facts)]
    return (sent.repartition(tasks_for(sent, expected, PAIRS_COUNTED_BY_TASK), "id_a")
            .select("near", *(f"{c}_a" for c in facts), F.explode(F.arrays_zip(*facts)).alias("other"))
            .groupBy(*pair).agg(F.count("*").alias("shared"), F.min("near").alias("near"))
            .withColumnsRenamed({"id_a": "a", "id_b": "b"}))


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair from the side of either class, unless the class has enough others that are more similar.

    A class shares at least one visitor with each of the others that ``near`` tells of."""
    way = lambda x, y: F.when(F.col("near").isNull() | (_similarity() >= 1 / (F.col(f"size_{x}") + F.col("near") - 1)), F.struct(
        F.col(x).alias("a"), F.col(y).alias("b"), F.col(f"size_{x}").alias("size_a"), F.col(f"size_{y}").alias("size_b"), "shared"))
    return pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("pair")).where("pair is not null").select("pair.*")


def recommend_classes(spark: SparkSession, person: DataFrame, master_class: DataFrame, visit: DataFrame,
                      places: int = 5) -> DataFrame:
    """(id_person, place_no, id_master_class, score, supporters): for each person, the coming
    classes that the classes they have visited suggest most.

    Each visited class suggests the few classes most similar to it (:func:`similar_classes`).
    The score is the sum of these similarities to 9 decimals, ties by smaller id.  It is
    added up in decimals, so it does not depend on the order of rows."""
    coming = master_class.where(~F.coalesce("spend", F.lit(False))).select(F.col("id").alias("similar_id"))
    visitors = class_visitors(spark, master_class, visit)
    # a coming class suggests itself without a similarity, which tells that its visitors know it
    suggested = (similar_classes(spark, master_class, visit, visitors=visitors).join(coming, "similar_id", "left_semi")
                 .select("id", "similar_id", "similarity")
                 .unionByName(coming.select(F.col("similar_id").alias("id"), "similar_id", F.lit(None).cast("double").alias("similarity")))
                 .groupBy("id").agg(F.collect_list(F.struct("similar_id", "similarity")).alias("suggested"))
                 .select("id", "suggested.similar_id", "suggested.similarity"))
    suggested = write_and_read(spark, suggested, "suggested-classes")

    # each visit takes its suggestions along in arrays, and all else happens where the person's visits meet
    expected = visitors.count() * 6  # five similar classes, and the class itself
    offered = (visitors.repartition(tasks_for(visitors, expected, PAIRS_SENT_BY_TASK), "id").join(suggested, "id")
               .repartition(tasks_for(visitors, expected, PAIRS_COUNTED_BY_TASK), "person")
               .select(F.col("person").alias("id_person"), F.explode(F.arrays_zip("similar_id", "similarity")).alias("offer"))
               .select("id_person", F.col("offer.similar_id").alias("id_master_class"), "offer.similarity"))
    score = F.round(F.round(F.sum(F.col("similarity").cast("decimal(20,18)")), 15), 9).cast("double")
    best = Window.partitionBy("id_person").orderBy(F.desc("score"), "id_master_class")
    return (offered.groupBy("id_person", "id_master_class")
            .agg(score.alias("score"), F.count("similarity").alias("supporters"), F.count("*").alias("rows"))
            .where(F.col("supporters") == F.col("rows"))
            .withColumn("place_no", F.row_number().over(best)).where(F.col("place_no") <= places)
            .join(person.select(F.col("id").alias("id_person")), "id_person", "left_semi")
            .select("id_person", "place_no", "id_master_class", "score", "supporters"))
