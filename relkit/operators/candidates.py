"""Lectors and helping firms to invite for classes that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relkit.functions.temporal import parse_minute_timestamp
from relkit.operators.ids import number_rows
from relkit.operators.reports import rating_by_duty
from relkit.operators.spread import TASK_ROWS, tasks_for
from relkit.sources.store import write_and_read


def _in_buckets(spans: DataFrame, levels: list[int]) -> DataFrame:
    """One row per level and bucket of 2**level seconds that a span (s, f) touches, at its own
    level, the first as long as the span, and those above: two buckets a level at most."""
    width = lambda level: F.pow(F.lit(2.0), level).cast("long")
    bucket = lambda at: F.floor(at / width(F.col("level")))
    own = F.ceil(F.log2(F.col("f") - F.col("s"))).cast("int")
    return (spans.withColumn("own", own)
            .withColumn("level", F.explode(F.filter(F.array(*map(F.lit, levels)), lambda level: level >= F.col("own"))))
            .withColumn("bucket", F.explode(F.sequence(bucket(F.col("s")), bucket(F.col("f") - 1)))))


def _levels(*spans: DataFrame) -> list[int]:
    own = F.ceil(F.log2(F.col("f") - F.col("s"))).cast("int").alias("own")
    return sorted({r["own"] for df in spans for r in df.select(own).distinct().collect()})  # 40 at most


def lector_candidates(spark: SparkSession, master_class: DataFrame, person: DataFrame, rating: DataFrame,
                      places: int = 5, first_ranks: int = 32) -> DataFrame:
    """(id_master_class, place_no, id_lector, rating): for each coming class without a known
    lector, the best-rated people who lead classes and are free at its time.

    A class takes part if its start and finish parse and finish is later; someone is busy
    if a class they lead overlaps.  People are ranked once.  Each class first looks at the
    ``first_ranks`` best; only classes that find too few free ones look at four times as
    many, and so on to the last, so that not every class meets every lector."""
    seconds = lambda c: F.unix_timestamp(parse_minute_timestamp(c).cast("timestamp"))
    known = person.select(F.col("id").alias("id_lector")).distinct()
    timed = master_class.select("id", "id_lector", "spend", seconds("start").alias("s"), seconds("finish").alias("f")).where("f > s")
    todo = write_and_read(spark, timed.where(~F.coalesce("spend", F.lit(False))).join(known, "id_lector", "left_anti")
                          .select("id", "s", "f"), "open-classes")
    leaders = master_class.select("id_lector").distinct().join(known, "id_lector")
    rated = rating_by_duty(person, rating, "lector").select(F.col("id").alias("id_lector"), "rating")
    order = F.struct(F.coalesce(-F.col("rating"), F.lit(float("inf"))), "id_lector")
    ranked = write_and_read(spark, number_rows(spark, leaders.join(rated, "id_lector", "left").withColumn("order", order), "order", 1,
                                               id_col="rank").select("rank", "id_lector", "rating"), "ranked-lectors")
    led = write_and_read(spark, timed.join(ranked, "id_lector").select("rank", "s", "f"), "led-classes")
    levels, n = _levels(todo, led), ranked.count()
    found, ranks = [], first_ranks
    while True:
        a = _in_buckets(todo, levels)
        b = _in_buckets(led.where(F.col("rank") <= ranks), levels)
        # a pair meets at the level of its longer span, where that one is at its own level
        long, short = F.col("level") == F.col("own"), F.col("level") > F.col("own")
        overlap = ((F.col("a.level") == F.col("b.level")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.s") < F.col("b.f")) & (F.col("b.s") < F.col("a.f")))
        meet = lambda a, b: a.alias("a").join(b.alias("b"), overlap).select("a.id", "b.rank")
        busy = meet(a.where(long), b).union(meet(a.where(short), b.where(long))).distinct()
        place = F.row_number().over(Window.partitionBy("id").orderBy("rank"))
        free = (todo.select("id", F.explode(F.expr(f"sequence(1L, {max(1, min(ranks, n))}L)")).alias("rank"))
                .join(busy, ["id", "rank"], "left_anti").withColumn("place_no", place).where(F.col("place_no") <= places))
        free = write_and_read(spark, free, "free-lectors")
        found.append(free)
        if ranks >= n:
            break
        enough = free.where(F.col("place_no") == places).select("id")
        found[-1] = free.join(enough, "id", "left_semi")
        todo, ranks = write_and_read(spark, todo.join(enough, "id", "left_anti"), "open-classes"), 4 * ranks
        if todo.isEmpty():
            break
    chosen = found[0]
    for more in found[1:]:
        chosen = chosen.unionByName(more)
    return chosen.join(ranked, "rank").select(F.col("id").alias("id_master_class"), "place_no", "id_lector", "rating")


def sponsor_candidates(master_class: DataFrame, places: int = 5) -> DataFrame:
    """(id_master_class, place_no, firm, matches): for each coming class without a helping firm,
    the firms that helped most with classes on the same subject.

    A firm has one match for each class it helped and each word that the two subjects
    share; ties go to the first firm by code points.  Subjects are compared as sets of
    lower-case words.  Classes with the same words are answered once, and firms are counted
    per word before they meet them."""
    words = F.array_sort(F.array_distinct(F.transform(
        F.regexp_extract_all("subject", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)))
    firm = F.when(F.col("helper_firms").rlike(r"[^\p{IsWhite_Space}]"), F.col("helper_firms"))
    classes = master_class.select("id", "spend", words.alias("words"), firm.alias("firm")).where(F.size("words") > 0)
    helped = (classes.where(F.col("firm").isNotNull()).groupBy("words", "firm").agg(F.count("*").alias("n"))
              .select(F.explode("words").alias("word"), "firm", "n").groupBy("word", "firm").agg(F.sum("n").alias("n")))
    open_classes = classes.where(F.col("firm").isNull() & ~F.coalesce("spend", F.lit(False)))
    open_classes = open_classes.withColumn("subject", F.array_join("words", " "))
    matches = _firm_matches(open_classes.select("subject", "words").distinct().select("subject", F.explode("words").alias("word")), helped)
    best = Window.partitionBy("subject").orderBy(F.desc("matches"), "firm")
    chosen = matches.withColumn("place_no", F.row_number().over(best)).where(F.col("place_no") <= places)
    return (open_classes.select(F.col("id").alias("id_master_class"), "subject").join(chosen, "subject")
            .select("id_master_class", "place_no", "firm", "matches"))


def _firm_matches(asked: DataFrame, helped: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """(subject, firm, matches) for the words of subjects (subject, word) and firms (word, firm, n).

    A few words can bring very many subjects and firms together, so their number decides over
    how many tasks the subjects are dealt."""
    met = (asked.groupBy("word").agg(F.count("*").alias("subjects")).join(
        helped.groupBy("word").agg(F.count("*").alias("firms")), "word").agg(F.sum(F.col("subjects") * F.col("firms"))).first()[0])
    tasks = tasks_for(asked, met or 0, task_rows)
    return (asked.repartition(tasks, "subject", "word").join(helped, "word").select("subject", "firm", "n")
            .repartition(tasks, "subject").groupBy("subject", "firm").agg(F.sum("n").alias("matches")))
