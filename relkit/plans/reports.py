"""Report jobs over a folder of the service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relkit.operators import audience as A
from relkit.operators import candidates as C
from relkit.operators import reports as R
from relkit.operators import similar as S
from relkit.plans.quality import temporal_sql as _temporal_sql
from relkit.sources.tables import read_table


def lectors_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.lectors_rating(t("person"), t("rating_evaluation"))


def lectors_rating_table(spark: SparkSession, tables_dir: str,
                         function_name: str = "get_lectors_rating_table") -> DataFrame:
    """Registers the SQL table function and returns ``SELECT * FROM fn()``."""
    t = lambda n: read_table(spark, tables_dir, n)
    name = R.register_lectors_rating_function(spark, t("person"), t("rating_evaluation"), function_name)
    return spark.sql(f"SELECT name, sername, rating FROM {name}()")


def organizers_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.organizers_rating(t("person"), t("rating_evaluation"))


def comments_for_person(spark: SparkSession, tables_dir: str, id_num: int = 1) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.comments_for_person(t("person"), t("comments"), t("person_comment"), id_num)


def likes_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.likes_per_class(t("master_class"), t("like_to_master_class"))


def top_master_classes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.top_master_classes(t("master_class"), t("like_to_master_class"), k)


def cohort_visitors(spark: SparkSession, tables_dir: str, edu: str = "Kelvar University") -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.cohort_visitors(t("master_class"), t("visit"), t("person"), edu)


def cohort_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.cohort_matrix(t("master_class"), t("visit"), t("person"))


def class_lector_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.class_lector_join(t("master_class"), t("person"))


def class_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.class_overview(t("master_class"), t("person"), t("visit"),
                            t("like_to_master_class"), t("rating_evaluation"))


def person_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.person_activity(t("person"), t("visit"), t("like_to_master_class"), t("rating_evaluation"),
                             t("comments"), t("person_comment"), t("messages"))


def lector_search(spark: SparkSession, tables_dir: str, q: str = "university") -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.lector_search(t("person"), t("master_class"), t("rating_evaluation"), q)


def organizer_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.organizer_classes(t("master_class"), t("visit"))


def classes_by_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.classes_by_street(read_table(spark, tables_dir, "master_class"))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_visitors(read_table(spark, tables_dir, "visit"))


def approx_top_liked_classes(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.top_liked_classes(read_table(spark, tables_dir, "like_to_master_class"), k)


# ---- reference SQL (DuckDB dialect, tables as views under their own names) ----------------

LECTORS_RATING_SQL = """
SELECT p.name, p.sername, r.rating
FROM (SELECT id_evaluated_person AS id, avg("count") AS rating FROM rating_evaluation
      WHERE type_duty = 'lector' GROUP BY 1) r
JOIN person p ON p.id = r.id"""

ORGANIZERS_RATING_SQL = """
SELECT p.id, p.name, p.sername, r.rating
FROM (SELECT id_evaluated_person AS id, avg("count") AS rating FROM rating_evaluation
      WHERE type_duty = 'organizer' GROUP BY 1) r
JOIN person p ON p.id = r.id"""

COMMENTS_FOR_PERSON_SQL = """
SELECT a.name, c.comment_text
FROM person_comment pc JOIN comments c ON pc.id_comment = c.id JOIN person a ON c.id_commentator = a.id
WHERE pc.id_person = 1"""

LIKES_PER_CLASS_SQL = """
SELECT m.subject, count(l.id_master_class) AS count
FROM master_class m LEFT JOIN like_to_master_class l ON l.id_master_class = m.id
GROUP BY m.id, m.subject
UNION ALL
SELECT NULL AS subject, count(l.id_master_class) AS count
FROM like_to_master_class l
WHERE NOT EXISTS (SELECT 1 FROM master_class m WHERE m.id = l.id_master_class)
HAVING count(*) > 0"""

TOP_MASTER_CLASSES_SQL = """
WITH counted AS (
  SELECT m.id, m.subject, count(l.id_master_class) AS n
  FROM master_class m LEFT JOIN like_to_master_class l ON l.id_master_class = m.id
  GROUP BY m.id, m.subject
  UNION ALL
  SELECT NULL, NULL, count(l.id_master_class) FROM like_to_master_class l
  WHERE NOT EXISTS (SELECT 1 FROM master_class m WHERE m.id = l.id_master_class)
  HAVING count(*) > 0)
SELECT subject, n AS rating FROM counted ORDER BY n DESC, id ASC NULLS LAST LIMIT 5"""

COHORT_VISITORS_SQL = """
SELECT m.subject, v.n AS count
FROM (SELECT id_master_class, count(*) AS n FROM visit
      WHERE id_person IN (SELECT id FROM person WHERE education = 'Kelvar University')
      GROUP BY 1) v
JOIN master_class m ON m.id = v.id_master_class"""

COHORT_MATRIX_SQL = """
SELECT p.education, v.id_master_class, m.subject, count(*) AS visits
FROM visit v JOIN person p ON p.id = v.id_person JOIN master_class m ON m.id = v.id_master_class
WHERE p.education IS NOT NULL
GROUP BY p.education, v.id_master_class, m.subject"""

CLASS_LECTOR_JOIN_SQL = """
SELECT m.*, p.id AS lector_id, p.education AS lector_education, p.cv AS lector_cv, p.name AS lector_name,
       p.sername AS lector_sername, p.login AS lector_login, p.password AS lector_password,
       p.telephone AS lector_telephone, p.birthday AS lector_birthday, p.email AS lector_email,
       p.photo AS lector_photo, p.comments_count AS lector_comments_count,
       p.description_info AS lector_description_info
FROM master_class m JOIN person p ON m.id_lector = p.id"""

CLASS_OVERVIEW_SQL = """
SELECT m.id, m.subject, p.name AS lector_name, p.sername AS lector_sername,
       coalesce(v.visits, 0) AS visits, coalesce(v.visitors, 0) AS visitors,
       coalesce(l.likes, 0) AS likes, r.rating AS lector_rating
FROM master_class m
LEFT JOIN person p ON p.id = m.id_lector
LEFT JOIN (SELECT id_master_class, count(*) AS visits, count(DISTINCT id_person) AS visitors
           FROM visit GROUP BY 1) v ON v.id_master_class = m.id
LEFT JOIN (SELECT id_master_class, count(*) AS likes FROM like_to_master_class GROUP BY 1) l
       ON l.id_master_class = m.id
LEFT JOIN (SELECT id_evaluated_person, avg("count") AS rating FROM rating_evaluation
           WHERE type_duty = 'lector' GROUP BY 1) r ON r.id_evaluated_person = m.id_lector"""

PERSON_ACTIVITY_SQL = """
SELECT p.id,
  (SELECT count(DISTINCT v.id_master_class) FROM visit v WHERE v.id_person = p.id) AS classes_visited,
  (SELECT count(*) FROM like_to_master_class l WHERE l.id_evaluator_person = p.id) AS likes_given,
  (SELECT count(*) FROM rating_evaluation r WHERE r.id_evaluator_person = p.id) AS ratings_given,
  (SELECT count(*) FROM comments c WHERE c.id_commentator = p.id) AS comments_written,
  (SELECT count(*) FROM person_comment pc WHERE pc.id_person = p.id) AS comments_received,
  (SELECT count(*) FROM messages s WHERE s.id_sender = p.id) AS messages_sent,
  (SELECT count(*) FROM messages s WHERE s.id_recipient = p.id) AS messages_received
FROM person p"""

LECTOR_SEARCH_SQL = """
SELECT p.id, p.name, p.sername, c.classes, r.rating
FROM person p
JOIN (SELECT id_lector, count(*) AS classes FROM master_class WHERE id_lector IS NOT NULL GROUP BY 1) c
  ON c.id_lector = p.id
LEFT JOIN (SELECT id_evaluated_person, avg("count") AS rating FROM rating_evaluation
           WHERE type_duty = 'lector' GROUP BY 1) r ON r.id_evaluated_person = p.id
WHERE coalesce(contains(lower(p.education), 'university'), false)
   OR coalesce(contains(lower(p.cv), 'university'), false)"""

ORGANIZER_CLASSES_SQL = """
WITH vc AS (SELECT id_master_class, count(*) AS n FROM visit GROUP BY 1),
     mc AS (SELECT m.id, m.id_creater, coalesce(vc.n, 0) AS n
            FROM master_class m LEFT JOIN vc ON vc.id_master_class = m.id WHERE m.id_creater IS NOT NULL)
SELECT id_creater, count(*) AS classes, sum(n)::BIGINT AS visits, first(id ORDER BY n DESC, id ASC) AS busiest_class
FROM mc GROUP BY id_creater"""


def class_catchment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.class_catchment(read_table(spark, tables_dir, "master_class"), read_table(spark, tables_dir, "visit"))


def visitors_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.visitors_history(read_table(spark, tables_dir, "master_class"), read_table(spark, tables_dir, "visit_changes"))


def lector_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return C.lector_candidates(spark, t("master_class"), t("person"), t("rating_evaluation"))


LECTOR_CANDIDATES_SQL = f"""
WITH timed AS (
  SELECT * FROM (SELECT id, id_lector, spend, {_temporal_sql('start')} AS s, {_temporal_sql('finish')} AS f FROM master_class)
  WHERE f > s),
candidates AS (
  SELECT p.id, r.rating FROM person p
  LEFT JOIN (SELECT id_evaluated_person AS id, avg("count") AS rating FROM rating_evaluation
             WHERE type_duty = 'lector' GROUP BY 1) r ON r.id = p.id
  WHERE p.id IN (SELECT id_lector FROM master_class)),
open AS (SELECT * FROM timed t WHERE spend IS NOT TRUE AND NOT EXISTS (SELECT 1 FROM person p WHERE p.id = t.id_lector)),
busy AS (SELECT DISTINCT o.id, t.id_lector FROM open o JOIN timed t ON t.s < o.f AND o.s < t.f),
free AS (SELECT o.id AS id_master_class, c.id AS id_lector, c.rating FROM open o CROSS JOIN candidates c
         WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.id = o.id AND b.id_lector = c.id))
SELECT id_master_class, row_number() OVER (PARTITION BY id_master_class ORDER BY rating DESC NULLS LAST, id_lector) AS place_no,
       id_lector, rating FROM free QUALIFY place_no <= 5"""


def organizer_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated organiser with all comments about them, from the two SQL functions."""
    t = lambda n: read_table(spark, tables_dir, n)
    R.register_report_functions(spark, t("person"), t("rating_evaluation"), t("comments"), t("person_comment"))
    return spark.sql("""
        SELECT o.id, o.name, o.sername, o.rating, c.name AS author, c.comment_text
        FROM get_organizers_rating() o LEFT JOIN LATERAL comments_for_person(o.id) c""")


ORGANIZER_FEEDBACK_SQL = f"""
SELECT o.*, c.name AS author, c.comment_text
FROM ({ORGANIZERS_RATING_SQL}) o
LEFT JOIN (SELECT pc.id_person, a.name, c.comment_text
           FROM person_comment pc JOIN comments c ON pc.id_comment = c.id JOIN person a ON c.id_commentator = a.id) c
  ON c.id_person = o.id"""


def lector_schedule_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lector_schedule_conflicts(read_table(spark, tables_dir, "master_class"))


def message_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.message_threads(read_table(spark, tables_dir, "messages"))


MESSAGE_THREADS_SQL = """
SELECT least(id_sender, id_recipient) AS person_a, greatest(id_sender, id_recipient) AS person_b,
       count(*) AS messages, min(date_of_sending) AS first_sent, max(date_of_sending) AS last_sent
FROM messages WHERE id_sender IS NOT NULL AND id_recipient IS NOT NULL GROUP BY 1, 2"""


def monthly_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return R.monthly_attendance(t("master_class"), t("visit"))

MONTHLY_ATTENDANCE_SQL = f"""
WITH classes AS (SELECT id, CAST(date_trunc('month', {_temporal_sql('start')}) AS DATE) AS month FROM master_class),
     c AS (SELECT * FROM classes WHERE month IS NOT NULL)
SELECT c.month, count(DISTINCT c.id) AS classes, count(v.id_master_class) AS visits,
       count(DISTINCT v.id_person) AS visitors
FROM c LEFT JOIN visit v ON v.id_master_class = c.id GROUP BY c.month"""


def similar_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.similar_classes(spark, read_table(spark, tables_dir, "master_class"), read_table(spark, tables_dir, "visit"))


SIMILAR_CLASSES_SQL = """
WITH v AS (SELECT DISTINCT id_master_class AS id, id_person FROM visit
           WHERE id_person IS NOT NULL AND id_master_class IN (SELECT id FROM master_class)),
     sizes AS (SELECT id, count(*) AS n FROM v GROUP BY id),
     pairs AS (SELECT a.id, b.id AS similar_id, count(*) AS shared
               FROM v a JOIN v b ON a.id_person = b.id_person AND a.id <> b.id GROUP BY ALL),
     scored AS (SELECT p.*, shared / (a.n + b.n - shared) AS similarity
                FROM pairs p JOIN sizes a ON a.id = p.id JOIN sizes b ON b.id = p.similar_id)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, similar_id) AS place_no, similar_id, shared, similarity
FROM scored QUALIFY place_no <= 5"""


def recommend_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = lambda n: read_table(spark, tables_dir, n)
    return S.recommend_classes(spark, t("person"), t("master_class"), t("visit"))


RECOMMEND_CLASSES_SQL = f"""
WITH suggested AS ({SIMILAR_CLASSES_SQL}),
visited AS (SELECT DISTINCT id_person, id_master_class AS id FROM visit WHERE id_person IN (SELECT id FROM person)),
scored AS (
  SELECT v.id_person, s.similar_id AS id_master_class, count(*) AS supporters,
         round(round(sum(s.similarity::DECIMAL(20, 18)), 15), 9)::DOUBLE AS score
  FROM visited v JOIN suggested s ON s.id = v.id JOIN master_class m ON m.id = s.similar_id AND m.spend IS NOT TRUE
  WHERE NOT EXISTS (SELECT 1 FROM visited w WHERE w.id_person = v.id_person AND w.id = s.similar_id)
  GROUP BY ALL)
SELECT id_person, row_number() OVER (PARTITION BY id_person ORDER BY score DESC, id_master_class) AS place_no,
       id_master_class, score, supporters
FROM scored QUALIFY place_no <= 5"""


def sponsor_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.sponsor_candidates(read_table(spark, tables_dir, "master_class"))


SPONSOR_CANDIDATES_SQL = r"""
WITH classes AS (
  SELECT id, spend, CASE WHEN regexp_matches(helper_firms, '\S') THEN helper_firms END AS firm,
         list_distinct(list_transform(regexp_extract_all(subject, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM master_class),
words AS (SELECT id, spend, firm, unnest(words) AS word FROM classes),
helped AS (SELECT word, firm, count(*) AS n FROM words WHERE firm IS NOT NULL GROUP BY ALL),
matched AS (SELECT w.id, h.firm, sum(h.n)::BIGINT AS matches FROM words w JOIN helped h ON h.word = w.word
            WHERE w.firm IS NULL AND w.spend IS NOT TRUE GROUP BY ALL)
SELECT id AS id_master_class, row_number() OVER (PARTITION BY id ORDER BY matches DESC, firm) AS place_no, firm, matches
FROM matched QUALIFY place_no <= 5"""


def visitor_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.visitor_addresses(read_table(spark, tables_dir, "person"), read_table(spark, tables_dir, "visit"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.visitor_retention(read_table(spark, tables_dir, "master_class"), read_table(spark, tables_dir, "visit"))


VISITOR_RETENTION_SQL = f"""
WITH classes AS (SELECT id, CAST(date_trunc('month', {_temporal_sql('start')}) AS DATE) AS month FROM master_class),
seen AS (SELECT DISTINCT v.id_person, c.month FROM visit v JOIN classes c ON c.id = v.id_master_class
         WHERE v.id_person IS NOT NULL AND c.month IS NOT NULL),
cohorts AS (SELECT month, min(month) OVER (PARTITION BY id_person) AS cohort FROM seen)
SELECT cohort, date_diff('month', cohort, month) AS months_since, count(*) AS visitors,
       count(*) / max(count(*) FILTER (month = cohort)) OVER (PARTITION BY cohort) AS share
FROM cohorts GROUP BY cohort, month"""
