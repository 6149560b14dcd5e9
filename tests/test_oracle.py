"""Each job against reference SQL run by DuckDB over the same tables."""

import pytest

from relkit.plans import changes, exports, generate, primitives, quality, reports
from tests.conftest import data_dir
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = {
    "lectors_rating": (reports.lectors_rating, reports.LECTORS_RATING_SQL),
    "organizers_rating": (reports.organizers_rating, reports.ORGANIZERS_RATING_SQL),
    "comments_for_person": (reports.comments_for_person, reports.COMMENTS_FOR_PERSON_SQL),
    "likes_per_class": (reports.likes_per_class, reports.LIKES_PER_CLASS_SQL),
    "top_master_classes": (reports.top_master_classes, reports.TOP_MASTER_CLASSES_SQL),
    "cohort_visitors": (reports.cohort_visitors, reports.COHORT_VISITORS_SQL),
    "cohort_matrix": (reports.cohort_matrix, reports.COHORT_MATRIX_SQL),
    "class_lector_join": (reports.class_lector_join, reports.CLASS_LECTOR_JOIN_SQL),
    "class_overview": (reports.class_overview, reports.CLASS_OVERVIEW_SQL),
    "person_activity": (reports.person_activity, reports.PERSON_ACTIVITY_SQL),
    "lector_search": (reports.lector_search, reports.LECTOR_SEARCH_SQL),
    "organizer_classes": (reports.organizer_classes, reports.ORGANIZER_CLASSES_SQL),
    "message_threads": (reports.message_threads, reports.MESSAGE_THREADS_SQL),
    "monthly_attendance": (reports.monthly_attendance, reports.MONTHLY_ATTENDANCE_SQL),
    "similar_classes": (reports.similar_classes, reports.SIMILAR_CLASSES_SQL),
    "recommend_classes": (reports.recommend_classes, reports.RECOMMEND_CLASSES_SQL),
    "sponsor_candidates": (reports.sponsor_candidates, reports.SPONSOR_CANDIDATES_SQL),
    "visitor_retention": (reports.visitor_retention, reports.VISITOR_RETENTION_SQL),
    "lector_candidates": (reports.lector_candidates, reports.LECTOR_CANDIDATES_SQL),
    "organizer_feedback": (reports.organizer_feedback, reports.ORGANIZER_FEEDBACK_SQL),
    "export_query": (exports.export_query, exports.COMMENTS_ON_CLASSES_SQL),
    "merge_duplicate_people": (changes.merge_duplicate_people, changes.MERGE_DUPLICATE_PEOPLE_SQL),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_enum": (quality.check_enum, quality.CHECK_ENUM_SQL),
    "check_predicate": (quality.check_predicate, quality.CHECK_PREDICATE_SQL),
    "check_unique": (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_primary_key": (quality.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_key": (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    "conform_schema": (quality.conform_schema, quality.CONFORM_SCHEMA_SQL),
    "counter_audit": (quality.counter_audit, quality.COUNTER_AUDIT_SQL),
    "backfill_counters": (quality.backfill_counters, quality.BACKFILL_COUNTERS_SQL),
    "parse_temporal": (quality.parse_temporal, quality.PARSE_TEMPORAL_SQL),
    "apply_defaults": (quality.apply_defaults, quality.APPLY_DEFAULTS_SQL),
    "delete_rows": (changes.delete_rows, changes.DELETE_ROWS_SQL),
    "delete_restrict": (changes.delete_restrict, changes.DELETE_RESTRICT_SQL),
    "delete_cascade": (changes.delete_cascade, changes.DELETE_CASCADE_SQL),
    "delete_set_null": (changes.delete_set_null, changes.DELETE_SET_NULL_SQL),
    "update_where": (changes.update_where, changes.UPDATE_WHERE_SQL),
    "assign_ids": (changes.assign_ids, changes.ASSIGN_IDS_SQL),
    "format_number_column": (generate.format_number_column, generate.FORMAT_NUMBER_COLUMN_SQL),
    "scan_table": (primitives.scan_table, primitives.SCAN_TABLE_SQL),
    "project_alias": (primitives.project_alias, primitives.PROJECT_ALIAS_SQL),
    "filter_equals": (primitives.filter_equals, primitives.FILTER_EQUALS_SQL),
    "filter_compound": (primitives.filter_compound, primitives.FILTER_COMPOUND_SQL),
    "join_inner": (primitives.join_inner, reports.CLASS_LECTOR_JOIN_SQL),
    "join_full_outer": (primitives.join_full_outer, primitives.JOIN_FULL_OUTER_SQL),
    "join_semi": (primitives.join_semi, primitives.JOIN_SEMI_SQL),
    "join_derived": (primitives.join_derived, reports.COMMENTS_FOR_PERSON_SQL),
    "agg_count": (primitives.agg_count, primitives.AGG_COUNT_SQL),
    "agg_avg": (primitives.agg_avg, primitives.AGG_AVG_SQL),
    "agg_by_primary_key": (primitives.agg_by_primary_key, primitives.AGG_BY_PRIMARY_KEY_SQL),
    "sort_desc": (primitives.sort_desc, primitives.AGG_AVG_SQL),
    "top_k": (primitives.top_k, reports.TOP_MASTER_CLASSES_SQL),
    "label_column": (primitives.label_column, primitives.LABEL_COLUMN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    tables = data_dir(folder)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(tables, sql))


def test_sort_desc_orders_rows(spark):
    tables = data_dir("odd")
    ordered = primitives.AGG_AVG_SQL + " ORDER BY rating DESC NULLS FIRST, id_evaluated_person NULLS FIRST"
    assert spark_rows(primitives.sort_desc(spark, tables)) == duck_rows(tables, ordered)
