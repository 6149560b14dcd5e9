"""Plan shape: no cartesian products, no Python in the data path, pushdown and pruning."""

import contextlib
import io

import pytest

from relkit.plans import changes, quality, reports
from tests.conftest import data_dir

JOBS = {
    "lectors_rating": reports.lectors_rating, "likes_per_class": reports.likes_per_class,
    "top_master_classes": reports.top_master_classes, "cohort_visitors": reports.cohort_visitors,
    "cohort_matrix": reports.cohort_matrix, "class_overview": reports.class_overview,
    "person_activity": reports.person_activity, "lector_search": reports.lector_search,
    "organizer_classes": reports.organizer_classes, "classes_by_street": reports.classes_by_street,
    "check_foreign_key": quality.check_foreign_key, "validate_database": quality.validate_database,
    "json_contains": quality.json_contains, "json_equals": quality.json_equals,
    "delete_rows": changes.delete_rows, "update_where": changes.update_where,
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_filter_and_columns_reach_the_scan(spark):
    text = plan_text(reports.cohort_visitors(spark, data_dir("sf0.01")))
    assert "EqualTo(education,Kelvar University)" in text
    assert "ReadSchema: struct<id:bigint,education:string>" in text


def test_top_k_is_not_a_full_sort(spark):
    assert "TakeOrderedAndProject" in plan_text(reports.top_master_classes(spark, data_dir("sf0.01")))
