"""Every data test must be able to fail: on the dirty copy of the tables each finds something."""

from __future__ import annotations

from frames import sf_dir
from storefold.jobs import audit


def test_each_check_kind_reports_faults(spark):
    folder = sf_dir("odd")
    assert audit.check_unique(spark, folder).count() > 0
    assert audit.check_not_null(spark, folder).where("null_rows > 0").count() > 0
    assert audit.check_accepted_values(spark, folder).count() > 0
    assert audit.check_relationships(spark, folder).count() > 0
    assert audit.check_expression(spark, folder).where("failing_rows > 0").count() > 0


def test_report_has_every_declared_test(spark):
    report = audit.quality_report(spark, sf_dir("odd"))
    counts = {r.test_type: r["count"] for r in report.groupBy("test_type").count().collect()}
    assert counts == {"unique": 10, "not_null": 17, "accepted_values": 4, "relationships": 3, "expression": 10,
                      "recency": 2}
    assert report.where("status = 'fail'").count() > 0


def test_stored_failures_are_readable(spark):
    stored = audit.store_failures(spark, sf_dir("odd")).collect()
    assert stored
    for row in stored:
        assert spark.read.parquet(row.location).count() == row.failing_rows > 0
