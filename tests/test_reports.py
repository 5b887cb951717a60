"""SQL reports over the stored star schema."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from swellkit.plans.reports import sql_reports, stored_report


def test_reports_of_the_caller(spark, sf_tiny):
    texts = {"causes / all": "SELECT * FROM dim_cause", "none": "SELECT * FROM dim_cause WHERE false"}
    assert {tuple(r) for r in sql_reports(spark, sf_tiny, texts).collect()} == {("causes / all", 5), ("none", 0)}
    with pytest.raises(AnalysisException):
        sql_reports(spark, sf_tiny, {"none": "SELECT 1 AS one", "causes / all": "SELECT * FROM no_such_table"})
    assert stored_report(spark, sf_tiny, "causes / all").count() == 5
    assert stored_report(spark, sf_tiny, "none").columns == ["one"]
