"""Test versioned releases, partitioned tables and the workbook writer."""

from datetime import date

import pytest
from parcelclock.layout import Field
from parcelclock.sinks.releases import VersionedOutput

FIELDS = [
    Field("n", "序号", "bigint"),
    Field("dt", "日期", "date"),
    Field("text", "a<b"),
]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "day int, key string, value int"
    )


def test_uncommitted_release_never_becomes_current(spark, tmp_path):
    output = VersionedOutput(spark, tmp_path, "out")
    with output.publish() as first_release:
        first_release.notes["run"] = "第一"
    with pytest.raises(InterruptedError), output.publish():
        raise InterruptedError
    assert output.current() == first_release
    with output.publish() as second_release:
        assert output.current() == first_release
    assert output.current() == second_release
    assert output.superseded() == [first_release.path()]
