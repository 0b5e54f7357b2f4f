"""Tests for the lifetime of the staged tables that back lazy results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from aislewise.sources.scratch import scratch_scope, stage


def is_stored(df) -> bool:
    return any(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    unscoped_df = stage(spark.range(1))
    with scratch_scope(spark):
        outer_df = stage(spark.range(2))
        with scratch_scope(spark):
            inner_df = stage(spark.range(3))
            assert inner_df.count() == 3
        assert is_stored(outer_df) and not is_stored(inner_df)
    assert is_stored(unscoped_df) and not is_stored(outer_df)


def test_scratch_scope_cleans_up_and_exits_on_error(spark):
    with pytest.raises(OSError, match="made-up failure"), scratch_scope(spark):
        scoped_df = stage(spark.range(1))
        raise OSError("made-up failure")
    assert not is_stored(scoped_df)
    assert stage(spark.range(2)).count() == 2
