"""Test log builders and reference implementations of the jobs in plain Python and DuckDB."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
