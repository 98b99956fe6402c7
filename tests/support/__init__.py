"""Builders for small test datasets and reference implementations of the job logic."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
