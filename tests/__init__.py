"""Tests for the yardline library."""

import pytest

pytest.register_assert_rewrite("tests.support")
