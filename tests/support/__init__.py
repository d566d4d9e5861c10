"""Test data, assertion helpers and brute-force reference implementations of the models."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.likelihood")
