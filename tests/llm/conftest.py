import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from seriesflow.llm.queries import PIECE_VOCABULARY
from seriesflow.llm.vocabulary import Vocabulary
from tests.llm.corpus import Corpus, make_edge_case_corpus, write_corpus


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark) -> Iterator[None]:
    """Reduce shuffle partitions so empty tasks don't dominate these small, multi-stage tests."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def sample_corpus() -> Corpus:
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> Corpus:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), **make_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> Corpus:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request) -> Corpus:
    """Return a test corpus. The edge-case corpus exercises the skew and non-broadcast paths."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture(scope="session")
def pieces(spark) -> Vocabulary:
    return Vocabulary(spark, PIECE_VOCABULARY)
