"""Shared fixtures: a local Spark session and sample tables for Spark and DuckDB."""

import os

import pytest

from farelake.session import create_session
from farelake.sources.lake import Lake
from tests.support import NAN, SampleData, make_edge_case_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "farelake-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with a half-hour UTC offset and DST to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01"])
def sample(request):
    return SampleData(f"{os.environ['TEST_DATA_DIR']}/{request.param}")


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_reviews(spark, tmp_path_factory):
    """Small review tables with edge cases: nulls, NaN, blanks, duplicate keys and duplicate rows."""
    ids = [None, "", " ", "\t", "a", "A", "a ", "b", "c"]
    texts = [None, "", "NaN", "é", "e\N{COMBINING ACUTE ACCENT}", "😀", "\uffee", "Z"]
    counts = [None, -1, 0, 31, 500]
    return SampleData.of(
        tmp_path_factory.mktemp("odd"),
        businesses=make_edge_case_records(
            24,
            business_id=[*ids, "unreviewed"],
            name=texts,
            category=texts,
            city=[None, "Las Vegas", "las vegas"],
            stars=[None, NAN, 0.0, 0.5, 3.5, 4.3, 5.0, 5.5],
            latitude=[None, NAN, 36.25],
            review_count=counts,
        ),
        reviews=make_edge_case_records(
            60,
            review_id=[*ids, *"defgh"],
            user_id=ids,
            business_id=[*ids, "unlisted"],
            stars=[None, -1, 1, 3, 4, 5, 6],
            date=[
                None,
                "",
                "2023-02-30",
                "2023-12-31 23:59:59",
                "2024-07-02",
                "2024-07-02 ",
            ],
            text=texts,
        ),
        reviewers=make_edge_case_records(
            30,
            user_id=ids,
            name=texts,
            review_count=counts,
            fans=counts,
            cool=[7],
            average_stars=[None, NAN, -0.5, 0.0, 4.25, 5.5],
        ),
        zones=[{"locationid": 1, "zone": ""}, {"locationid": 2}],
    )


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))
