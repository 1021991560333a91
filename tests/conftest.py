"""Shared fixtures: a local Spark session, test data, and overrides for large-data code paths."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar import Tables, create_session
from tallystar.operators import slices
from tests.awkward_platform import write_platform


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks, as a cluster would.
    session = create_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_platform(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_platform(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def awkward(spark, awkward_folder) -> Tables:
    return Tables.from_folder(spark, awkward_folder)


@pytest.fixture
def frame(spark):
    """Build a DataFrame from a DDL schema and row tuples. Naive timestamps are treated as UTC."""

    def create_df(ddl: str, *rows: tuple):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark):
    """Override the session configuration for one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys, configure):
    """Get a DataFrame's physical plan as text. After execution, this is the final AQE plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture(
    params=["broadcast", "shuffled", "broadcast and sliced", "shuffled and sliced"]
)
def strategy(request, configure, monkeypatch) -> str:
    """Run a test once for each join strategy."""
    if "shuffled" in request.param:
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if "sliced" in request.param:
        monkeypatch.setattr(slices, "LONG_HISTORY_ROWS", 2)
        monkeypatch.setattr(slices, "ROWS_PER_SLICE", 2)
    return request.param
