import os
import uuid
from pathlib import Path

import pytest

from tablewright.session import build_session
from tablewright.sources import open_store
from tests.awkward_tables import write_edge_case_tables
from tests.support import make_frame

# Tuned for hundreds of short queries, which produce a lot of generated code and little long-lived data.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={derby_log}",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.log.level": "OFF",
    }
    return build_session("tablewright-tests", settings)


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """A session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """A factory that builds a multi-partition DataFrame from a DDL schema string and row tuples."""
    return lambda schema, rows: make_frame(spark, schema, rows)


@pytest.fixture
def database(spark):
    """A fresh in-memory Derby database."""
    return open_store(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def sqlite(spark, tmp_path):
    """A fresh SQLite database whose file name requires URI escaping."""
    return open_store(spark, f"sqlite:{tmp_path}/my tables #1?.db")


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)
