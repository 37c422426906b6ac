import pytest

from fxloom.runtime import RunContext
from fxloom.session import build_session
from fxloom.sources.folders import Folder
from fxloom.sources.lake import Lake
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import Stopped, large_scale_routes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        4, {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run():
    return RunContext()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture
def as_if_huge(spark):
    with large_scale_routes(spark):
        yield


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects a crash just before or just after a table's next commit."""

    def inject_crash(table_name: str, *, after_publishing: bool = False) -> None:
        original_publish = Folder.publish_text
        crash_pending = [True]

        def publish_with_crash(folder, name, text):
            should_crash = (
                f"/{table_name}/" in folder.path
                and crash_pending
                and crash_pending.pop()
            )
            if after_publishing or not should_crash:
                original_publish(folder, name, text)
            if should_crash:
                raise Stopped(table_name)

        monkeypatch.setattr(Folder, "publish_text", publish_with_crash)

    return inject_crash
