import pyarrow as pa
import pytest


@pytest.fixture(scope="session", autouse=True)
def loaded_arrow() -> None:
    """Trigger Arrow's lazy pandas import up front so it does not count against a property test's deadline."""
    pa.array([])
