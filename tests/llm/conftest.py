import pytest


@pytest.fixture(scope="session")
def large_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")
