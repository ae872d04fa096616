import os

import pytest

from quipu.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt"))})
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
