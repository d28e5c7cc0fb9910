import sys
import tempfile
from pathlib import Path

import pytest

from feedlens.session import build_session

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "corpus-tests", shuffle_partitions=4, extra={
        "spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="corpus-tests-")})
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session")
def docs_schema():
    return "doc_id long, text string, lang string, source string, n_chars long"
