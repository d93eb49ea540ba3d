import os
import tempfile

import pytest

from tierflow.session import build_session

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2", "extract_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A table folder below TEST_DATA_DIR, such as ``sf0.001``, ``sf0.01`` or the ``odd`` copy beside them."""
    root = data_root()
    if name == "odd":
        return os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(
            os.path.join(root, "odd")) else os.path.join(root, "odd")
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tierflow-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierflow-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
