"""Test the clone of the caller's SparkSession that pipeline stages run in."""

from eventpanel.llm import stages
from eventpanel.llm.texts import SMALL_BATCH_CONF
from eventpanel.runtime import CHECKPOINT_DIR_KEY
from tests.support import setting


def test_cloned_session_inherits_checkpoint_dir_set_at_runtime(spark, tmp_path):
    session = spark.newSession()
    with setting(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert (
        stages._with_small_batches(session).conf.getAll
        == session.conf.getAll | SMALL_BATCH_CONF
    )
