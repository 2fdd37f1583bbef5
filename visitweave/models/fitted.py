"""Make fitted models safe to serialise and send to executors."""

from pyspark.ml import Model
from pyspark.sql import SparkSession

from visitweave.storage import new_work_folder


def strip_training_summary[M: Model](spark: SparkSession, model: M) -> M:
    """Return a copy of the model without its training summary, by saving and reloading it.

    The copy is saved in the shared work directory. The summary references the Spark session, which
    would be serialised into every task with the model. A session that has observed metrics is not
    serialisable, so those tasks would fail.
    """
    path = new_work_folder(spark, "model")
    model.save(path)
    return type(model).load(path)
