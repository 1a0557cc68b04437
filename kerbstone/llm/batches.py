"""Size limit for the Arrow batches that transfer text to Python workers."""

from pyspark.sql import DataFrame

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at BATCH_BYTES unless already configured, and return `df`.

    Several copies of each batch are held off-heap, and by default a batch can span an entire file
    split. Spark reads the setting only at execution time, so it is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df
