"""Type-2 customer dimension fed by a stream of dated customer extracts.

Rows arrive in any order, so micro-batches only stage them. All extracts are complete when
the input has ended; they are then applied once each, in date order, by the batch type-2
load. Rows that arrive later for an extract dated on or before the last applied one are
rejected and reported. The dimension, the applied-extract log and the
staged rows live in a ``TableStore``; the stream's own checkpoint tracks the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import warehouse as wh
from quarry.session import work_path
from quarry.sources.star_schema import STAR_SCHEMAS
from quarry.sources.store import TableStore
from quarry.streaming.batches import BatchLog, file_stream
from quarry.sources.star_schema import columns_schema

LOG_SCHEMA = columns_schema("extract_date date")
CUSTOMER_SCHEMA = columns_schema(
    "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
    "customer_city string, customer_state string, extract_date date")


class CustomerExtractLoader:
    def __init__(self, spark: SparkSession, root: str, geolocation: DataFrame):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.geolocation = geolocation
        self.batches = BatchLog(self.store, "customer_extracts")
        self.store.create("dim_customer", STAR_SCHEMAS["dim_customer"])
        self.store.create("applied_extracts", LOG_SCHEMA)
        self.store.create("staged_customers", CUSTOMER_SCHEMA)
        self.store.create("rejected_customers", CUSTOMER_SCHEMA)
        self.through = self._through(self.dimension())  # only the end of the input moves it on

    def _through(self, dim: DataFrame):
        logged = self.store.read("applied_extracts", LOG_SCHEMA).agg(F.max("extract_date")).first()[0]
        derived = wh.applied_through(dim)
        dates = [d for d in (logged, derived) if d is not None]
        return max(dates) if dates else None

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Stage the rows of one micro-batch; a batch costs what it brings."""
        if self.batches.done(batch_id):
            return
        rows = batch.select(*CUSTOMER_SCHEMA.fieldNames())
        if self.through is not None:
            late = F.coalesce(F.col("extract_date") <= F.lit(self.through), F.lit(True))
            self.store.append("rejected_customers", rows.where(late))
            rows = rows.where(~late)
        self.store.append("staged_customers", rows)
        self.batches.mark(batch_id)

    def apply_staged(self) -> None:
        """Apply all staged extracts, now that the input has ended, and empty the stage.

        One closed-form pass equals applying them one after another in date order, and
        rewrites the dimension once. Extracts applied before a stop are skipped.
        """
        rows = self.store.read("staged_customers", CUSTOMER_SCHEMA)
        through = self._through(self.dimension())
        if through is not None:
            rows = rows.where(F.col("extract_date") > F.lit(through))
        if rows.isEmpty():
            return
        result = wh.load_dim_customer(self.dimension(), rows, self.geolocation, through=through)
        self.store.replace("dim_customer", result.snapshot)
        self.store.append("applied_extracts", rows.select("extract_date").distinct())
        self.store.replace("staged_customers", self.spark.createDataFrame([], CUSTOMER_SCHEMA))

    def rejected(self) -> DataFrame:
        """Rows of extracts that arrived after that or a later extract had been applied."""
        late = self.store.read("rejected_customers", CUSTOMER_SCHEMA)
        return late.groupBy("extract_date").agg(F.count(F.lit(1)).alias("rows"))

    def dimension(self) -> DataFrame:
        return self.store.read("dim_customer", STAR_SCHEMAS["dim_customer"])


def run_customer_stream(spark: SparkSession, input_path: str, root: str, geolocation: DataFrame,
                        files_per_batch: int | None = 1, input_ended: bool = True) -> CustomerExtractLoader:
    """Consume every available file under ``input_path`` and apply the extracts if the input has ended.

    Restarting with the same ``root`` resumes from the stream checkpoint. With
    ``input_ended`` false, more files are to come and the rows stay staged.
    """
    loader = CustomerExtractLoader(spark, root, geolocation)
    stream = file_stream(spark, CUSTOMER_SCHEMA, input_path, files_per_batch)
    query = (stream.writeStream.foreachBatch(loader.process_batch)
             .option("checkpointLocation", f"{root}/_stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if input_ended:
        loader.apply_staged()
        rejected = loader.rejected()
        loader.store.replace("report_rejected_extracts", rejected.coalesce(1))
    return loader


def stream_customer_extracts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "customer_stream", unique=True)
    geo = spark.read.parquet(f"{source_dir.rstrip('/')}/geolocation.parquet")
    loader = run_customer_stream(spark, f"{source_dir.rstrip('/')}/shop_customers.parquet", root, geo, files_per_batch=None)
    return loader.dimension()
