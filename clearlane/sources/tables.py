"""The standard tables of a data folder. Each is a Parquet file or folder named `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clearlane.sources.folders import Location, literal_path


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(literal_path(self.path(data_dir)))

    def stored_bytes(self, spark: SparkSession, data_dir: str) -> int:
        return Location(spark, self.path(data_dir)).size()


# The decoded live feed. Rows with the same event_id are duplicates caused by redelivery.
EVENTS = Table(
    "traffic_events",
    "event_id bigint, arrived_at timestamp, sent_at timestamp, street string, lat double, lon double, severity double",
)

# Raw messages as stored in a topic. Rows with the same message_id are duplicates caused by redelivery.
MESSAGES = Table(
    "traffic_messages",
    "message_id bigint, topic_shard int, topic_offset bigint, arrived_at timestamp, sent_at timestamp, payload string",
)

# The typed report archive. report_id is unique and follows submission order.
REPORTS = Table(
    "congestion_reports",
    "report_id bigint, street string, severity double, start_lat double, start_lng double, visibility_mi double, "
    "start_time timestamp, city string, note string",
)

# A directory tree of CSV exports, one row per line of each file.
CSV_LINES = Table(
    "report_csv_lines", "file_path string, line_no bigint, line_text string"
)

# Stored models, one row per model and cluster.
MODELS = Table(
    "congestion_models",
    "model_name string, cluster_id bigint, centroid double, cluster_label string, "
    "scaler_mean double, scaler_scale double",
)

# The history of model releases to production.
RELEASES = Table("model_releases", "released_at timestamp, model_name string")
