"""Write data to the landing store using its naming conventions.

Data is written in parallel to a hidden staging directory and then renamed into place, so readers
never see a partially written file.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_format,
    explode,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from farehouse.functions.paths import (
    LANDED_ZONE_DELIVERIES,
    LANDED_ZONE_FILE,
    TRIP_PREFIX,
    file_month,
)
from farehouse.functions.times import resolve_timestamp
from farehouse.operators.ranking import row_index_in_partition
from farehouse.session import configure, create_scratch_dir
from farehouse.sources.files import HadoopFileSystem

# Object name for a delivery with no timestamp. It sorts before all timestamped deliveries.
UNDATED_DELIVERY = "00000000T000000000000"


class LandingStore:
    """The directory where files land before they are loaded into bronze."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LandingStore":
        """Create an empty store in shared scratch space."""
        return cls(spark, create_scratch_dir(spark))

    def upload(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as Parquet to a new staging directory hidden from readers, and return its path."""
        staging_path = self._new_upload()
        df.write.partitionBy(*partition_by).parquet(staging_path)
        return staging_path

    def complete(self, uploads: Mapping[str, str]) -> None:
        """Commit staged uploads by moving them to their object names. Existing objects are never overwritten."""
        for object_name, staging_path in sorted(uploads.items()):
            self._files.move(staging_path, f"{self.root}/{object_name}")

    def upload_trips(self, trips: DataFrame) -> dict[str, str]:
        """Stage one object per ``file_path`` in a single pass. Call ``complete`` to commit them."""
        partition_columns = {
            "folder": file_month(),
            "object": substring_index("file_path", "/", -1),
        }
        return self._upload_objects(
            trips.withColumns(partition_columns).drop("file_path"),
            TRIP_PREFIX,
            list(partition_columns),
        )

    def land_trips(self, trips: DataFrame) -> None:
        """Write each row to the file named by its ``file_path``."""
        self.complete(self.upload_trips(trips))

    def upload_deliveries(self, deliveries: DataFrame) -> dict[str, str]:
        """Stage each zone lookup delivery under its timestamp. Call ``complete`` to commit them.

        Deliveries are stored as Parquet because CSV cannot distinguish null from an empty string.
        """
        if "delivered_at" not in deliveries.columns:
            deliveries = deliveries.withColumn(
                "delivered_at", lit(None).cast("timestamp")
            )
        object_name = coalesce(
            date_format("delivered_at", "yyyyMMdd'T'HHmmssSSSSSS"),
            lit(UNDATED_DELIVERY),
        )
        return self._upload_objects(
            deliveries.withColumn("object", object_name),
            LANDED_ZONE_DELIVERIES,
            ["object"],
        )

    def land_deliveries(self, deliveries: DataFrame) -> None:
        """Land full zone lookup deliveries, oldest first. The store's first delivery is written even if empty."""
        uploads = self.upload_deliveries(deliveries)
        if not uploads and not self._files.exists(
            f"{self.root}/{LANDED_ZONE_DELIVERIES}"
        ):
            uploads = {
                f"{LANDED_ZONE_DELIVERIES}/{UNDATED_DELIVERY}": self.upload(deliveries)
            }
        self.complete(uploads)

    def copy_zone_csv(self, source: str, delivered_at: datetime | None = None) -> str:
        """Copy the publisher's zone CSV into the store as the current lookup file and return its path."""
        staging_path = self._new_upload()
        self._files.copy_in(source, staging_path)
        return self._complete_zone_csv(staging_path, delivered_at)

    def land_zone_csv(
        self, lines: DataFrame, delivered_at: datetime | None = None
    ) -> str:
        """Write numbered lines as the current lookup file, repeating the header in each part file."""
        staging_path = self._new_upload()
        _partition_csv_lines(lines).write.option("maxRecordsPerFile", 0).text(
            staging_path
        )
        return self._complete_zone_csv(staging_path, delivered_at)

    def _complete_zone_csv(
        self, staging_path: str, delivered_at: datetime | None
    ) -> str:
        """Set the staged CSV's modification time and commit it, archiving any previous one in a hidden directory."""
        self._files.set_modified_at(staging_path, resolve_timestamp(delivered_at))
        path = f"{self.root}/{LANDED_ZONE_FILE}"
        if self._files.exists(path):
            self._files.move(
                path, f"{self.root}/.superseded/{uuid.uuid4().hex}/{LANDED_ZONE_FILE}"
            )
        self.complete({LANDED_ZONE_FILE: staging_path})
        return path

    def _upload_objects(
        self, df: DataFrame, prefix: str, partition_by: Sequence[str]
    ) -> dict[str, str]:
        """Stage one directory per partition and map each object name, ``prefix/<values>``, to its staging path."""
        staging_path = self.upload(df, partition_by)
        uploads = {}
        for path in self._files.glob(
            staging_path, "/".join(f"{column}=*" for column in partition_by)
        ):
            partition_values = [
                segment.partition("=")[2]
                for segment in path.split("/")[-len(partition_by) :]
            ]
            # Spark has already percent-encoded the other glob metacharacters.
            uploads["/".join([prefix, *partition_values]).replace("}", "%7D")] = path
        return uploads

    def _new_upload(self) -> str:
        return f"{self.root}/.uploads/{uuid.uuid4().hex}"


def _partition_csv_lines(lines: DataFrame) -> DataFrame:
    """Sort the lines and put the header at the start of every partition.

    Spark's CSV reader skips blank lines, so a blank header or a record containing only tabs or control
    characters is quoted. Quoting does not change the value of the line's single field.
    """
    header_row = lines.orderBy("line_no").first()
    if header_row is None:
        return lines.select("line_text")
    is_blank = all(char <= " " for char in header_row.line_text)
    header = lit(f'"{header_row.line_text}"' if is_blank else header_row.line_text)
    record = regexp_replace("line_text", r"\A *[\x00-\x1f][\x00- ]*\z", '"$0"')
    sorted_lines = lines.orderBy("line_no").withColumn(
        "opens_part", row_index_in_partition() == 0
    )
    output_lines = (
        when(col("line_no") == header_row.line_no, array(header))
        .when(col("opens_part"), array(header, record))
        .otherwise(array(record))
    )
    return sorted_lines.select(explode(output_lines))
