"""Replay historical data through a streaming job to backfill a new stream's tables.

The data is landed in chunks. The job stops after each chunk and resumes from its checkpoint, as it
would if a scheduler triggered it on file arrival.
"""

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.defaults import FIRST_MONTH
from farehouse.functions.paths import LANDED_TRIP_FILE
from farehouse.landing.store import LandingStore
from farehouse.session import create_scratch_dir

# Starts a streaming job, given the landing store path and the checkpoint location.
StreamStarter = Callable[[str, str], StreamingQuery]


def replay_trips(
    trips_df: DataFrame, start_stream: StreamStarter, num_chunks: int = 2
) -> None:
    """Replay the trip files through the streaming job in month order."""
    landing = LandingStore.scratch(trips_df.sparkSession)
    uploads = landing.upload_trips(trips_df)
    if not uploads:
        # Land a file with no rows so that the job still creates its tables.
        uploads = {
            LANDED_TRIP_FILE % FIRST_MONTH: landing.upload(trips_df.drop("file_path"))
        }
    _replay_uploads(landing, uploads, start_stream, num_chunks)


def replay_deliveries(
    deliveries_df: DataFrame, start_stream: StreamStarter, num_chunks: int = 2
) -> None:
    """Replay the zone lookup deliveries through the streaming job in chronological order."""
    landing = LandingStore.scratch(deliveries_df.sparkSession)
    _replay_uploads(
        landing, landing.upload_deliveries(deliveries_df), start_stream, num_chunks
    )


def _replay_uploads(
    landing: LandingStore,
    uploads: Mapping[str, str],
    start_stream: StreamStarter,
    num_chunks: int,
) -> None:
    checkpoint_dir = create_scratch_dir(landing.spark)
    sorted_uploads = sorted(uploads.items())
    chunk_size = max(1, ceil(len(sorted_uploads) / num_chunks))
    for offset in range(0, len(sorted_uploads), chunk_size):
        landing.complete(dict(sorted_uploads[offset : offset + chunk_size]))
        start_stream(landing.root, checkpoint_dir).awaitTermination()
