"""Strong-wind alerts kept current as readings land.

The stream keeps the greatest wind speed of each city and observation time in a store. Episodes
are worked out from the stored observations when read, so a late row can extend, split or join earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.operators.alerts import wind_episodes, wind_observations
from stratus.schemas import RAW_SCHEMA
from stratus.sources.keyed_store import MergedStore
from stratus.streaming.live import keep_state


def wind_store(location: str) -> MergedStore:
    """The store of wind observations at ``location``."""
    keys = ["city", "api_timestamp"]
    return MergedStore(location, keys, T.StructType([RAW_SCHEMA[c] for c in [*keys, "wind_speed"]]), wind_observations)


def start_wind_alerts(
    spark: SparkSession, raw_stream: DataFrame, store: MergedStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Starts the stream that keeps the observations; a restart goes on from the checkpoint."""
    return keep_state(spark, raw_stream.select("city", "api_timestamp", "wind_speed"), wind_observations, store, checkpoint, trigger)


def read_wind_alerts(spark: SparkSession, store: MergedStore) -> DataFrame:
    """All episodes as of the last finished batch; those without ``ended_at`` go on."""
    return wind_episodes(store.latest(spark))
