"""Structured Streaming jobs.

Each job module defines a ``StreamJob`` that runs on any stream, and a function that runs it on the
input tables. Results are independent of arrival order, batch size and restarts, except for online
training, which is inherently order-dependent.
"""

from tastemill.streaming.attribution import stream_rating_attribution
from tastemill.streaming.averages import stream_item_averages
from tastemill.streaming.ingest import stream_ingest_rating_files
from tastemill.streaming.lists import stream_refresh_lists
from tastemill.streaming.monitoring import stream_prediction_error
from tastemill.streaming.sessions import stream_rating_sessions
from tastemill.streaming.training import stream_online_training
from tastemill.streaming.windows import stream_item_windows

__all__ = [
    "stream_ingest_rating_files",
    "stream_item_averages",
    "stream_item_windows",
    "stream_online_training",
    "stream_prediction_error",
    "stream_rating_attribution",
    "stream_rating_sessions",
    "stream_refresh_lists",
]
