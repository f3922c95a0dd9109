"""Structured Streaming jobs: extract sync as files land, and the warehouse's current documents."""

from lakediff.streaming.documents import stream_latest_documents
from lakediff.streaming.extracts import stream_extract_sync

__all__ = ["stream_extract_sync", "stream_latest_documents"]
