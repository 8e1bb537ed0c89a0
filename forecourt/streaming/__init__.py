"""Streaming versions of the ingestion jobs, restartable from their checkpoints."""

from forecourt.streaming.batches import BatchStore
from forecourt.streaming.jobs import (
    client_ingest_table,
    client_updates_merged_table,
    landed_files,
    registration_files_table,
    registrations_per_model_by_delivery,
    registrations_per_model_table,
    start_client_ingest,
    start_client_updates_merge,
    start_registration_files,
    start_registrations_per_model,
)

__all__ = [
    "BatchStore",
    "client_ingest_table",
    "client_updates_merged_table",
    "landed_files",
    "registration_files_table",
    "registrations_per_model_by_delivery",
    "registrations_per_model_table",
    "start_client_ingest",
    "start_client_updates_merge",
    "start_registration_files",
    "start_registrations_per_model",
]
