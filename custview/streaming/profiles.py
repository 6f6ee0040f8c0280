"""Incrementally update customer profiles from the three streaming feeds."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from custview.jobs.profile_store import ProfileStore, build_profile_records
from custview.operators.curation import Feeds
from custview.streaming.running import StreamSettings


def maintain_profiles(
    feeds: Feeds, store: ProfileStore, settings: StreamSettings
) -> StreamingQuery:
    """Validate the three streams and merge each micro-batch into the store. Retries are idempotent.

    Records may arrive arbitrarily late, so history can never be evicted. It is therefore kept in
    the store's tables rather than in streaming state.
    """
    return settings.for_each_batch(
        build_profile_records(feeds), lambda batch_df, _load_id: store.merge(batch_df)
    )
