-- Run entries with the last write's time in place of a missing start or end.
SELECT *, coalesce(start_time, updated_at) AS started_at, coalesce(end_time, updated_at) AS ended_at FROM run_entries
