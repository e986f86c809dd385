-- Streaming the snapshots gives the same history as loading them at once.
SELECT * FROM observation_history
