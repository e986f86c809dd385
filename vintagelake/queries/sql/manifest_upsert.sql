-- Each key's row from its last accepted batch, or else the stored one.
SELECT * EXCLUDE (batch_ts)
FROM manifest_candidates
QUALIFY row_number() OVER (
    PARTITION BY source_name, source_object ORDER BY batch_ts DESC NULLS LAST
) = 1
