-- Every passing bronze row enriched, repeats kept (no deduplication).
SELECT * FROM enriched
