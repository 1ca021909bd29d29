-- The kept records in the stored layout.
-- uses: kept_insights
SELECT * EXCLUDE (delivery_info) FROM kept_insights
