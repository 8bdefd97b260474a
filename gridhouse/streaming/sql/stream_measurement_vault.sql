-- What streaming.queries.stream_measurement_vault returns.
-- uses: vault_measurement_load
SELECT * EXCLUDE (load_date) FROM vault_measurement_load
