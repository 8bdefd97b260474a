-- The rows of all six facts that have a state, each with its own measures and null for the others.
-- uses: fact_energy_generation, fact_energy_transmission, fact_power_system_monitoring
-- uses: fact_grid_occurrence, fact_maintenance, fact_asset_status
SELECT * FROM (
    SELECT * FROM fact_energy_generation
    UNION ALL BY NAME SELECT * FROM fact_energy_transmission
    UNION ALL BY NAME SELECT * FROM fact_power_system_monitoring
    UNION ALL BY NAME SELECT * FROM fact_grid_occurrence
    UNION ALL BY NAME SELECT * FROM fact_maintenance
    UNION ALL BY NAME SELECT * FROM fact_asset_status
)
WHERE state_code IS NOT NULL
