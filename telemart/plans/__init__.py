"""Plans: staging, warehouse storage, loads, reports and diagnostics."""
