"""ETL that builds the biomass fact table from three sources, and analytical queries over it."""
