"""Business logic for the network tables: DataFrame transformations from cleaning to triage."""
