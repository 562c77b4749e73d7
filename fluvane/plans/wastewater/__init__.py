"""Weekly viral loads in wastewater: ingestion, marts, early-warning signals and coverage."""
